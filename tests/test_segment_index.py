"""Test that the segment index prunes skewed blocks without losing matches. All data is synthetic."""

from __future__ import annotations

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from twinfold.functions.block_rules import KeyPart, conjunction
from twinfold.functions.comparison import Feature
from twinfold.operators import incremental, pairing
from twinfold.operators.clustering import cluster
from twinfold.operators.copies import PROFILE_PAIR_CONDITION
from twinfold.operators.frames import create_local_df
from twinfold.operators.linkage import RecordIndex
from twinfold.operators.matching import (
    PROFILE_SCORE_COLUMNS,
    score_candidates,
    score_profiles,
)
from twinfold.operators.segment_index import SegmentIndex, build_segment_prefilter
from twinfold.plans.presets import (
    EXTENDED_LISTING_FEATURES,
    LISTING_MATCHER,
    MATCH_FIELDS,
)
from twinfold.session import materialize
from twinfold.settings import Matcher, Settings
from twinfold.sources.store import open_store

FIELD_SCHEMA = ", ".join(f"{field} string" for field in MATCH_FIELDS)
RULES = tuple(conjunction(KeyPart(field, "whole")) for field in ("phone", "zip"))
THRESHOLD_FEATURES = (
    Feature("name_step", "edit", ("site_name",), at_least=0.8),
    Feature("street", "edit", ("address",), gaps=(1.0, 0.25)),
    Feature("same_zip", "equal", ("zip",)),
    Feature("near", "close", ("year",)),
)
MIXED_WEIGHTS = (2, -1, 1, -1, 1, -1, -1, 1, 3, 6, 1, -1, 2, -1)
MATCHERS = {
    "ready-made": LISTING_MATCHER,
    "sets": Matcher(EXTENDED_LISTING_FEATURES, MIXED_WEIGHTS, intercept=-7.0),
    "stepped": Matcher(THRESHOLD_FEATURES, (3.0, 5.0, -1.0, 1.0), intercept=-5.2),
}


def generate_listings(n_rows: int, n_sites: int) -> list[tuple]:
    """Generate listings with typos for sites that all share one phone number."""
    rng = random.Random(3)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randrange(5, 12)))

    def add_typo(text: str) -> str:
        pos = rng.randrange(len(text))
        replacement = rng.choice(["", "é", "😀"])
        return text[:pos] + replacement + text[pos + rng.randrange(5) :]

    sites = [
        (
            f"{random_word()} {random_word()} academy",
            f"{rng.randrange(9999)} {random_word()} st",
            f"{n % 40:05}",
        )
        for n in range(n_sites)
    ]
    sampled = rng.choices(sites, k=n_rows)
    return [
        (add_typo(name), add_typo(address), zip_code, "555-0100")
        for name, address, zip_code in sampled
    ]


def collect_candidate_pairs(
    matcher: Matcher, tile: pa.RecordBatch
) -> set[tuple[int, int]]:
    chunks = build_segment_prefilter(matcher, 0.5)(tile, tile)
    return {
        pair
        for left_idx, right_idx in chunks
        for pair in zip(left_idx.tolist(), right_idx.tolist())
    }


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@given(st.lists(st.lists(st.integers(0, 5)), min_size=1), st.sampled_from([1, 300]))
@settings(deadline=None)
def test_shared_segment_counts_equal_multiset_intersection_sizes(multisets, repeats):
    multisets = [segments * repeats for segments in multisets]
    indices = np.arange(len(multisets))
    sizes = np.array([len(segments) for segments in multisets])
    index = SegmentIndex(np.array(sum(multisets, []), np.int64), sizes, indices)
    counters = [Counter(segments) for segments in multisets]
    assert index.shared(indices).tolist() == [
        [(a & b).total() for b in counters] for a in counters
    ]


@given(st.text("ab\0😀", max_size=9), st.text("ab\0😀", max_size=9))
@settings(deadline=None, max_examples=300)
def test_prefilter_keeps_pair_just_above_threshold(left, right):
    similarity = 1 - edit_distance(left, right) / max(len(left), len(right), 1)
    matcher = Matcher(
        (Feature("sim", "edit", ("name",)),), (8.0,), 1e-9 - 8 * similarity
    )
    assert (0, 1) in collect_candidate_pairs(
        matcher, pa.record_batch({"name": [left, right]})
    )


def test_prefilter_prunes_most_pairs_sharing_a_phone_number():
    tile = pa.record_batch(
        list(map(list, zip(*generate_listings(1500, 1000)))), names=MATCH_FIELDS
    )
    assert (
        len(tile)
        < len(collect_candidate_pairs(LISTING_MATCHER, tile))
        < len(tile) ** 2 / 20
    )


def test_prefilter_keeps_pairs_with_mismatched_column_types():
    matcher = Matcher((Feature("same", "equal", ("year",)),), (2.0,), intercept=-1.0)
    left = pa.record_batch({"year": [2001]})
    right = pa.record_batch({"year": ["2001"]})
    [(left_idx, right_idx)] = build_segment_prefilter(matcher, 0.5)(left, right)
    assert (left_idx.tolist(), right_idx.tolist()) == ([0], [0])


@pytest.mark.parametrize("above", [None, 0.0, 1.0])
def test_prefilter_is_none_without_usable_threshold(above):
    assert build_segment_prefilter(LISTING_MATCHER, above) is None


@pytest.mark.parametrize("matcher", MATCHERS)
def test_skewed_block_links_match_exhaustive_scoring(
    spark, monkeypatch, capsys, matcher
):
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 450)
    listings = generate_listings(700, 300)
    listings += [
        (name, address, zip_code, None) for name, address, zip_code, _ in listings[:40]
    ]
    for name in (None, "", "long " * 70, "long " * 71):
        listings += [
            (name, address, None, "555-0100")
            for address in (None, "", "1 a st", "1 a st")
        ]
    rows = [
        (n - 9, n - 9, 1 + n % 2, 2000 + n % 4, *site)
        for n, site in enumerate(listings)
    ]
    schema = f"id bigint, profile_id bigint, copies bigint, year int, {FIELD_SCHEMA}"
    records = materialize(create_local_df(spark, rows, schema))
    match_settings = Settings(RULES, matcher=MATCHERS[matcher])

    links = score_profiles(records, match_settings, above=0.5)
    links.explain()
    assert "FlatMapGroupsInArrow" in capsys.readouterr().out
    all_scores = score_candidates(
        records, match_settings, condition=PROFILE_PAIR_CONDITION
    )
    expected = bag(all_scores.filter("score > 0.5").select(*PROFILE_SCORE_COLUMNS))
    assert len(expected) > 500
    assert bag(links) == expected


@pytest.fixture(scope="module")
def switchboard(spark):
    rows = [(n, *site) for n, site in enumerate(generate_listings(1300, 600))]
    return materialize(create_local_df(spark, rows, f"id bigint, {FIELD_SCHEMA}"))


def test_skewed_lookup_returns_same_best_matches(switchboard, monkeypatch, capsys):
    match_settings = Settings(RULES, matcher=LISTING_MATCHER)
    index = RecordIndex(switchboard.filter("id % 2 = 0"), match_settings, n_best=2)
    probes = switchboard.filter("id % 2 = 1").selectExpr(
        "*", "timestamp'2025-03-01' AS sent_at"
    )
    expected = bag(index.best_matches(probes))
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 450)
    result = index.best_matches(probes)
    result.explain()
    assert "FlatMapGroupsInArrow" in capsys.readouterr().out
    assert bag(result) == expected


def test_skewed_incremental_batch_matches_full_run(spark, switchboard, monkeypatch):
    match_settings = Settings(RULES, matcher=MATCHERS["sets"])
    store = open_store(spark, None)
    expected = bag(cluster(switchboard, match_settings).select("id", "entity_id"))
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 450)
    store.commit(
        incremental.initialize_clusters(
            switchboard.filter("id % 2 = 0"), match_settings
        )
    )
    store.commit(
        incremental.update_clusters(
            store, switchboard.filter("id % 2 = 1"), match_settings
        )
    )
    assert (
        bag(store.read(incremental.CLUSTERS_TABLE).select("id", "entity_id"))
        == expected
    )
