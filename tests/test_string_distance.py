"""Tests for affine gap alignment and gap cost learning. All names are synthetic."""

from __future__ import annotations

import random
import string
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import reference_alignment_distance, bag
from twinfold.functions.alignment import align_pairs, alignment_distances
from twinfold.operators.frames import create_local_df
from twinfold.operators.matching import score_candidates
from twinfold.plans.listings import load_records
from twinfold.plans.presets import LISTING_MATCHER, LISTING_SETTINGS
from twinfold.settings import GapCosts, with_gap_costs

TEXTS = st.text("ab é😀", max_size=14)
COSTS = st.tuples(st.floats(0, 3), st.floats(0.01, 2))
EXAMPLE_SCHEMA = (
    "name_a string, name_b string, empty_a string, empty_b string, is_match boolean"
)


def abbreviated_names(n_pairs):
    """Yield labelled name pairs.

    Matches drop or abbreviate the common suffix; non-matches keep it and change the base name.
    """
    rng = random.Random(0)
    for n in range(n_pairs):
        base, other_base = (
            "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(2)
        )
        suffix = rng.choice(["", " center", " early learning", " early learning ctr"])
        name_b = base + suffix if n % 2 else f"{other_base} early learning center"
        yield f"{base} early learning center", name_b, bool(n % 2)


def roc_auc(scored):
    positives, negatives = (
        [score for score, y in scored if y == label] for label in (True, False)
    )
    return np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos, neg in product(positives, negatives)]
    )


@given(
    st.lists(st.tuples(TEXTS, TEXTS), max_size=8),
    st.lists(COSTS, min_size=1, max_size=3),
)
@settings(deadline=None)
def test_batched_alignment_matches_reference_implementation(pairs, costs):
    expected = [
        reference_alignment_distance(*pair, *gaps) for pair in pairs for gaps in costs
    ]
    assert align_pairs(pairs, np.array(costs)).ravel() == pytest.approx(
        expected, abs=1e-9
    )


def test_alignment_handles_null_equal_and_long_strings(spark):
    rows = [("a", None), (None, None), ("é", "é"), ("", "ab"), ("ctr", "center")]
    rows.append(("ab", "a" + "x" * 40_000 + "b"))
    pairs_df = create_local_df(spark, rows, "a string, b string")
    actual = pairs_df.select(
        alignment_distances("a", "b", [(0, 1), (1, 0.25)])
    ).collect()
    assert [row[0] for row in actual] == [
        None,
        None,
        [0, 0],
        [2, 1.5],
        [3, 2.75],
        [40_000, 10_001],
    ]
    with pytest.raises(ValueError, match="more than 0 to extend"):
        alignment_distances("a", "b", [(1, 0)])


def test_pruning_preserves_links_with_affine_gap_costs(spark, small):
    costs = [GapCosts("site_name", 0.5, 0.125), GapCosts("address", 2, 1.5)]
    matcher = replace(
        LISTING_MATCHER, features=with_gap_costs(LISTING_MATCHER.features, costs)
    )
    args = load_records(spark, small.path), replace(LISTING_SETTINGS, matcher=matcher)
    pruned, full = (
        score_candidates(*args, cutoff).filter("score > 0.5") for cutoff in (0.5, None)
    )
    assert bag(pruned.select("id_a", "id_b", "score")) == bag(
        full.select("id_a", "id_b", "score")
    )
