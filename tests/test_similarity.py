"""Test similarity joins and estimates against brute force."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.helpers import bag
from twinfold.functions.block_rules import KeyPart, conjunction
from twinfold.functions.comparison import Feature
from twinfold.operators.cosine_join import tfidf_cosine_pairs
from twinfold.operators.edit_join import edit_distance_pairs
from twinfold.operators.frames import create_local_df
from twinfold.operators.matching import score_candidates
from twinfold.settings import Matcher, Settings


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "b"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    ("max_edits", "direct_block_rows"), [(1, 10), (2, 25), (3, 100)]
)
def test_edit_distance_join_matches_brute_force_when_blocks_are_split(
    spark, max_edits, direct_block_rows
):
    rng = random.Random(4)
    base_names = [
        "",
        "ab",
        "aabbaabb",
        "babababab",
        "the same beginning a",
        "the same beginning bbb",
    ]
    rows = [(n, "zip", add_typos(rng, rng.choice(base_names))) for n in range(300)]
    records = create_local_df(spark, rows, "id bigint, zip string, name string")
    brute_force = duckdb.from_arrow(records.toArrow()).query(
        "names",
        f"""SELECT a.id, b.id, zip, levenshtein(a.name, b.name) AS edits
            FROM names a JOIN names b USING (zip) WHERE a.id < b.id AND edits <= {max_edits}""",
    )
    result = edit_distance_pairs(records, "zip", "name", max_edits, direct_block_rows)
    assert bag(result) == bag(brute_force.fetchall())


@pytest.mark.parametrize("weights", [(6.0, 2.0), (-3.0, 9.0)])
def test_early_pruning_keeps_all_matches(spark, weights):
    rng = random.Random(7)
    base_names = ["", "a", "aaaabbbb", "oak hill 😀", "hill oak", "Aa!", "ünrelated"]
    rows = [(n, "all", add_typos(rng, rng.choice(base_names))) for n in range(150)]
    rows.append((-1, "all", None))
    records = create_local_df(spark, rows, "id bigint, block string, name string")
    features = (
        Feature("edits", "edit", ("name",)),
        Feature("sets", "jaccard", ("name",), "grams"),
    )
    rules = (conjunction(KeyPart("block", "whole")),)
    settings = Settings(rules, matcher=Matcher(features, weights, intercept=-3.0))
    all_scores = (
        score_candidates(records, settings).select("id_a", "id_b", "score").collect()
    )
    matches = score_candidates(records, settings, above=0.5).select(
        "id_a", "id_b", "score"
    )
    assert bag(matches) == bag(row for row in all_scores if row.score > 0.5)


def test_tfidf_ignores_token_present_in_every_name(spark):
    rows = [(1, "care"), (2, "care"), (3, "oak care"), (4, "care oak"), (5, None)]
    records = create_local_df(spark, rows, "id bigint, name string")
    assert bag(tfidf_cosine_pairs(records, "name", 0.8)) == bag([(3, 4, 1.0)])
