from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import (
    create_df,
    huge_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm import tally
from twinfold.llm.collocations import CollocationConfig, top_collocations
from twinfold.llm.pair_tiles import Tiling, count_cells

INPUT_SCHEMA = "lang string, text string"
RANKS = st.one_of(st.integers(0, 3), st.integers(250, 260), st.integers(0, 10**6 - 1))


@given(
    st.lists(st.tuples(RANKS, RANKS, st.integers(1, 2**40))),
    st.sampled_from([1, 3, 1000]),
)
@settings(deadline=None)
def test_dense_and_sparse_tile_counts_match(entries, dense_entries):
    left, right, weights = np.array(entries, np.int64).reshape(-1, 3).T
    tiling = Tiling(10**6, 10**6)
    cells = tiling.cells(left, right)
    expected = Counter()
    assert tiling.right(cells).tolist() == right.tolist()
    assert len(set(cells)) == len(set(zip(left, right)))
    for cell, weight in zip(cells, weights):
        expected[cell] += weight
    assert sorted(zip(*count_cells(cells, weights, dense_entries))) == sorted(
        expected.items()
    )
    assert dict(zip(*count_cells(cells, None, dense_entries))) == Counter(cells)


def test_tiling_rejects_ranks_that_overflow_64_bits():
    with pytest.raises(ValueError, match="64 bits"):
        Tiling(2**40, 2**30)


def test_top_collocations_match_hand_computed_example(spark):
    rows = [
        (None, "New York city, new york\tcity. new york city"),
        ("und", "new york. A a a a"),
    ]
    result = top_collocations(
        create_df(spark, rows, INPUT_SCHEMA), mining=CollocationConfig(min_count=2)
    )
    assert bag(result) == bag(
        [
            ("und", 1, "new york", 4, 4, 4, 15, 1_000_000),
            ("und", 2, "new york city", 3, 4, 3, 15, 857_142),
            ("und", 3, "a a", 3, 4, 4, 15, 750_000),
            ("und", 4, "a a a", 2, 4, 3, 15, 571_428),
        ]
    )


def test_small_blocks_and_split_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tally, "FAN_IN", 3)
    rng = random.Random(0)
    texts = [
        "".join(
            word + rng.choice("      \t.,\n?")
            for word in generate_text(n % 70, 150).split()
        )
        for n in range(100)
    ]
    texts += [text for _, text in edge_case_rows()[:-1]]
    rows = [
        (["en", None, "und", "x y", ""][n % 5], text) for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(create_df(spark, rows, INPUT_SCHEMA)).withColumn(
        "rank", F.lit("given")
    )
    config = CollocationConfig(min_count=2, block_bytes=3000, entries_per_task=1500)
    assert bag(top_collocations(docs, 150, config)) == bag(
        brute_force.collocations(rows, 2, 150)
    )


def test_huge_text_with_dense_tiles_matches_brute_force(spark):
    rows = [("en", huge_text()), *(("en", text) for _, text in edge_case_rows())]
    result = top_collocations(
        create_df(spark, rows, INPUT_SCHEMA),
        mining=CollocationConfig(block_bytes=1_000_000),
    )
    assert bag(result) == bag(brute_force.collocations(rows))


def test_invalid_utf8_is_counted_as_raw_bytes(spark):
    # The text is intentionally invalid UTF-8.
    docs = create_df(spark, [("en", b"\xff \xc3, " * 30)], "lang string, text binary")
    result = top_collocations(docs.selectExpr("lang", "string(text) AS text"))
    assert bag(result.selectExpr("lang", "hex(phrase)", "a")) == bag(
        [("en", "FF20C3", 30)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert top_collocations(create_df(spark, rows, INPUT_SCHEMA)).collect() == []
