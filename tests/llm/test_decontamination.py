from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import (
    make_near_duplicate,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm import decontamination
from twinfold.llm.decontamination import decontaminate
from twinfold.llm.fm_index import FmIndex

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.sampled_from([1, 1, 2, 3, 70_000]), min_size=1, max_size=300), st.data()
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(text, data):
    phrase = data.draw(st.lists(st.sampled_from([0, *text]), min_size=1, max_size=4))
    index = FmIndex(np.array(text), sample_rate=data.draw(st.integers(1, 20)))
    [first], [end] = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, end))) == expected


@pytest.mark.parametrize("block_bytes", [8_000_000, 10])
def test_overlapping_matches_are_removed_as_one_span(spark, block_bytes):
    benchmark = create_df(
        spark, [(10, "one two three four"), (9, "Four, five")], BENCHMARK_SCHEMA
    )
    rows = [
        (1, "é ONE-two three\nfour five! six"),
        (2, "one two"),
        (3, "three"),
        (4, None),
    ]
    result = decontaminate(
        create_df(spark, rows).coalesce(1), benchmark, 3, block_bytes
    ).drop("text")
    assert bag(result) == bag(
        [
            (1, [(1, 6)], ["10", "9"], 7, 5, "é ! six"),
            (2, [], [], 2, 0, "one two"),
            (3, [], [], 1, 0, "three"),
            (4, [], [], 0, 0, None),
        ]
    )


@pytest.mark.parametrize("block_bytes", [8_000_000, 700])
def test_hits_match_brute_force(spark, block_bytes):
    items = [(n, generate_text(f"item {n}", 8 + 4 * n)) for n in range(11)]
    items += [
        (11, items[5][1]),
        (5, "again again"),
        (None, "ba"),
        (12, None),
        (13, "?!"),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {make_near_duplicate(items[n % 11][1], n, n % 3)}.",
        )
        for n in range(60)
    ]
    rows += edge_case_rows()
    docs = with_conflicting_columns(create_df(spark, rows))
    result = decontaminate(
        docs, create_df(spark, items, BENCHMARK_SCHEMA), block_bytes=block_bytes
    )
    assert bag(
        result.select("doc_id", "n_words", "n_hit", "removed", "item_ids")
    ) == bag(brute_force.contamination(rows, items))


def test_each_text_is_indexed_once_across_blocks(spark, monkeypatch):
    n_indexed = spark.sparkContext.accumulator(0)
    original_indexer = decontamination._indexed

    def count_and_index(shard):
        n_indexed.add(len(shard))
        return original_indexer(shard)

    monkeypatch.setattr(decontamination, "_indexed", count_and_index)
    rows = [(n, generate_text(n, 20)) for n in range(12)]
    result = decontaminate(
        create_df(spark, rows),
        create_df(spark, rows[:8], BENCHMARK_SCHEMA),
        block_bytes=400,
    )
    assert dict(result.select("doc_id", "n_hit").collect()) == {
        n: 20 * (n < 8) for n in range(12)
    }
    assert n_indexed.value == len(rows)


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = create_df(spark, [], BENCHMARK_SCHEMA)
    assert (
        decontaminate(create_df(spark, [(1, "a b")]), empty_benchmark).first().cleaned
        == "a b"
    )
    for block_bytes in (8_000_000, 2):
        benchmark = create_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
        assert (
            decontaminate(
                create_df(spark, []), benchmark, block_bytes=block_bytes
            ).collect()
            == []
        )
