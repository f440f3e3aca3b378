"""Tests for map/reduce with user-defined functions, and the ordering and skew helpers."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from twinfold.operators.frames import create_local_df
from twinfold.operators.keyed import flat_map, group_reduce, map_reduce, reduce_by_key
from twinfold.operators.ordering import with_row_index, with_preceding_total
from twinfold.operators.skew import (
    first_per_group,
    find_hot_keys,
    salted_join,
    with_group_totals,
)

ROWS = [
    ("hot" if n % 3 else [None, "", "cold"][n % 9 // 3], n * 37 % 101)
    for n in range(100)
]
GROUPS = {key: sorted(value for k, value in ROWS if k == key) for key, _ in ROWS}


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "key string, value bigint").repartition(3)


def test_flat_map_emits_any_number_of_rows(rows):
    result = flat_map(
        rows, lambda key, value: [(key, 2**62)] * (value % 3), "k string, n bigint"
    )
    assert bag(result) == bag(
        (key, 2**62) for key, value in ROWS for _ in range(value % 3)
    )


def test_group_reduce_receives_complete_sorted_groups(rows):
    def collect_values(key, group):
        yield key, [row["value"] for row in group]

    result = group_reduce(
        rows, "key", collect_values, "key string, seen array<bigint>", order="value"
    )
    assert dict(result.collect()) == GROUPS


@pytest.mark.parametrize("group_rows", [1, 20])
def test_adjacent_rows_are_compared_once_when_group_is_split(rows, group_rows):
    def pair_adjacent(key, group):
        return ((key, prev["value"], curr["value"]) for prev, curr in pairwise(group))

    schema = "key string, old bigint, new bigint"
    result = group_reduce(rows, "key", pair_adjacent, schema, "value", True, group_rows)
    assert bag(result) == bag(
        (key, *pair) for key in GROUPS for pair in pairwise(GROUPS[key])
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"num_reducers": 1},
        {
            "merge": {"n": F.sum, "distinct": F.sum},
            "group_rows": 12,
            "whole_values": True,
        },
    ],
)
def test_map_reduce_result_is_independent_of_reducer_options(rows, options):
    def count_values(key, values):
        counts = Counter(values)
        yield counts.total(), key, len(counts)

    def emit_last_digit(key, value):
        return [(key, value % 10)]

    schema = "n bigint, key string, distinct bigint"
    result = map_reduce(
        rows, emit_last_digit, "k string, v int", count_values, schema, **options
    )
    expected = [
        (len(values), key, len({v % 10 for v in values}))
        for key, values in GROUPS.items()
    ]
    assert bag(result) == bag(expected)


@pytest.mark.parametrize("keys_in_memory", [2, 1000])
def test_reduce_by_key_aggregates_all_values(rows, keys_in_memory):
    totals = reduce_by_key(rows, lambda acc, x: acc + x, keys_in_memory)
    assert bag(totals) == bag((key, sum(values)) for key, values in GROUPS.items())


def test_hot_key_with_identical_values_is_split_across_reducers(rows):
    def sum_values(key, values):
        n = sum(values)
        yield key, n, n

    schema = "key string, n bigint, largest bigint"
    merge = {"n": F.sum, "largest": F.max}
    map_args = rows, lambda key, _: [(key, 1)], "k string, v int"
    result = map_reduce(
        *map_args, sum_values, schema, merge=merge, group_rows=10
    ).collect()
    assert {row.key: row.n for row in result} == {
        key: len(values) for key, values in GROUPS.items()
    }
    assert max(row.largest for row in result) <= 10


def test_aggregate_expressions_run_without_python_udf(rows):
    totals = reduce_by_key(rows, {"total": F.sum("value")})
    assert bag(totals) == bag((key, sum(values)) for key, values in GROUPS.items())
    assert "MapInArrow" not in totals._jdf.queryExecution().executedPlan().toString()


def test_group_totals_are_added_to_every_row(rows):
    result = with_group_totals(rows, ["key"], "value", total=F.sum("value"))
    assert bag(result) == bag((key, value, sum(GROUPS[key])) for key, value in ROWS)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("", 3), (None, 4)], "key string, n int"
    )
    hot_keys = find_hot_keys(rows, F.xxhash64("key"), limit=15)
    assert hot_keys.count() == 1
    salted_df = salted_join(rows, right_df, ["key"], how, hot_keys)
    assert bag(salted_df) == bag(rows.join(right_df, "key", how))


@pytest.mark.parametrize("limit", [3, 1500])
def test_first_per_group(spark, limit):
    df = spark.range(9000).withColumn("key", F.expr("id % 2"))
    result = first_per_group(df, ["key"], ["id"], limit, "rank")
    assert bag(result) == bag((n, n % 2, n // 2 + 1) for n in range(2 * limit))


def test_row_index_and_running_total_span_partitions(rows, unmerged_partitions):
    values = sorted((value for _, value in ROWS), reverse=True)
    indexed_df = with_row_index(rows, [F.desc("value")], "place").select(
        "place", "value"
    )
    assert bag(indexed_df) == bag(enumerate(values))
    totals_df = with_preceding_total(rows, [F.desc("value")], "value", "above").drop(
        "key"
    )
    assert bag(totals_df) == bag(zip(values, accumulate(values, initial=0)))
