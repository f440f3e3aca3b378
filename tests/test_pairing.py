"""Test pair generation and counts against brute force, with limits that split every block."""

from __future__ import annotations

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from twinfold.functions.block_rules import BlockRule, KeyPart, conjunction, custom_rule
from twinfold.operators import blocking
from twinfold.operators.copies import (
    expand_to_record_pairs,
    group_exact_duplicates,
    select_representatives,
    with_profiles,
)
from twinfold.operators.frames import create_local_df, explode_non_null
from twinfold.operators.pairing import (
    pairs_across_tables,
    pairs_sharing_keys,
    pairs_within_blocks,
)
from twinfold.settings import Settings

RNG = random.Random(2)
KEYS = {
    record_id: RNG.sample(["", "1:", "1:a", *"abcdefghijklmnop"], RNG.randrange(6))
    for record_id in range(-20, 60)
}
PAIRS_SHARING_KEY = [
    (a, b) for a, b in combinations(KEYS, 2) if set(KEYS[a]) & set(KEYS[b])
]
BLOCKS = [
    (record_id, "hot" if record_id % 3 else f"cold{record_id % 12}")
    for record_id in range(90)
]


@pytest.fixture
def keyed(spark):
    return create_local_df(spark, KEYS.items(), "id bigint, keys array<string>")


@pytest.mark.parametrize("band_rows", [1, 7, 1000])
def test_tiling_emits_each_within_block_pair_once(spark, band_rows):
    df = create_local_df(spark, BLOCKS, "id bigint, block string")
    pairs = pairs_within_blocks(df, ["block"], band_rows=band_rows)
    expected = [(x, a, b) for (a, x), (b, y) in combinations(BLOCKS, 2) if x == y]
    assert bag(pairs) == bag(expected)


@pytest.mark.parametrize("band_rows", [7, 1000])
def test_tiling_emits_each_cross_table_pair_once(spark, band_rows):
    left, right = (
        create_local_df(spark, r, "id bigint, block string")
        for r in (BLOCKS[:20], BLOCKS)
    )
    pairs = pairs_across_tables(left, right, ["block"], band_rows=band_rows)
    expected = [(x, a, b) for (a, x), (b, y) in product(BLOCKS[:20], BLOCKS) if x == y]
    assert bag(pairs) == bag(expected)


def test_large_block_is_split_across_tasks(spark):
    df = spark.range(2000).withColumn("block", F.lit("all"))
    pairs = pairs_within_blocks(df, ["block"], band_rows=100)
    pairs_per_task = [
        n for _, n in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_task) == 2000 * 1999 // 2
    assert max(pairs_per_task) < 0.4 * sum(pairs_per_task)


def test_records_sharing_multiple_keys_are_paired_once(keyed):
    assert bag(pairs_sharing_keys(keyed).select("id_a", "id_b")) == bag(
        PAIRS_SHARING_KEY
    )


@pytest.mark.parametrize("limit", [1, 50, 5000])
def test_preview_returns_lowest_id_pairs_in_order(keyed, limit):
    preview = blocking.preview_pairs(
        explode_non_null(keyed, "keys", "key").drop("keys"), limit
    )
    assert list(map(tuple, preview.collect())) == PAIRS_SHARING_KEY[:limit]


def test_keys_match_across_rules_unless_scoped(spark):
    rows = [(1, "oak hill", "1 main"), (2, "oak hill", "2 lake"), (3, "sunny", "3 oak")]
    rows += [(4, None, None), (5, None, "5 lake")]
    records = create_local_df(spark, rows, "id bigint, name string, address string")
    rules = tuple(
        conjunction(KeyPart(field, "tokens")) for field in ("name", "address")
    )
    scoped_pairs = blocking.candidate_pairs(records, rules, scoped=True).select(
        "id_a", "id_b"
    )
    assert bag(scoped_pairs) == bag([(1, 2), (2, 5)])
    assert bag(blocking.blocking_summary(records, Settings(rules))) == bag(
        [(10, 4, ["name.tokens", "address.tokens"], [(1, 2), (1, 3), (2, 3), (2, 5)])]
    )
    assert bag(blocking.blocking_summary(records, Settings())) == bag([(10, 0, [], [])])


def test_conjunction_avoids_composite_key_collisions(spark):
    rows = [(1, "a'b", "c"), (2, "a", "b'c")]
    records = create_local_df(spark, rows, "id bigint, x string, y string")
    parts = (KeyPart("x", "whole"), KeyPart("y", "whole"))
    assert blocking.candidate_pairs(records, [conjunction(*parts)]).count() == 0
    assert (
        blocking.candidate_pairs(records, [BlockRule("joined", parts, "'")]).count()
        == 1
    )


def test_custom_rule_may_return_duplicate_keys_or_none(spark):
    records = create_local_df(spark, [(1, "abb"), (2, None)], "id bigint, name string")
    rule = custom_rule("letters", ["name"], lambda record: record["name"])
    assert bag(blocking.build_blocking_map(records, [rule])) == bag(
        [(1, 0, "a"), (1, 0, "b")]
    )


def test_additional_blocking_key_kinds(spark):
    kinds = [
        "first_letter",
        "suffix",
        "initials",
        "longest_word",
        "first_number",
        "last_digits",
    ]
    records = create_local_df(
        spark, [["007 сады oak-hills 4321"], ["?"], [None]], "value string"
    )
    assert bag(
        records.select(*(KeyPart("value", kind, 5).column() for kind in kinds))
    ) == bag(
        [
            ("0", " 4321", "04hoс", "hills", "7", "74321"),
            ("?", "?", *[None] * 4),
            [None] * 6,
        ]
    )


def test_invalid_rules_raise_value_error():
    with pytest.raises(ValueError, match="Unknown kind"):
        KeyPart("name", "sound")
    with pytest.raises(ValueError, match="positive size"):
        KeyPart("name", "prefix")
    with pytest.raises(ValueError, match="several keys"):
        conjunction(KeyPart("name", "tokens"), KeyPart("zip", "whole"))


@pytest.mark.parametrize(
    ("value", "n_profiles"),
    [
        ("id", 200),
        ("id DIV 4", 50),
        ("greatest(id, 1)", 200),
        ("greatest(id, 49)", 151),
    ],
)
def test_exact_duplicates_are_grouped_only_when_cost_effective(
    spark, value, n_profiles
):
    profiled_df = with_profiles(spark.range(200).withColumn("v", F.expr(value)), ["v"])
    assert select_representatives(profiled_df).agg(
        F.count("*"), F.sum("copies")
    ).first() == (n_profiles, 200)


def test_large_duplicate_group_is_collapsed_while_small_groups_are_skipped(spark):
    records = spark.range(2000).withColumn(
        "v", F.expr("least(greatest(id, 499), 1998)")
    )
    duplicate_groups = select_representatives(with_profiles(records, ["v"])).filter(
        "copies > 1"
    )
    assert bag(duplicate_groups.select("id", "copies")) == bag([(0, 500)])


def test_profile_pairs_expand_to_record_pairs(spark):
    rows = [(record_id, "a" if record_id % 2 else "b") for record_id in range(15)] + [
        (15, "c")
    ]
    profiled_df = group_exact_duplicates(
        create_local_df(spark, rows, "id bigint, v string"), ["v"]
    )
    schema = "id_a bigint, id_b bigint, copies_a bigint, copies_b bigint"
    pairs = create_local_df(spark, [(0, 1, 8, 7), (1, 1, 7, 7), (1, 15, 7, 1)], schema)
    expected = [(a, b) for (a, x), (b, y) in combinations(rows, 2) if "a" in (x, y)]
    assert bag(expand_to_record_pairs(pairs, profiled_df, band_rows=3)) == bag(expected)


@pytest.mark.parametrize("run_rows", [1, 3, 10])
def test_sorted_neighbourhood_window_spans_run_boundaries(spark, run_rows):
    records = create_local_df(spark, [*BLOCKS, (99, None)], "id bigint, name string")
    sorted_ids = [
        record_id for record_id, _ in sorted(BLOCKS, key=lambda row: row[::-1])
    ]
    expected = [
        (*sorted(pair), gap)
        for gap in (1, 2, 3, 4)
        for pair in zip(sorted_ids, sorted_ids[gap:])
    ]
    assert bag(
        blocking.sorted_neighbourhood_pairs(records, "name", 4, run_rows)
    ) == bag(expected)
