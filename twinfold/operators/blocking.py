"""Blocking: restrict comparisons to records that share a blocking key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.block_rules import BlockRule, FunctionPart, KeyPart
from twinfold.functions.pairs import ordered_pair, pair_count
from twinfold.operators.frames import explode_non_null
from twinfold.operators.ordering import ROWS_PER_RUN, split_into_overlapping_runs
from twinfold.operators.pair_counting import count_pairs_sharing_keys
from twinfold.operators.pairing import pairs_sharing_keys, pairs_within_blocks
from twinfold.operators.skew import broadcast_if_small, first_per_group
from twinfold.session import materialize, materialize_with_count
from twinfold.settings import Settings


def with_key_parts(
    records: DataFrame, rules: Sequence[BlockRule]
) -> tuple[DataFrame, dict[KeyPart | FunctionPart, str]]:
    """Add one column per distinct key part; return the DataFrame and a part-to-column mapping."""
    parts = dict.fromkeys(part for rule in rules for part in rule.parts)
    part_cols = {part: f"_part_{i}" for i, part in enumerate(parts)}
    return (
        records.select("*", *(part.column().alias(part_cols[part]) for part in parts)),
        part_cols,
    )


def with_rule_keys(records: DataFrame, rules: Sequence[BlockRule]) -> DataFrame:
    """Add ``rule_keys``, which holds one array of distinct blocking keys per rule."""
    with_parts, part_cols = with_key_parts(records, rules)
    key_arrays_sql = ", ".join(rule.keys_sql(part_cols) for rule in rules)
    rule_keys = F.expr(f"cast(array({key_arrays_sql}) AS array<array<string>>)")
    return with_parts.withColumn("rule_keys", rule_keys).drop(*part_cols.values())


def all_keys_sql(scoped: bool) -> str:
    """Return SQL for the distinct keys in ``rule_keys``, prefixed by rule index if ``scoped``."""
    if not scoped:
        return "array_distinct(flatten(rule_keys))"
    add_prefix_sql = "(keys, rule) -> transform(keys, key -> concat(rule, ':', key))"
    return f"flatten(transform(rule_keys, {add_prefix_sql}))"


def with_keys(
    records: DataFrame, rules: Sequence[BlockRule], scoped: bool = False
) -> DataFrame:
    """Add ``keys``, a flat array of the record's blocking keys across all rules."""
    keys = F.expr(all_keys_sql(scoped))
    return with_rule_keys(records, rules).withColumn("keys", keys).drop("rule_keys")


def explode_keys_by_rule(records: DataFrame, rules: Sequence[BlockRule]) -> DataFrame:
    """Return one row per record and rule that yields keys, adding ``rule_id`` and ``keys``."""
    per_rule = explode_non_null(
        with_rule_keys(records, rules), "rule_keys", "keys", "rule_id"
    )
    return per_rule.filter("size(keys) > 0").drop("rule_keys")


def build_blocking_map(records: DataFrame, rules: Sequence[BlockRule]) -> DataFrame:
    """Build the blocking map, with one row per ``record_id``, ``rule_id`` and ``block_key``."""
    entries = explode_non_null(
        explode_keys_by_rule(records, rules), "keys", "block_key"
    )
    return entries.selectExpr("id AS record_id", "rule_id", "block_key")


def candidate_pairs(
    records: DataFrame, rules: Sequence[BlockRule], scoped: bool = False
) -> DataFrame:
    """Return each pair of records that share a blocking key exactly once, with ``id_a < id_b``.

    The columns of both records are included with the suffixes ``_a`` and ``_b``; Catalyst prunes
    unused ones. ``block_key`` is the smallest shared key.
    """
    return pairs_sharing_keys(with_keys(records, rules, scoped))


def pairs_by_rule(
    records: DataFrame,
    rules: Sequence[BlockRule],
    condition: str = "id_a < id_b",
    ids_only: bool = False,
) -> DataFrame:
    """Return scoped candidate pairs with their matching ``rule_ids`` and ``n_shared_keys``.

    By default, all of a record's columns and keys are replicated into each of its blocks, so the
    cost is quadratic in the number of rules. With ``ids_only``, only ids are replicated and each
    pair's shared keys are aggregated afterwards, which suits a large number of selective rules.
    """
    if ids_only and rules:
        entries = build_blocking_map(records, rules).withColumnRenamed(
            "record_id", "id"
        )
        # Encode each pair's rules as a bitmask, which Spark can aggregate without sorting.
        words = range(len(rules) // 64 + 1)
        mask = "bit_or(if(rule_id DIV 64 = {0}, shiftleft(1L, rule_id % 64), 0L)) AS _bits_{0}"
        decoded = (
            f"if(getbit(_bits_{n // 64}, {n % 64}) = 1, {n}, -1)"
            for n in range(len(rules))
        )
        rule_ids = f"array_remove(cast(array({', '.join(decoded)}) AS array<int>), -1) AS rule_ids"
        return (
            pairs_within_blocks(entries, ["rule_id", "block_key"], condition)
            .groupBy("id_a", "id_b")
            .agg(
                F.expr("int(count(*)) AS n_shared_keys"),
                *(F.expr(mask.format(w)) for w in words),
            )
            .selectExpr("id_a", "id_b", rule_ids, "n_shared_keys")
        )
    rule_ids = "transform(_shared, key -> int(substring_index(key, ':', 1)))"
    return (
        pairs_sharing_keys(with_keys(records, rules, scoped=True), condition)
        .withColumn("_shared", F.array_intersect("keys_a", "keys_b"))
        .selectExpr(
            "*",
            f"sort_array(array_distinct({rule_ids})) AS rule_ids",
            "size(_shared) AS n_shared_keys",
        )
        .drop("_shared")
    )


def pairs_in_small_blocks(
    records: DataFrame, rules: Sequence[BlockRule], max_block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Generate pairs from loose rules, dropping blocks of more than ``max_block_size`` records.

    Returns the pairs with their ``n_shared_keys``, and the dropped blocks with their sizes.
    """
    entries = explode_non_null(with_keys(records, rules), "keys", "block_key").select(
        "id", "block_key"
    )
    dropped_blocks = (
        entries.groupBy("block_key")
        .agg(F.expr("count(*) AS block_size"))
        .filter(f"block_size > {max_block_size}")
    )
    # Keeping max_block_size + 1 records per block is enough to detect oversized blocks.
    blocks = (
        first_per_group(entries, ["block_key"], ["id"], max_block_size + 1, "place")
        .groupBy("block_key")
        .agg(F.expr("sort_array(collect_list(id)) AS ids"))
        .filter(f"size(ids) BETWEEN 2 AND {max_block_size}")
    )
    pairs = (
        explode_non_null(blocks, "ids", "id_b", "place")
        .selectExpr("explode(slice(ids, 1, place)) AS id_a", "id_b")
        .groupBy("id_a", "id_b")
        .agg(F.expr("int(count(*)) AS n_shared_keys"))
    )
    return pairs, dropped_blocks


def sorted_neighbourhood_pairs(
    records: DataFrame, field: str, n_neighbours: int, rows_per_run: int = ROWS_PER_RUN
) -> DataFrame:
    """Pair each record with the next ``n_neighbours`` by ``field``; ``gap`` is their row offset."""
    non_null = records.filter(F.col(field).isNotNull()).select("id", field)
    lead_ids_sql = ", ".join(
        f"lead(id, {offset}) OVER (PARTITION BY run ORDER BY position)"
        for offset in range(1, n_neighbours + 1)
    )
    runs = (
        split_into_overlapping_runs(non_null, [field, "id"], n_neighbours, rows_per_run)
        .withColumn("following", F.expr(f"array({lead_ids_sql})"))
        .filter("NOT is_overlap")
    )
    return explode_non_null(runs, "following", "other", "place").select(
        *ordered_pair("id", "other"), F.expr("place + 1 AS gap")
    )


def preview_pairs(entries: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` smallest id pairs that share a ``key``, without generating all pairs.

    The minimum id (``leader``) of a multi-record block is ``id_a`` in at least one pair. It is
    therefore enough to pair the smallest members of the blocks of the ``limit`` smallest leaders.
    """
    blocks = entries.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    blocks = blocks.filter("leader < last")
    min_ids = blocks.select("leader").distinct().orderBy("leader").limit(limit)
    key_hashes = blocks.join(min_ids, "leader").selectExpr("xxhash64(key) AS wanted")
    key_filter = broadcast_if_small(*materialize_with_count(key_hashes))
    members = entries.join(key_filter, F.expr("xxhash64(key) = wanted"), "left_semi")
    first_members = materialize(
        first_per_group(members, ["key"], ["id"], limit + 1, "place")
    )
    pairs = pairs_within_blocks(first_members, ["key"]).select("id_a", "id_b")
    return pairs.distinct().orderBy("id_a", "id_b").limit(limit)


def blocking_summary(
    records: DataFrame, settings: Settings, preview_limit: int = 50
) -> DataFrame:
    """Return one row with pair counts before and after blocking, rule names and a pair preview."""
    keyed = with_keys(records, settings.rules, settings.scoped).select("id", "keys")
    keyed, n_records = materialize_with_count(keyed)
    preview = preview_pairs(
        explode_non_null(keyed, "keys", "key").drop("keys"), preview_limit
    )
    preview = preview.selectExpr("sort_array(collect_list(struct(id_a, id_b)))")
    return count_pairs_sharing_keys(keyed).select(
        pair_count(str(n_records)).alias("nb_original_pairs"),
        F.col("n_pairs").alias("nb_block_pairs"),
        F.lit([rule.name for rule in settings.rules])
        .cast("array<string>")
        .alias("predicates"),
        preview.scalar().alias("record_pairs"),
    )
