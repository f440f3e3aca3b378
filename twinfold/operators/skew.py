"""Skew-resistant joins, filters and group operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinfold.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    get_shuffle_partitions,
)

MAX_BROADCAST_ROWS = 1_000_000
MAX_HEAVY_KEYS = 1_000_000
SLICE_ROWS = 10_000
_SAMPLES_PER_KEY = 20
# Bloom filter sizing: 64-bit words per slot, target hashes per slot, and maximum number of slots.
_SLOT_WORDS = 4
_HASHES_PER_SLOT = 16
_MAX_SLOTS = 1_000_000


def is_small(n_rows: int | None) -> bool:
    """Return whether ``n_rows`` fixed-width rows fit in one task. False if the count is unknown."""
    return n_rows is not None and n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit. Assumes fixed-width columns."""
    return F.broadcast(rows) if is_small(n_rows) else rows


def broadcast_heavy_keys(
    keys: DataFrame, weight: str
) -> tuple[DataFrame | None, float]:
    """Return the heavy keys with a broadcast hint, and the total ``weight`` of all keys.

    The DataFrame is None if the total is zero. A key is heavy if it accounts for at least
    1 / ``MAX_HEAVY_KEYS`` of the total, which caps the result at that many rows. Lighter keys are
    too small a share of the work to need skew handling.
    """
    keys, metrics = materialize_with_metrics(
        keys, total=F.expr(f"coalesce(sum({weight}), 0D)")
    )
    heavy_keys = keys.filter(F.expr(weight) >= metrics["total"] / MAX_HEAVY_KEYS)
    return F.broadcast(heavy_keys) if metrics["total"] else None, metrics["total"]


def prepare_key_set(keys: DataFrame) -> DataFrame:
    """Deduplicate and materialize ids or hashes for the right side of semi and anti joins.

    A small key set is broadcast, so it can filter a large table without shuffling that table.
    """
    return broadcast_if_small(*materialize_with_count(keys.distinct()))


def prefilter_by_hashes(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, n_hashes: int
) -> DataFrame:
    """Keep rows whose ``hash_col`` is in ``hashes``, without shuffling them.

    The result may include false positives.
    """
    return split_by_hashes(rows, hash_col, hashes, n_hashes)[0]


def split_by_hashes(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, n_hashes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those that may match ``hashes`` and the rest.

    If there are too many hashes to broadcast, a Bloom filter of bounded size is broadcast instead.
    Its false positive rate is low up to tens of millions of hashes and rises gradually beyond that.
    """
    hashes = hashes.toDF("_wanted")
    lookup_hash = F.col("_wanted")
    if is_small(n_hashes):
        return _split_by_join(rows, hashes, [hash_col == lookup_hash])
    n_slots = min(n_hashes // _HASHES_PER_SLOT + 1, _MAX_SLOTS)
    words = range(_SLOT_WORDS)

    def slot_index(value: Column) -> Column:
        return F.shiftrightunsigned(value, 6 * _SLOT_WORDS) % n_slots

    def bit_mask(value: Column, word: int) -> Column:
        bit_position = F.shiftright(value, 6 * word).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.expr("1L"), bit_position)

    bloom_filter = hashes.groupBy(slot_index(lookup_hash).alias("_slot")).agg(
        *(
            F.bit_or(bit_mask(lookup_hash, word)).alias(f"_word_{word}")
            for word in words
        )
    )
    bit_conditions = [
        F.col(f"_word_{word}").bitwiseAND(bit_mask(hash_col, word)) != 0
        for word in words
    ]
    slot_condition = slot_index(hash_col) == F.col("_slot")
    return _split_by_join(
        rows, materialize(bloom_filter), [slot_condition, *bit_conditions]
    )


def _split_by_join(
    rows: DataFrame, lookup_df: DataFrame, conditions: list[Column]
) -> tuple[DataFrame, DataFrame]:
    lookup_df = F.broadcast(lookup_df)
    return rows.join(lookup_df, conditions, "left_semi"), rows.join(
        lookup_df, conditions, "left_anti"
    )


def split_by_key_frequency(
    rows: DataFrame, keys: Sequence[str], limit: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``keys`` may occur more than ``limit`` times and the rest.

    Rows with equal keys stay together. Only hashes are shuffled, but ``rows`` is read three times.
    """
    key_hash = F.xxhash64(*keys)
    frequent_hashes = (
        rows.groupBy(key_hash.alias("_hash")).count().filter(f"count > {limit}")
    )
    return split_by_hashes(
        rows, key_hash, *materialize_with_count(frequent_hashes.select("_hash"))
    )


def sparse_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``table``, skipping the shuffle for most unmatched rows. Reads ``rows`` twice."""
    if rows.schema[key].dataType != table.schema[key].dataType:
        # Equal values of different types have different hashes.
        return rows.join(table, key, "left")
    table, n_table_rows = materialize_with_count(table)
    key_hash = F.xxhash64(key)
    candidates, unmatched = split_by_hashes(
        rows, key_hash, table.select(key_hash), n_table_rows
    )
    return candidates.join(table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    """Estimate the ``count`` per key. Reliable for keys with at least ``resolution`` rows.

    Like Spark's range partition bounds, the estimate is sampled and used only for load balancing.
    The joins that use it process all rows, so their results do not depend on its accuracy.
    """
    fraction = min(1.0, _SAMPLES_PER_KEY / resolution)
    return (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"count(*) / {fraction}D AS count"))
    )


def find_hot_keys(
    rows: DataFrame, *hashes: Column, limit: int = SLICE_ROWS
) -> DataFrame | None:
    """Return each ``_key_hash`` estimated to exceed ``limit`` rows, or None if there are none.

    The ``_slices`` column holds the number of salt buckets for the key.
    """
    key_hashes = rows.select(F.explode(F.array(*hashes)).alias("_key_hash"))
    counts = estimate_key_counts(key_hashes, ["_key_hash"], limit).filter(
        f"count > {limit}"
    )
    salt_counts = counts.selectExpr("_key_hash", f"ceil(count / {limit}) AS _slices")
    return broadcast_heavy_keys(salt_counts, "_slices")[0]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Run an inner, left or semi join, salting the ``rows`` whose keys are in ``hot_keys``.

    ``table`` should have few rows per hot key, since they are replicated to every salt bucket.
    """
    if hot_keys is None:
        return rows.join(table, list(keys), how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(
            hot_keys, F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_key_hash, _slices)", f"{salt_sql} AS _slice"
        )

    rows = add_salt(rows, "pmod(xxhash64(*), coalesce(_slices, 1))")
    table = add_salt(table, "explode(sequence(0L, coalesce(_slices, 1) - 1))")
    return rows.join(table, [*keys, "_slice"], how).drop("_slice")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, salting hot keys.

    ``rows`` is read twice. If the table's row count (``counted``) is known and small, the table is
    broadcast instead and no salting is needed.
    """
    if is_small(counted):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, find_hot_keys(rows, F.xxhash64(*keys)))


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    counted: int | None = None,
    **totals: Column,
) -> DataFrame:
    """Add group-level aggregates to each row. Null keys are grouped like any other value.

    A window sorts each group in a single task, so it is used only if the row count (``counted``) is
    known and small. Otherwise rows are salted on ``salt_by``, and each group's aggregates are
    replicated only to the salt values that occur in that group.
    """
    if is_small(counted):
        group_window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: total.over(group_window) for name, total in totals.items()}
        )
    n_salts = get_shuffle_partitions(rows.sparkSession) * 4
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    group_key = F.struct(*keys)
    group_totals = (
        salted.groupBy(*keys)
        .agg(
            F.collect_set("_salt").alias("_salts"),
            *(c.alias(name) for name, c in totals.items()),
        )
        .select(
            F.explode("_salts").alias("_group_salt"), group_key.alias("_group"), *totals
        )
    )
    # Put the hash first so that the sort-merge join has a cheap leading sort key.
    join_conditions = [
        F.xxhash64(group_key) == F.xxhash64("_group"),
        F.expr("_salt = _group_salt"),
        group_key == F.col("_group"),
    ]
    return salted.join(group_totals.hint("merge"), join_conditions).drop(
        "_salt", "_group_salt", "_group"
    )


def join_groups_to_members(
    members: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    counted: int | None = None,
) -> DataFrame:
    """Left-join ``members`` to ``groups`` (one row per group), salting large groups.

    Both sides must hold the group's member count in the ``size`` column, and members need an
    ``id``. If the number of groups (``counted``) is known and small, they are broadcast to avoid
    shuffling the members.
    """
    if is_small(counted):
        return members.join(F.broadcast(groups.drop(size)), list(keys), "left")
    max_salt_sql = f"({size} - 1) DIV {SLICE_ROWS}"
    members = members.withColumn(
        "_slice", F.expr(f"pmod(xxhash64(id), {max_salt_sql} + 1)")
    )
    groups = groups.withColumn(
        "_slice", F.expr(f"explode(sequence(0L, {max_salt_sql}))")
    )
    return members.join(groups.drop(size), [*keys, "_slice"], "left").drop("_slice")


def first_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For small limits, Spark's window group limit optimization prunes each group before the shuffle.
    For larger limits, a first pass over salted groups has the same effect.
    """

    def take_top_n(df: DataFrame, groups: Sequence[Column | str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
        return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)

    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark)))
        rows = take_top_n(rows, [*keys, salt])
    return take_top_n(rows, keys)
