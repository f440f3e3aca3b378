"""Joins that generate candidate record pairs.

A block of m records requires m(m-1)/2 comparisons, all of which a plain join on the block key
would run in one task. To avoid this skew, large blocks are hash-partitioned into bands, and each
pair of bands forms a tile of bounded size. Tiles are distributed across the cluster without
dropping or duplicating pairs (Kolb, Thor and Rahm, "Load Balancing for MapReduce-based Entity
Resolution", ICDE 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from twinfold.functions.quoting import identifier
from twinfold.operators.frames import explode_non_null, with_suffix
from twinfold.operators.skew import (
    broadcast_heavy_keys,
    broadcast_if_small,
    estimate_key_counts,
    find_hot_keys,
    is_small,
    prefilter_by_hashes,
    salted_join,
)
from twinfold.session import materialize, materialize_with_count, get_shuffle_partitions

ROWS_PER_BAND = 400
COMPARISONS_PER_TASK = 5_000_000
MAX_TASKS = 200_000

# A block is dense if its pair count exceeds this value squared. Also the prefilter's band size.
CROWDED_ROWS = 4_000
# Each record is replicated once per band, so past CROWDED_BANDS the bands grow instead, by a factor
# of up to MAX_WIDENING. Each task then passes them to the prefilter in chunks.
CROWDED_BANDS, MAX_WIDENING = 12, 32

# Takes the two bands of a tile and yields batches of (left, right) row indices of candidate pairs.
PairPrefilter = Callable[
    [pa.RecordBatch, pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]
]

# When two records share several blocks, this holds only in the block of their smallest common key.
# Each pair is therefore generated once, which avoids a shuffle to deduplicate pairs.
FIRST_SHARED_KEY_CONDITION = "NOT arrays_overlap(smaller_keys_a, smaller_keys_b)"


def pairs_within_blocks(
    rows: DataFrame,
    block: Sequence[str],
    condition: str = "id_a < id_b",
    band_rows: int = ROWS_PER_BAND,
    sieve: PairPrefilter | None = None,
    skip_loners: bool = False,
) -> DataFrame:
    """Self-join ``rows`` on the ``block`` columns and keep pairs that satisfy the SQL ``condition``.

    Rows must have an ``id``. Columns other than ``block`` get the suffixes ``_a`` and ``_b``. Put
    all equi-join keys in ``block``: an equality in ``condition`` causes an extra shuffle. If a
    ``sieve`` prefilter is given, dense blocks return only the pairs it selects, with
    ``id_a <= id_b``.

    With ``skip_loners``, rows are first counted per block hash so that unpaired rows can be dropped
    before the shuffle. This helps when rows are wide and many blocks are singletons.
    """
    if skip_loners:
        sizes, n_blocks = materialize_with_count(
            _find_blocks_with_pairs(rows, block, condition)
        )
        rows = prefilter_by_hashes(
            rows, F.xxhash64(*block), sizes.select("_block"), n_blocks
        )
    else:
        sizes = _estimate_block_sizes(rows, block, "a", band_rows)
    large, n_tasks = _find_large_blocks(
        sizes.selectExpr("*", "_rows_a AS _rows_b"), band_rows
    )
    if sieve and (dense_blocks := _find_dense_blocks(large, block, band_rows)):
        non_dense_pairs = pairs_within_blocks(
            dense_blocks.outside(rows), block, condition, band_rows
        )
        return non_dense_pairs.unionByName(
            dense_blocks.sift(sieve, rows).where(condition)
        )
    if large is None:
        return _join_with_fixed_partitions(rows, rows, block, n_tasks).where(condition)
    # Each tile contains both of its bands, so both sides of the join can reuse one shuffle.
    tiled = _with_bands(rows, large, block, "a", "b", band_rows).selectExpr(
        "* EXCEPT (_band_a, _band_b)",
        "_band_a AS _band",
        "least(_band_a, _band_b) AS _low",
        "greatest(_band_a, _band_b) AS _high",
    )
    return (
        _join_with_fixed_partitions(tiled, tiled, [*block, "_low", "_high"], n_tasks)
        .where(f"(_band_a <> _band_b OR _low = _high) AND ({condition})")
        .drop("_band_a", "_band_b", "_low", "_high")
    )


def pairs_across_tables(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    condition: str = "true",
    band_rows: int = ROWS_PER_BAND,
    sieve: PairPrefilter | None = None,
) -> DataFrame:
    """Like ``pairs_within_blocks``, with ``_a`` from ``left`` and ``_b`` from ``right``.

    Optimized for a small ``left`` and a large ``right``, which is prefiltered by block hash before
    the shuffle. If ``left`` also has many blocks, it is prefiltered in the same way.
    """
    block_hash = F.xxhash64(*block)
    left_hashes, n_left_hashes = materialize_with_count(
        left.select(block_hash.alias("_wanted")).distinct()
    )
    right = materialize(
        prefilter_by_hashes(right, block_hash, left_hashes, n_left_hashes)
    )
    if not is_small(n_left_hashes):
        right_hashes_and_count = materialize_with_count(
            right.select(block_hash.alias("_found")).distinct()
        )
        left = prefilter_by_hashes(left, block_hash, *right_hashes_and_count)
    sizes = _estimate_block_sizes(left, block, "a", band_rows).join(
        _estimate_block_sizes(right, block, "b", band_rows), "_block", "full"
    )
    large, n_tasks = _find_large_blocks(sizes, band_rows)
    if sieve and (dense_blocks := _find_dense_blocks(large, block, band_rows)):
        dense_pairs = dense_blocks.sift(sieve, left, right).where(condition)
        left = dense_blocks.outside(left)
        right = dense_blocks.outside(right)
        return pairs_across_tables(
            left, right, block, condition, band_rows
        ).unionByName(dense_pairs)
    if large is None:
        return _join_with_fixed_partitions(left, right, block, n_tasks).where(condition)
    left = _with_bands(left, large, block, "a", "b", band_rows)
    right = _with_bands(right, large, block, "b", "a", band_rows)
    band_cols = ["_band_a", "_band_b"]
    return (
        _join_with_fixed_partitions(left, right, [*block, *band_cols], n_tasks)
        .where(condition)
        .drop(*band_cols)
    )


def explode_block_keys(records: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per ``block_key``, with preceding keys in ``smaller_keys``."""
    exploded = explode_non_null(
        records.withColumn("keys", F.sort_array("keys")), "keys", "block_key", "_place"
    )
    return exploded.withColumn("smaller_keys", F.expr("slice(keys, 1, _place)")).drop(
        "_place"
    )


def pairs_sharing_keys(
    records: DataFrame,
    condition: str = "id_a < id_b",
    within: Sequence[str] = (),
    sieve: PairPrefilter | None = None,
) -> DataFrame:
    """Return each pair of records whose ``keys`` arrays overlap once, with both records' columns.

    Keys must be distinct within each array. Records are paired only if they also match on the
    ``within`` columns. If given, ``sieve`` prefilters the pairs of dense blocks.
    """
    dedup_condition = f"({condition}) AND {FIRST_SHARED_KEY_CONDITION}"
    block = [*within, "block_key"]
    pairs = pairs_within_blocks(
        explode_block_keys(records),
        block,
        dedup_condition,
        sieve=sieve,
        skip_loners=True,
    )
    return pairs.drop("smaller_keys_a", "smaller_keys_b")


def look_up_by_keys(
    probes: DataFrame,
    reference: DataFrame,
    condition: str = "true",
    sieve: PairPrefilter | None = None,
) -> DataFrame:
    """Return unique pairs of probe (``_a``) and reference (``_b``) records with shared ``keys``."""
    dedup_condition = f"({condition}) AND {FIRST_SHARED_KEY_CONDITION}"
    exploded_sides = explode_block_keys(probes), explode_block_keys(reference)
    pairs = pairs_across_tables(
        *exploded_sides, ["block_key"], dedup_condition, sieve=sieve
    )
    return pairs.drop("smaller_keys_a", "smaller_keys_b")


def join_pair_records(
    pairs: DataFrame, records: DataFrame, how: str = "inner", by: Sequence[str] = ()
) -> DataFrame:
    """Join ``records`` to ``pairs`` on ``id_a`` and ``id_b``, suffixing the record columns.

    Both inputs are read twice, so materialize them if they are expensive to compute.
    """
    return salted_join_pair_records(pairs, records, how, by, find_skewed_ids(pairs, by))


def find_skewed_ids(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame | None:
    """Return the hashes of ids that occur in enough pairs to need a salted join, or None."""
    return find_hot_keys(pairs, F.xxhash64(*by, "id_a"), F.xxhash64(*by, "id_b"))


def salted_join_pair_records(
    pairs: DataFrame,
    records: DataFrame,
    how: str,
    by: Sequence[str],
    hot_keys: DataFrame | None,
) -> DataFrame:
    for suffix in ("_a", "_b"):
        suffixed_records = with_suffix(records, suffix, keep=by)
        pairs = salted_join(
            pairs, suffixed_records, [*by, f"id{suffix}"], how, hot_keys
        )
    return pairs


def filter_records_in_pairs(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the records referenced by ``pairs``, so that only those are prepared for comparison.

    If there are too many ids to broadcast, a few false positives are allowed to avoid a shuffle.
    """
    ids = pairs.selectExpr("explode(array(id_a, id_b)) AS id")
    distinct_ids, n_ids = materialize_with_count(ids.distinct())
    # Equal values of different types have different hashes.
    if (
        is_small(n_ids)
        or distinct_ids.schema["id"].dataType != records.schema["id"].dataType
    ):
        return records.join(broadcast_if_small(distinct_ids, n_ids), "id", "left_semi")
    return prefilter_by_hashes(
        records, F.xxhash64("id"), distinct_ids.select(F.xxhash64("id")), n_ids
    )


def _estimate_block_sizes(
    rows: DataFrame, block: Sequence[str], side: str, band_rows: int
) -> DataFrame:
    block_hashes = rows.select(F.xxhash64(*block).alias("_block"))
    return estimate_key_counts(block_hashes, ["_block"], band_rows).toDF(
        "_block", f"_rows_{side}"
    )


def _find_blocks_with_pairs(
    rows: DataFrame, block: Sequence[str], condition: str
) -> DataFrame:
    """Return the sizes of blocks that have multiple rows, or one row that pairs with itself."""
    non_key_cols = [name for name in rows.columns if name not in block]
    suffixed_cols = [
        F.col(identifier(name)).alias(f"{name}_{side}")
        for name in non_key_cols
        for side in "ab"
    ]
    return (
        rows.select(*block, *suffixed_cols)
        .groupBy(F.xxhash64(*block).alias("_block"))
        .agg(F.expr("count(*) AS _rows"), F.expr(f"any({condition}) AS _meets_itself"))
        .where("_rows > 1 OR _meets_itself")
        .selectExpr("_block", "double(_rows) AS _rows_a")
    )


def _find_large_blocks(
    sizes: DataFrame, band_rows: int
) -> tuple[DataFrame | None, int]:
    """Return the sizes of blocks that need tiling (or None) and the task count for the join."""
    large, n_comparisons = broadcast_heavy_keys(
        sizes.where(f"greatest(_rows_a, _rows_b) > {band_rows}"),
        "greatest(_rows_a, 1) * greatest(_rows_b, 1)",
    )
    required_tasks = min(int(n_comparisons / COMPARISONS_PER_TASK), MAX_TASKS)
    return large, max(get_shuffle_partitions(sizes.sparkSession), required_tasks)


@dataclass(frozen=True)
class _DenseBlocks:
    """The ``sizes`` of the blocks worth prefiltering, and the task count for their tiles."""

    block: Sequence[str]
    sizes: DataFrame
    tasks: int

    def outside(self, rows: DataFrame) -> DataFrame:
        return self._filtered(rows, "left_anti")

    def sift(
        self, sieve: PairPrefilter, left: DataFrame, right: DataFrame | None = None
    ) -> DataFrame:
        """Return the pairs in dense blocks that pass the ``sieve`` prefilter.

        If ``right`` is None, self-join ``left`` and return each pair once, with ``id_a <= id_b``.
        """
        block = list(self.block)
        is_self_join = right is None
        tile_keys = [*block, "_band_a", "_band_b"]
        sides = []
        for rows, own, other in (
            (left, "a", "b"),
            (left if is_self_join else right, "b", "a"),
        ):
            dense_rows = self._filtered(rows, "left_semi")
            banded = _with_bands(
                dense_rows, self.sizes, block, own, other, _dense_band_rows_sql()
            )
            record_sql = f"struct(* EXCEPT ({', '.join(tile_keys)})) AS _{own}"
            sides.append(banded.selectExpr(*tile_keys, record_sql))
        predicates = [f"{key} IS NOT NULL" for key in block] + [
            "_band_a <= _band_b"
        ] * is_self_join
        combined = (
            sides[0]
            .unionByName(sides[1], allowMissingColumns=True)
            .where(" AND ".join(predicates))
        )
        # Flatten the output: Spark stalls when scoring many features read from struct columns.
        fields = [combined.schema[key] for key in block] + [
            StructField(field.name + side, field.dataType)
            for side in ("_a", "_b")
            for field in combined.schema[side].dataType
        ]
        schema = to_arrow_schema(StructType(fields))

        def prefilter_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(list(batches))
            for a, b in _prefilter_tile_pairs(rows, sieve, is_self_join):
                keys = rows.select(block).take(np.zeros(len(a), int)).columns
                yield pa.record_batch([*keys, *a.flatten(), *b.flatten()], schema)

        tiled = combined.repartition(self.tasks, *tile_keys).groupBy(*tile_keys)
        return tiled.applyInArrow(prefilter_tile, StructType(fields))

    def _filtered(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self.sizes, F.xxhash64(*self.block) == F.col("_block"), how)


def _find_dense_blocks(
    large: DataFrame | None, block: Sequence[str], band_rows: int
) -> _DenseBlocks | None:
    """Find dense blocks, skipping those where one side is too small to justify an index."""
    if large is None:
        return None
    sizes = large.where(
        f"_rows_a * _rows_b > {CROWDED_ROWS**2} AND least(_rows_a, _rows_b) > {band_rows}"
    )
    if sizes.isEmpty():
        return None
    tile_count_sql = " * ".join(
        f"ceil(_rows_{side} / {_dense_band_rows_sql()})" for side in "ab"
    )
    sizes, n_tiles = broadcast_heavy_keys(sizes, tile_count_sql)
    return _DenseBlocks(block, sizes, min(int(n_tiles), MAX_TASKS))


def _dense_band_rows_sql() -> str:
    """Return a SQL expression for the number of rows per band in a dense block."""
    even_split_sql = f"ceil(greatest(_rows_a, _rows_b) / {CROWDED_BANDS})"
    return f"least(greatest({even_split_sql}, {CROWDED_ROWS}), {CROWDED_ROWS * MAX_WIDENING})"


def _split_band(band: pa.StructArray) -> list[pa.StructArray]:
    """Split a band into even chunks of about ``CROWDED_ROWS`` rows. An empty band has no chunks."""
    n_chunks = max(round(len(band) / CROWDED_ROWS), 1)
    offsets = [len(band) * i // n_chunks for i in range(n_chunks + 1)]
    return [band[start:end] for start, end in pairwise(offsets) if end > start]


def _prefilter_tile_pairs(
    tile: pa.RecordBatch, sieve: PairPrefilter, is_self_join: bool
) -> Iterator[tuple[pa.StructArray, pa.StructArray]]:
    is_diagonal_tile = is_self_join and tile["_band_a"][0] == tile["_band_b"][0]
    left_chunks = _split_band(tile["_a"].drop_null())
    if is_diagonal_tile:
        chunk_pairs = combinations_with_replacement(left_chunks, 2)
    else:
        chunk_pairs = product(left_chunks, _split_band(tile["_b"].drop_null()))
    for left, right in chunk_pairs:
        for left_indices, right_indices in sieve(
            *map(pa.RecordBatch.from_struct_array, (left, right))
        ):
            a = left.take(left_indices)
            b = right.take(right_indices)
            if is_self_join:
                # A chunk joined with itself produces every pair in both orders.
                is_ordered = pc.less_equal(a.field("id"), b.field("id"))
                if left is right:
                    a, b = a.filter(is_ordered), b.filter(is_ordered)
                else:
                    a, b = pc.if_else(is_ordered, a, b), pc.if_else(is_ordered, b, a)
            if len(a):
                yield a, b


def _with_bands(
    rows: DataFrame,
    large: DataFrame,
    block: Sequence[str],
    own: str,
    other: str,
    band_rows: int | str,
) -> DataFrame:
    """Assign each row to one band on its own side and replicate it per band on the other side."""

    def band_count_sql(side: str) -> str:
        return f"greatest(ceil(_rows_{side} / {band_rows}), 1)"

    return (
        rows.withColumn("_block", F.xxhash64(*block))
        .join(large, "_block", "left")
        .selectExpr(
            "* EXCEPT (_block, _rows_a, _rows_b)",
            f"pmod(xxhash64(id), {band_count_sql(own)}) AS _band_{own}",
            f"explode(sequence(0L, {band_count_sql(other)} - 1)) AS _band_{other}",
        )
    )


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Sort-merge join on ``keys`` with a fixed number of partitions.

    The cost scales with the number of pairs rather than input size, so AQE is prevented from
    coalescing partitions or broadcasting a side. Rows are shuffled and radix-sorted by a single
    hash. The keys are compared with BETWEEN, which Catalyst does not extract as extra join keys.
    """
    left, right = (
        with_suffix(
            rows.withColumn("_hash", F.xxhash64(*keys)).repartition(
                n_partitions, "_hash"
            ),
            suffix,
        )
        for rows, suffix in ((left, "_a"), (right, "_b"))
    )
    join_conditions = [
        "_hash_a = _hash_b",
        *(f"{key}_a BETWEEN {key}_b AND {key}_b" for key in keys),
    ]
    return left.join(
        right.hint("merge"), F.expr(" AND ".join(join_conditions))
    ).selectExpr(
        *(f"{key}_a AS {key}" for key in keys),
        f"* EXCEPT ({', '.join(f'{key}_a, {key}_b' for key in ['_hash', *keys])})",
    )
