"""Rank frequent keys by exact count across all blocks, and join the ranks back to each block.

Each block pre-aggregates its keys and hash-partitions the partial counts into buckets, with one row
(a parcel) per block and bucket. Skewed buckets, such as those holding the most frequent words, are
salted into slices whose totals are merged by tree aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    run_offsets,
    run_start_mask,
)
from twinfold.llm.blocks import (
    PACKED_SCHEMA,
    Blocks,
    serialize_block,
    deserialize_block,
)
from twinfold.llm.parcels import hash_to_bucket, map_groups, map_rows
from twinfold.llm.texts import Columns, arrow_schema, build_record_batch
from twinfold.operators.ordering import with_row_index
from twinfold.operators.skew import broadcast_heavy_keys
from twinfold.session import materialize_with_count

COUNTED_BLOCK_SCHEMA = f"{PACKED_SCHEMA}, counted binary"
ENTRIES_PER_TASK = 2_000_000
FAN_IN = 32
# Size a typical bucket at a fraction of task capacity so random variation does not trigger salting.
_BUCKETS_PER_TASK = 4

KeyCounts = tuple[pa.Array, np.ndarray]


class KeyTypeSpec(NamedTuple):
    """Functions to count keys of one SQL type per block, merge them per bucket, and hash them."""

    sql_type: str
    count: Callable[[pa.Array], KeyCounts]
    merge: Callable[[pa.Array, np.ndarray], KeyCounts]
    address: Callable[[pa.Array], np.ndarray]


def build_counted_block(kind: KeyTypeSpec, key_column: pa.Array) -> Columns:
    """Build a ``COUNTED_BLOCK_SCHEMA`` row with the ``key`` column and its non-null value counts."""
    keys, counts = kind.count(key_column.drop_null())
    key_hashes = (kind.address(keys) >> 32).astype(np.uint32)
    order = np.sort(
        key_hashes.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    key_counts = pa.record_batch({"key": keys, "count": counts, "address": key_hashes})
    key_counts = serialize_block(key_counts.take(order.astype(np.uint32)), 0)["payload"]
    return {
        **serialize_block(pa.record_batch({"key": key_column}), len(keys)),
        "counted": key_counts,
    }


class KeyCounter:
    """Count and rank the keys of ``blocks``, whose rows must come from ``build_counted_block``."""

    def __init__(
        self, blocks: Blocks, kind: KeyTypeSpec, capacity: int = ENTRIES_PER_TASK
    ) -> None:
        self._kind = kind
        self._entries = f"keys array<{kind.sql_type}>, counts array<bigint>"
        block_counts = blocks.table.select("block", "counted")
        partition_fn = partial(
            _partition_counts, blocks.weight * _BUCKETS_PER_TASK // capacity + 1
        )
        parcels = map_rows(
            block_counts, partition_fn, f"block bigint, bucket bigint, {self._entries}"
        )
        bucket_sizes = map_rows(
            block_counts, partition_fn, "bucket bigint, size bigint"
        ).groupBy("bucket")
        bucket_sizes = bucket_sizes.agg(
            F.expr(f"ceil(sum(size) / {capacity}) AS n_slices")
        )
        self._sliced, self._n_slices = broadcast_heavy_keys(
            bucket_sizes.filter("n_slices > 1"), "n_slices"
        )
        salt = F.expr("pmod(xxhash64(block), n_slices)")
        self._parcels = self._with_n_slices(parcels).withColumn("slice", salt)

    def ranked(self, min_count: int) -> tuple[DataFrame, int]:
        """Return each ``key`` with a ``count`` of at least ``min_count``, and the number of such keys.

        ``rank`` is zero-based, in descending order of count.
        """
        schema = f"bucket bigint, slice bigint, n_slices bigint, {self._entries}"
        kind = self._kind
        output_schema = arrow_schema(schema)

        def merge(parcels: pa.Table) -> pa.Table:
            return pa.table(
                build_record_batch(
                    _merge_counts(kind, min_count, parcels), output_schema
                )
            )

        parent_slice_columns = {
            "slice": F.expr(f"slice DIV {FAN_IN}"),
            "n_slices": F.expr(f"ceil(n_slices / {FAN_IN})"),
        }
        totals = self._parcels.groupBy("bucket", "slice").applyInArrow(merge, schema)
        slices_merged = 1
        while slices_merged < self._n_slices:
            grouped = totals.withColumns(parent_slice_columns).groupBy(
                "bucket", "slice"
            )
            totals = grouped.applyInArrow(merge, schema)
            slices_merged = slices_merged * FAN_IN
        frequent_keys, n_keys = materialize_with_count(
            totals.selectExpr(
                "bucket", "inline(arrays_zip(keys, counts)) AS (key, count)"
            ),
            True,
        )
        return with_row_index(frequent_keys, [F.desc("count"), "key"], "rank"), n_keys

    def answers(self, ranked: DataFrame) -> DataFrame:
        """Return each ``block``'s ranked ``keys`` and their ``ranks``, possibly over several rows."""
        all_slices = F.expr("explode(sequence(0, n_slices - 1))")
        salted_ranks = self._with_n_slices(ranked.drop("count")).withColumn(
            "slice", all_slices
        )
        schema = f"block bigint, keys array<{self._kind.sql_type}>, ranks array<bigint>"
        return map_groups(
            self._parcels.drop("counts"),
            salted_ranks,
            ["bucket", "slice"],
            _lookup_ranks,
            schema,
        )

    def _with_n_slices(self, rows: DataFrame) -> DataFrame:
        if self._sliced is None:
            return rows.withColumn("n_slices", F.expr("1L"))
        return rows.join(self._sliced, "bucket", "left").fillna(1, ["n_slices"])


def _partition_counts(n_buckets: int, block: pa.RecordBatch) -> Columns:
    key_counts = deserialize_block(block["counted"][0])
    buckets = hash_to_bucket(
        key_counts["address"].to_numpy().astype(np.uint64) << 32, n_buckets
    )
    offsets = run_offsets(run_start_mask(buckets))
    return {
        "block": pa.repeat(block["block"][0], len(offsets) - 1),
        "bucket": buckets[offsets[:-1]],
        "size": np.diff(offsets),
        "keys": to_list_array(offsets, key_counts["key"]),
        "counts": to_list_array(offsets, key_counts["count"]),
    }


def _merge_counts(kind: KeyTypeSpec, min_count: int, parcels: pa.Table) -> Columns:
    entries = (
        parcels["keys"].combine_chunks().flatten(),
        flatten_list_column(parcels["counts"])[0],
    )
    keys, counts = kind.merge(*entries)
    is_final_merge = parcels["n_slices"][0].as_py() == 1
    keep_indices = np.flatnonzero(counts >= (min_count if is_final_merge else 0))
    return {
        **{name: parcels[name][:1] for name in ("bucket", "slice", "n_slices")},
        "keys": to_list_array([0, len(keep_indices)], keys.take(keep_indices)),
        "counts": to_list_array([0, len(keep_indices)], counts[keep_indices]),
    }


def _lookup_ranks(parcels: pa.Table, known: pa.Table) -> Columns:
    lookup_keys = parcels["keys"].combine_chunks()
    indices = pc.index_in(lookup_keys.flatten(), known["key"]).fill_null(-1).to_numpy()
    matched = np.flatnonzero(indices >= 0)
    offsets = np.searchsorted(
        matched, lengths_to_offsets(lookup_keys.value_lengths().to_numpy())
    )
    keys, ranks = (
        known[name].combine_chunks().take(indices[matched]) for name in ("key", "rank")
    )
    return {
        "block": parcels["block"],
        "keys": to_list_array(offsets, keys),
        "ranks": to_list_array(offsets, ranks),
    }
