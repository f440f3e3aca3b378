"""Helpers for DataFrames whose rows hold whole text blocks or binary chunks for shuffling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from twinfold.llm.texts import (
    Columns,
    arrow_schema,
    bytes_to_binary_array,
    slice_batches,
    build_record_batch,
    texts_to_bytes,
)
from twinfold.session import materialize, new_intermediate_path

# Rows are large, so Parquet must check the row group size starting from the first row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8_000_000,
    "parquet.page.size.row.check.min": 1,
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving their sort order."""
    return ((hashes >> 32) * n_buckets >> 32).astype(np.int64)


def to_binary_chunks(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the rows of ``values`` into one binary chunk per pair of adjacent ``offsets``."""
    return bytes_to_binary_array(
        values.ravel().view(np.uint8), offsets * values[:1].nbytes
    )


def from_binary_chunks(
    chunks: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    combined = (
        chunks.combine_chunks() if isinstance(chunks, pa.ChunkedArray) else chunks
    )
    return texts_to_bytes(combined)[0].view(dtype)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``slice_bytes`` of ``text``."""
    output_schema = arrow_schema(schema)

    def process_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, limit=slice_bytes):
            yield build_record_batch(func(batch), output_schema)

    return docs.mapInArrow(process_slices, schema)


def map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each row, passed as a single-row record batch."""
    output_schema = arrow_schema(schema)

    def process_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield build_record_batch(func(batch[i : i + 1]), output_schema)

    return df.mapInArrow(process_rows, schema)


def map_groups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` by ``keys`` and apply ``func`` to each key in ``left``."""
    output_schema = arrow_schema(schema)

    def process_group(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not left_group.num_rows:
            return output_schema.empty_table()
        return pa.table(
            build_record_batch(func(left_group, right_group), output_schema)
        )

    # toDF assigns new expression IDs, which avoids ambiguous column references between the sides.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(process_group, schema)


def store_large_rows(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to an intermediate table and compute aggregate ``metrics`` in the same pass."""
    spark = df.sparkSession
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()] or [
        F.count("*")
    ]
    path = new_intermediate_path(spark)
    df.observe(observation, *metric_cols).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path), observation.get


def checkpoint_partitioned(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` so that later joins on ``key`` do not need to shuffle or sort it.

    AQE is temporarily disabled because a checkpoint only retains its partitioning without it.
    """
    conf = df.sparkSession.conf
    previous_aqe = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, "false")
    try:
        return materialize(df.repartition(key).sortWithinPartitions(key))
    finally:
        conf.set(_AQE_ENABLED_KEY, previous_aqe)
