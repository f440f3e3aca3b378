"""Corpus-wide lookups for every word or byte, shuffling only a few bytes per lookup.

Rows are packed into compressed blocks and materialized once. Each block sends fixed-width request
entries to buckets of bounded size, each bucket computes one response per entry, and the responses
are joined back to their block in request order. This avoids shuffling IDs or positions, and a block
requests each key only once, regardless of how often it occurs in the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import run_offsets, run_start_mask
from twinfold.llm.texts import (
    Columns,
    arrow_schema,
    bytes_to_binary_array,
    slice_batches,
    build_record_batch,
    texts_to_bytes,
)
from twinfold.session import (
    materialize_with_metrics,
    get_shuffle_partitions,
    shuffles_released,
)

PACKED_SCHEMA = "weight bigint, payload binary"
_MESSAGE_SCHEMA = "block bigint, bucket bigint, entries binary"

COUNTS_PER_BUCKET = 1_500_000
_COUNT_DTYPE = np.dtype([("key", "u4"), ("count", "u1")])


class Blocks(NamedTuple):
    """A materialized table of ``block`` and ``payload``, and the total weight of its blocks."""

    table: DataFrame
    weight: int


class BlockRequest(NamedTuple):
    """A block's request: ``entries`` routed by sorted, uniformly distributed 64-bit ``keys``.

    ``conclude`` converts the responses, one per entry, into the block's result.
    """

    keys: np.ndarray
    entries: np.ndarray
    conclude: Callable[[np.ndarray], Columns]


class BucketHandler(NamedTuple):
    """Computes one response per entry in a bucket, which receives all entries for its keys."""

    answer: Callable[[np.ndarray], np.ndarray]
    entry_type: np.dtype
    answer_type: np.dtype


def serialize_block(batch: pa.RecordBatch, weight: int) -> Columns:
    """Serialize and compress a record batch into one ``PACKED_SCHEMA`` row."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return {"weight": [weight], "payload": [zstandard.compress(sink.getvalue())]}


def deserialize_block(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(payload.as_buffer())
    ).read_next_batch()


def store_blocks(packed_df: DataFrame) -> Blocks:
    blocks_df = packed_df.withColumn("block", F.monotonically_increasing_id())
    with shuffles_released(packed_df.sparkSession):
        table, metrics = materialize_with_metrics(blocks_df, weight=F.sum("weight"))
    return Blocks(table.select("block", "payload"), metrics["weight"] or 0)


def build_text_blocks(docs: DataFrame) -> Blocks:
    """Pack all columns of ``docs`` into blocks, weighted by the size of ``text`` in bytes."""
    schema = arrow_schema(PACKED_SCHEMA)

    def pack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield build_record_batch(
                serialize_block(batch, batch["text"].nbytes), schema
            )

    return store_blocks(docs.mapInArrow(pack_slices, PACKED_SCHEMA))


def cogroup_blocks(
    blocks: Blocks,
    other_df: DataFrame,
    compute: Callable[[int, pa.RecordBatch, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Call ``compute`` with each block's ID, its rows and the matching rows of ``other_df``."""
    output_schema = arrow_schema(schema)

    def compute_block(block: pa.Table, other_rows: pa.Table) -> pa.Table:
        columns = compute(
            block["block"][0].as_py(),
            deserialize_block(block["payload"][0]),
            other_rows,
        )
        return pa.table(build_record_batch(columns, output_schema))

    blocks_df = blocks.table.toDF(*blocks.table.columns)
    cogrouped = blocks_df.groupBy("block").cogroup(other_df.groupBy("block"))
    return cogrouped.applyInArrow(compute_block, schema)


def exchange_requests(
    blocks: Blocks,
    build_request: Callable[[int, pa.RecordBatch], BlockRequest],
    handler: BucketHandler,
    n_buckets: int,
    schema: str,
) -> DataFrame:
    """Shuffle requests to buckets and compute each block's result from the responses.

    ``build_request`` is called twice per block and must be deterministic.
    """
    n_buckets = max(n_buckets, get_shuffle_partitions(blocks.table.sparkSession))
    message_schema = arrow_schema(_MESSAGE_SCHEMA)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(
                batch["block"].to_pylist(), batch["payload"], strict=True
            ):
                keys, entries, _ = build_request(block_id, deserialize_block(payload))
                buckets = ((keys >> 32) * n_buckets >> 32).astype(np.int64)
                is_run_start = run_start_mask(buckets)
                messages = bytes_to_binary_array(
                    entries.view(np.uint8), run_offsets(is_run_start) * entries.itemsize
                )
                block_ids = np.full(len(messages), block_id)
                columns = {
                    "block": block_ids,
                    "bucket": buckets[is_run_start],
                    "entries": messages,
                }
                yield build_record_batch(columns, message_schema)

    def handle_bucket(bucket: pa.Table) -> pa.Table:
        data, offsets = texts_to_bytes(bucket["entries"].combine_chunks())
        responses = handler.answer(data.view(handler.entry_type)).astype(
            handler.answer_type
        )
        offsets = offsets // handler.entry_type.itemsize * responses.itemsize
        routing_columns = {"block": bucket["block"], "bucket": bucket["bucket"]}
        messages = bytes_to_binary_array(responses.view(np.uint8), offsets)
        return pa.table(
            build_record_batch({**routing_columns, "entries": messages}, message_schema)
        )

    def finalize_block(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> Columns:
        messages = responses.sort_by("bucket")["entries"].to_pylist()
        return build_request(block_id, batch).conclude(
            np.frombuffer(b"".join(messages), handler.answer_type)
        )

    requests_df = blocks.table.mapInArrow(emit_requests, _MESSAGE_SCHEMA)
    return cogroup_blocks(
        blocks,
        requests_df.groupBy("bucket").applyInArrow(handle_bucket, _MESSAGE_SCHEMA),
        finalize_block,
        schema,
    )


def frequency_request(
    keys: np.ndarray, counts: np.ndarray, finalize: Callable[[np.ndarray], Columns]
) -> BlockRequest:
    """Build a ``lookup_key_frequencies`` request from a block's sorted distinct keys and counts."""
    entries = np.empty(len(keys), _COUNT_DTYPE)
    entries["key"], entries["count"] = keys, np.minimum(counts, 255)
    return BlockRequest(keys, entries, finalize)


def lookup_key_frequencies(
    blocks: Blocks,
    build_request: Callable[[int, pa.RecordBatch], BlockRequest],
    n_keys: int,
    schema: str,
) -> DataFrame:
    """Look up the corpus-wide frequency of each block's keys.

    ``n_keys`` is an estimate of the total key count, used to size the buckets.

    All blocks get the same frequency for a key, and it is 1 only if the key is unique in the
    corpus. Higher values are approximate, because counts saturate and keys are truncated before
    the shuffle.
    """
    handler = BucketHandler(_total_counts, _COUNT_DTYPE, np.dtype("u2"))
    return exchange_requests(
        blocks, build_request, handler, n_keys // COUNTS_PER_BUCKET + 1, schema
    )


def _total_counts(entries: np.ndarray) -> np.ndarray:
    _, key_indices = np.unique(entries["key"], return_inverse=True)
    return np.minimum(np.bincount(key_indices, entries["count"]), 65535)[key_indices]
