"""Train word vectors by random indexing and pool them into document embeddings.

Each word has a sparse random index vector of +1/-1 entries, derived from its hash. Its context
vector is the sum of the index vectors in a window around each of its occurrences, including its own
(Sahlgren, "An introduction to random indexing", TKE 2005). Every word in the corpus gets a context
vector. All sums are over integers, so results do not depend on how the rows are partitioned.

A word is a run of letters, digits and non-ASCII characters, or a run of ASCII punctuation. Only the
first letter is lowercased, so all-caps words stay distinct. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    mix64,
    parent_indices,
    run_offsets,
    run_start_mask,
)
from twinfold.llm.blocks import Blocks, serialize_block, cogroup_blocks
from twinfold.llm.parcels import (
    hash_to_bucket,
    from_binary_chunks,
    map_groups,
    map_rows,
    map_slices,
    store_large_rows,
    to_binary_chunks,
)
from twinfold.llm.texts import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    Columns,
    arrow_schema,
    bytes_to_binary_array,
    hashes_of,
    slice_batches,
    build_record_batch,
    texts_to_bytes,
)
from twinfold.session import IntermediateTables, materialize, shuffles_released

# Context vectors are scaled to this norm and rounded, which adds less noise than random indexing.
VECTOR_NORM = 15
# Pooling adds this many zero vectors as smoothing, so very short texts stay near the origin.
PRIOR_WORDS = 8

_SPACE, _SYMBOL, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte in WHITE_SPACE else _SYMBOL if byte in NON_ALPHANUMERIC else _LETTER
    for byte in range(256)
)
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BUCKETS_PER_BLOCK = 16
_MAX_CHUNK_ELEMENTS = 2_000_000
_CONTEXTS_SCHEMA = "bucket bigint, width int, contexts binary"
_BUCKET_SCHEMA = (
    "bucket bigint, words binary, counts binary, vectors binary, n_words bigint"
)


@dataclass(frozen=True)
class IndexingConfig:
    """Random indexing settings: vector ``dimensions`` and the context ``window`` on each side.

    Words with a relative frequency of at least ``1 / max_common`` are broadcast, which caps their
    number at ``max_common``; the rest are fetched from their buckets. Each task holds
    ``block_bytes`` of text, or a single longer text. These two settings do not affect results.
    """

    dimensions: int = 64
    window: int = 2
    max_common: int = 1_000_000
    block_bytes: int = 32_000_000

    def context_type(self, width: int = 8) -> np.dtype:
        """Return the dtype for a word hash and its count and context sums as ``width``-byte ints."""
        int_type = f"i{width}"
        return np.dtype(
            [
                ("word", "u8"),
                ("count", int_type),
                ("sums", int_type, (self.dimensions,)),
            ]
        )

    def index_slots(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return four slots per word: ``d`` means +1 in dimension d, ``d + dimensions`` means -1."""
        return mix64(mix64(word_hashes)).view(np.uint16).reshape(-1, 4) % (
            2 * self.dimensions
        )


class WordVectors(NamedTuple):
    """Materialized buckets of words and their vectors, with the total word count of the corpus."""

    buckets: DataFrame
    n_buckets: int
    n_words: int
    indexing: IndexingConfig


def train_word_vectors(
    docs: DataFrame, indexing: IndexingConfig = IndexingConfig()
) -> WordVectors:
    """Compute the context vector of every word in the ``text`` column.

    Null text is treated as empty. Duplicate rows are all counted.
    """
    texts_df = docs.select("text")
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes * _BUCKETS_PER_BLOCK // indexing.block_bytes + 1
    schema = arrow_schema(_BUCKET_SCHEMA)

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = np.empty(0, indexing.context_type())
        for batch in batches:
            parts = [contexts]
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                dtype = indexing.context_type(width)
                parts.append(
                    _decompress_segments(
                        batch["contexts"].filter(widths == width), dtype
                    )
                )
            contexts = _merge_contexts(np.concatenate(parts))
        yield build_record_batch(
            {"bucket": batch["bucket"][:1], **_finalize_bucket(contexts)}, schema
        )

    sum_contexts = partial(_sum_contexts_by_bucket, indexing, n_buckets)
    partial_sums_df = map_slices(
        texts_df, sum_contexts, _CONTEXTS_SCHEMA, indexing.block_bytes
    )
    with shuffles_released(docs.sparkSession):
        buckets_df, metrics = store_large_rows(
            partial_sums_df.groupBy("bucket").applyInArrow(
                aggregate_bucket, _BUCKET_SCHEMA
            ),
            n_words=F.expr("coalesce(sum(n_words), 0)"),
        )
    return WordVectors(buckets_df, n_buckets, metrics["n_words"], indexing)


def pool_documents(docs: DataFrame, vectors: WordVectors) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``pooled`` word vectors of each row, materialized.

    The first half of ``pooled`` sums over all words and the second over distinct words. Both are
    divided by the total word count, so repetitive text has a small norm in the second half.
    Out-of-vocabulary words and null or empty texts map to zero vectors. Other columns are ignored.
    """
    spark = docs.sparkSession
    indexing = vectors.indexing
    common_broadcast = spark.sparkContext.broadcast(_collect_common_words(vectors))
    texts_df = docs.select("doc_id", "text")
    blocks_df = map_slices(
        texts_df,
        partial(_pool_common_words, common_broadcast),
        "payload binary, rare binary",
        indexing.block_bytes,
    ).withColumn("block", F.monotonically_increasing_id())
    with shuffles_released(spark):
        with IntermediateTables(spark) as intermediates:
            blocks_df, _ = store_large_rows(blocks_df)
        build_requests = partial(_build_vector_requests, vectors.n_buckets)
        serve_requests = partial(_serve_vector_requests, indexing.dimensions)
        key_schema = "block bigint, bucket bigint"
        vocab_df = vectors.buckets.select("bucket", "words", "vectors")
        schema = f"{texts_df.drop('text').schema.toDDL()}, n_words bigint, sums array<bigint>"
        pooled_halves = []
        # Process half of the blocks at a time, so only half of the fetched vectors are on disk.
        for half_df in (
            blocks_df.filter(f"pmod(xxhash64(block), 2) = {parity}")
            for parity in (0, 1)
        ):
            requests_df = map_rows(
                half_df.select("block", "rare"),
                build_requests,
                f"{key_schema}, words binary",
            )
            responses_df = map_groups(
                requests_df,
                vocab_df,
                ["bucket"],
                serve_requests,
                f"{key_schema}, vectors binary",
            )
            sums_df = cogroup_blocks(
                Blocks(half_df.drop("rare"), 0), responses_df, _pool_rare_words, schema
            )
            pooled_halves.append(materialize(sums_df, as_table=True))
    pooled_df = DataFrame.union(*pooled_halves)
    intermediates.release()
    common_broadcast.unpersist()
    mean_expr = f"total / ({VECTOR_NORM} * (n_words + {PRIOR_WORDS}))"
    return pooled_df.selectExpr(
        "doc_id", "n_words", f"transform(sums, total -> {mean_expr}) AS pooled"
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the word hashes and each text's offsets into them."""
    hashes = [np.empty(0, np.uint64)]
    word_counts = [np.empty(0, np.int64)]
    for batch in slice_batches([pa.record_batch({"text": texts})]):
        data, text_offsets = texts_to_bytes(batch["text"])
        raw = data.tobytes()
        byte_classes = np.frombuffer(
            raw.translate(_BYTE_CLASSES) + bytes([_SPACE]), np.uint8
        )
        is_run_start = run_start_mask(byte_classes)
        is_run_start[text_offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        word_runs = np.flatnonzero(byte_classes[run_starts] != _SPACE)
        word_bytes = np.frombuffer(
            bytearray(raw.translate(None, WHITE_SPACE)), np.uint8
        )
        word_offsets = lengths_to_offsets(np.diff(run_starts)[word_runs])
        word_bytes[word_offsets[:-1]] = _LOWERCASE_TABLE[word_bytes[word_offsets[:-1]]]
        hashes.append(hashes_of(bytes_to_binary_array(word_bytes, word_offsets)))
        word_counts.append(
            np.diff(np.searchsorted(run_starts[word_runs], text_offsets))
        )
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(word_counts))


def _compress_segments(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(segment.tobytes())
        for segment in np.split(values, offsets)[1:-1]
    ]


def _decompress_segments(
    segments: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, segments.to_pylist())), dtype)


def _sum_contexts_by_bucket(
    indexing: IndexingConfig, n_buckets: int, rows: pa.RecordBatch
) -> Columns:
    """Pre-aggregate a block's context sums by bucket, processing occurrences in word hash order."""
    words, text_offsets = hash_words(rows["text"])
    n_dims = indexing.dimensions
    window = indexing.window
    # Separate texts with a window of padding, which maps to a sentinel slot that is not counted.
    positions = np.arange(len(words)) + window * (parent_indices(text_offsets) + 1)
    slots = np.full((len(words) + window * len(text_offsets), 4), 2 * n_dims, np.uint16)
    slots[positions] = indexing.index_slots(words)
    order = np.argsort(words)
    chunk_size = _MAX_CHUNK_ELEMENTS // n_dims
    columns = {"bucket": [], "width": [], "contexts": []}
    for chunk in (
        order[start : start + chunk_size] for start in range(0, len(order), chunk_size)
    ):
        word_offsets = run_offsets(run_start_mask(words[chunk]))
        window_slots = slots.take(
            positions[chunk, None] + np.arange(-window, window + 1), axis=0
        )
        flat_indices = (
            window_slots.reshape(len(chunk), -1)
            + (2 * n_dims + 1) * parent_indices(word_offsets)[:, None]
        )
        contexts = np.empty(len(word_offsets) - 1, indexing.context_type(4))
        slot_counts = np.bincount(
            flat_indices.ravel(), minlength=len(contexts) * (2 * n_dims + 1)
        )
        slot_counts = slot_counts.reshape(len(contexts), -1)
        contexts["word"], contexts["count"] = words[chunk[word_offsets[:-1]]], np.diff(
            word_offsets
        )
        contexts["sums"] = slot_counts[:, :n_dims] - slot_counts[:, n_dims:-1]
        # Nearly all words are rare enough within a block for their count and sums to fit in int8.
        fits_int8 = (
            np.maximum(np.abs(contexts["sums"]).max(axis=1), contexts["count"]) < 128
        )
        for width, subset in ((1, contexts[fits_int8]), (4, contexts[~fits_int8])):
            bucket_ids = hash_to_bucket(subset["word"], n_buckets)
            bucket_offsets = run_offsets(run_start_mask(bucket_ids))
            columns["bucket"] += bucket_ids[bucket_offsets[:-1]].tolist()
            columns["width"] += [width] * (len(bucket_offsets) - 1)
            columns["contexts"] += _compress_segments(
                subset.astype(indexing.context_type(width)), bucket_offsets
            )
    return columns


def _merge_contexts(contexts: np.ndarray) -> np.ndarray:
    words, inverse = np.unique(contexts["word"], return_inverse=True)
    order = np.argsort(inverse)
    totals = np.empty(len(words), contexts.dtype)
    totals["word"], totals["count"] = words, np.bincount(inverse, contexts["count"])
    totals["sums"] = np.add.reduceat(
        contexts["sums"][order], lengths_to_offsets(np.bincount(inverse))[:-1]
    )
    return totals


def _finalize_bucket(contexts: np.ndarray) -> Columns:
    norms = np.maximum(np.linalg.norm(contexts["sums"], axis=1, keepdims=True), 1)
    vectors = np.rint(VECTOR_NORM * contexts["sums"] / norms).astype(np.int8)
    return {
        "words": [contexts["word"].tobytes()],
        "counts": _compress_segments(contexts["count"], [0, len(contexts)]),
        "vectors": _compress_segments(vectors, [0, len(contexts)]),
        "n_words": [int(contexts["count"].sum())],
    }


def _collect_common_words(vectors: WordVectors) -> tuple[np.ndarray, np.ndarray]:
    """Collect the word hashes to broadcast, in ascending order, and their vectors."""
    n_dims = vectors.indexing.dimensions
    min_count = vectors.n_words / vectors.indexing.max_common

    def filter_common_words(bucket: pa.RecordBatch) -> Columns:
        is_common = _decompress_segments(bucket["counts"], np.int64) >= min_count
        return {
            "bucket": bucket["bucket"],
            "words": [
                from_binary_chunks(bucket["words"], np.uint64)[is_common].tobytes()
            ],
            "vectors": [
                _decompress_segments(bucket["vectors"], np.int8)
                .reshape(-1, n_dims)[is_common]
                .tobytes()
            ],
        }

    common_words = map_rows(
        vectors.buckets,
        filter_common_words,
        "bucket bigint, words binary, vectors binary",
    )
    common_words = common_words.filter("length(words) > 0").toArrow().sort_by("bucket")
    words = from_binary_chunks(common_words["words"], np.uint64)
    return words, from_binary_chunks(common_words["vectors"], np.int8).reshape(
        -1, n_dims
    )


def _lookup_vectors(
    queries: np.ndarray, vocab: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``queries`` in the sorted ``vocab``, and their vectors (zero if absent)."""
    indices = np.searchsorted(vocab, queries)
    is_found = (indices < len(vocab)) & (
        np.append(vocab, np.uint64(0))[indices] == queries
    )
    result = np.zeros((len(queries), vectors.shape[1]), np.int8)
    result[is_found] = vectors[indices[is_found]]
    return is_found, result


def _sum_word_vectors(
    vectors: np.ndarray,
    word_indices: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Sum the vectors of each text's distinct words, first weighted by count, then unweighted."""
    totals = np.zeros((len(offsets) - 1, 2, vectors.shape[1]))
    chunk_size = _MAX_CHUNK_ELEMENTS // vectors.shape[1]
    ones = np.ones(len(counts))
    weights = np.stack([counts, ones])
    for total, start, end in zip(
        totals, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
    ):
        for chunk in (
            slice(i, min(i + chunk_size, end)) for i in range(start, end, chunk_size)
        ):
            total += weights[:, chunk] @ vectors.take(
                word_indices[chunk], axis=0
            ).astype(float)
    return totals.astype(np.int64).reshape(len(totals), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _pool_common_words(common: Broadcast, rows: pa.RecordBatch) -> Columns:
    """Serialize a block with its common-word sums and indices into its ``rare`` words."""
    hashes, text_offsets = hash_words(rows["text"])
    encoded = pa.array(hashes).dictionary_encode()
    vocab, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    text_word_pairs = np.sort(
        parent_indices(text_offsets) << 32 | inverse[encoded.indices.to_numpy()]
    )
    pair_offsets = run_offsets(run_start_mask(text_word_pairs))
    word_indices = text_word_pairs[pair_offsets[:-1]] & 0xFFFFFFFF
    counts = np.diff(pair_offsets)
    distinct_offsets = np.searchsorted(pair_offsets, text_offsets)
    is_common, vectors = _lookup_vectors(vocab, *common.value)
    rare_indices = np.flatnonzero(~is_common[word_indices])
    rare_offsets = np.searchsorted(rare_indices, distinct_offsets)
    partial_result = {
        "doc_id": rows["doc_id"],
        "n_words": np.diff(text_offsets),
        "sums": _matrix_to_list_array(
            _sum_word_vectors(vectors, word_indices, counts, distinct_offsets)
        ),
        "words": to_list_array(
            rare_offsets,
            np.cumsum(~is_common, dtype=np.int32)[word_indices[rare_indices]] - 1,
        ),
        "counts": to_list_array(rare_offsets, counts[rare_indices].astype(np.int32)),
    }
    return {
        **serialize_block(pa.record_batch(partial_result), 0),
        "rare": [vocab[~is_common].tobytes()],
    }


def _build_vector_requests(n_buckets: int, block: pa.RecordBatch) -> Columns:
    words = from_binary_chunks(block["rare"], np.uint64)
    bucket_ids = hash_to_bucket(words, n_buckets)
    is_bucket_start = run_start_mask(bucket_ids)
    return {
        "block": pa.repeat(block["block"][0], int(is_bucket_start.sum())),
        "bucket": bucket_ids[is_bucket_start],
        "words": to_binary_chunks(words, run_offsets(is_bucket_start)),
    }


def _serve_vector_requests(size: int, asked: pa.Table, bucket: pa.Table) -> Columns:
    data, byte_offsets = texts_to_bytes(asked["words"].combine_chunks())
    lookup_table = from_binary_chunks(bucket["words"], np.uint64), _decompress_segments(
        bucket["vectors"], np.int8
    )
    _, vectors = _lookup_vectors(
        data.view(np.uint64), lookup_table[0], lookup_table[1].reshape(-1, size)
    )
    compressed = _compress_segments(vectors, byte_offsets // 8)
    return {"block": asked["block"], "bucket": asked["bucket"], "vectors": compressed}


def _pool_rare_words(_: int, rows: pa.RecordBatch, replies: pa.Table) -> Columns:
    totals = flatten_list_column(rows["sums"])[0].reshape(len(rows), -1)
    vectors = _decompress_segments(replies.sort_by("bucket")["vectors"], np.int8)
    vectors = vectors.reshape(-1, totals.shape[1] // 2)
    totals = totals + _sum_word_vectors(
        vectors,
        flatten_list_column(rows["words"])[0],
        *flatten_list_column(rows["counts"]),
    )
    return {
        "doc_id": rows["doc_id"],
        "n_words": rows["n_words"],
        "sums": _matrix_to_list_array(totals),
    }
