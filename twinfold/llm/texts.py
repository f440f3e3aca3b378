"""Byte buffer and tokenisation helpers, and vectorised text column processing in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any, Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinfold.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    mix64,
    outside_spans_mask,
    parent_indices,
    batch_slices,
    concat_ranges,
    window_hashes,
)

Columns = Mapping[str, Any]

SLICE_BYTES = 2_000_000
_ROW_BYTES = 16
_SHORT_BYTES = 32

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets; the inverse of ``texts_to_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def excerpts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw_bytes = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([raw_bytes[start:end] for start, end in spans], pa.binary())


def remove_byte_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint spans, given as offsets into the ``texts_to_bytes`` buffer."""
    data, offsets = texts_to_bytes(texts)
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return bytes_to_binary_array(
        data[outside_spans_mask(len(data), starts, ends)], offsets - removed_before
    )


def hashes_of(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each non-empty value.

    Hashing is vectorised for short values, which are processed 8 bytes at a time.
    """
    data, offsets = texts_to_bytes(values)
    chunks = sliding_uint64_view(data)
    starts = offsets[:-1]
    lengths = np.diff(offsets)

    def mix_chunk(
        state: np.ndarray, indices: np.ndarray | slice, offset: int
    ) -> np.ndarray:
        excess_bits = 8 * np.maximum(offset + 8 - lengths[indices], 0)
        return mix64(
            mix64(
                state
                + (chunks[offset:][starts[indices]] >> excess_bits.view(np.uint64))
            )
        )

    hashes = mix_chunk(mix64(lengths.view(np.uint64)), slice(None), 0)
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_BYTES, 8):
        hashes[remaining] = mix_chunk(hashes[remaining], remaining, offset)
        remaining = remaining[lengths[remaining] > offset + 8]
    hashes[remaining] = [
        xxhash.xxh3_64_intdigest(value) for value in values.take(remaining).to_pylist()
    ]
    return hashes


class Words(NamedTuple):
    """Tokenised texts: word values, their byte ranges, and per-text word offsets (``bounds``)."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        return hashes_of(self.values)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into maximal runs of non-separator bytes. ``lower`` affects only ASCII letters."""
    data, offsets = texts_to_bytes(texts)
    raw_bytes = data.tobytes().lower() if lower else data.tobytes()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(raw_bytes.translate(word_byte_table), bool)
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(raw_bytes.translate(None, separators), np.uint8)
    values = bytes_to_binary_array(word_bytes, lengths_to_offsets(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle, and the per-text offsets.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    lengths = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes()
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    return window_hashes(padded, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def distinct_per_text(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the ids within each text, and return them with their new offsets."""
    pairs = np.sort(parent_indices(offsets) << 32 | ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(offsets)) << 32)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``limit`` bytes or list elements in ``column``.

    A row that exceeds the limit gets its own slice.
    """
    for batch in batches:
        values = batch[column]
        is_list = pa.types.is_list(values.type)
        offsets = values.offsets.to_numpy() if is_list else texts_to_bytes(values)[1]
        for row_slice in batch_slices(
            offsets + _ROW_BYTES * np.arange(len(offsets)), limit
        ):
            yield batch[row_slice]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""

    def to_typed_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not isinstance(values, pa.Array):
            return pa.array(values, data_type)
        return values.cast(options=pc.CastOptions(data_type, allow_invalid_utf8=True))

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema], schema
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def add_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *input_columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to slices of ``input_columns``.

    The first input column determines the slice size. Only the input columns are serialised to the
    Python workers. Existing columns with the same name as an added column are replaced.
    """
    output_schema = arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = map(pa.RecordBatch.from_struct_array, batches)
        for batch in slice_batches(record_batches, input_columns[0], slice_bytes):
            yield build_record_batch(compute(batch), output_schema).to_struct_array()

    # Mark the UDF nondeterministic so downstream filters reuse its result instead of re-evaluating it.
    compute_udf = F.arrow_udf(compute_slices, schema).asNondeterministic()
    temp_column = unique_column_name(df, "computed")
    fields = {name: F.col(temp_column)[name] for name in output_schema.names}
    return (
        df.withColumn(temp_column, compute_udf(F.struct(*input_columns)))
        .withColumns(fields)
        .drop(temp_column)
    )
