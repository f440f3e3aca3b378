"""Exact substring deduplication at the byte level, using suffix arrays.

Candidate passages are split into overlapping snippets, one per run of equal signatures, and
partitioned into shards by signature, so equal substrings land in the same shard. Each shard sorts
its suffixes with a difference cover, which makes equal substrings adjacent, and reports those that
also occur in an earlier document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twinfold.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_view,
    flatten_list_column,
    to_list_array,
    merge_spans,
    parent_indices_at,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_span_lists,
    window_hashes,
)
from twinfold.llm.blocks import (
    BucketHandler,
    BlockRequest,
    exchange_requests,
    cogroup_blocks,
)
from twinfold.llm.difference_cover import BlockwiseSuffixSorter
from twinfold.llm.passages import (
    HOT_KEY_THRESHOLD,
    MAX_ID,
    Units,
    build_document_blocks,
    find_shared_passages,
    signature_runs,
)
from twinfold.llm.texts import (
    Columns,
    bytes_to_binary_array,
    excerpts,
    texts_to_bytes,
    remove_byte_spans,
)
from twinfold.session import materialize, shuffles_released

MIN_LENGTH = 16
SNIPPETS_PER_SHARD = 80_000
_WINDOWS_PER_SNIPPET = 24
_SPANS_SCHEMA = "block bigint, starts array<bigint>, ends array<bigint>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    shard_snippets: int = SNIPPETS_PER_SHARD,
    crowded: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    For each row, returns ``doc_id``, the UTF-8 size ``n_bytes``, the maximal ``removed`` spans and
    the ``kept`` bytes, which may end mid-character. Substrings are matched on the original input.

    Null text is treated as empty, and null ids sort last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other. Other columns are ignored.
    ``shard_snippets`` and ``crowded`` only affect performance: a signature that reaches the
    ``crowded`` frequency is a hot key, and its substrings are partitioned individually. Empty input
    gives empty output. A very long text is held in full by one task, which needs tens of bytes of
    memory per input byte.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"Repeats must be {MIN_LENGTH} bytes or longer.")
    blocks = build_document_blocks(docs)
    passages = find_shared_passages(blocks, _to_byte_units, length, crowded)
    handler = BucketHandler(
        partial(_find_repeated_windows, length), _snippet_dtype(length), np.dtype("<u4")
    )
    n_shards = passages.weight // shard_snippets + 1
    with shuffles_released(docs.sparkSession):
        spans_df = materialize(
            exchange_requests(
                passages,
                partial(_build_snippet_request, length),
                handler,
                n_shards,
                _SPANS_SCHEMA,
            )
        )
    return cogroup_blocks(blocks, spans_df, _remove_spans, _RESULT_SCHEMA)


def _to_byte_units(texts: pa.Array) -> Units:
    data, offsets = texts_to_bytes(texts)
    return Units(
        sliding_uint64_view(data).astype(np.uint64), 8, offsets, partial(excerpts, data)
    )


def _snippet_dtype(length: int) -> np.dtype:
    width = length + _WINDOWS_PER_SNIPPET - 1
    return np.dtype([("doc_id", "i8"), ("n_windows", "u1"), ("bytes", "u1", width)])


def _build_snippet_request(
    length: int, _: int, passages: pa.RecordBatch
) -> BlockRequest:
    """Build a request with each distinct snippet once, under its smallest doc id in this block."""
    data, offsets = texts_to_bytes(passages["text"])
    keys, starts, n_windows = _extract_snippets(passages, length)
    passage_indices = parent_indices_at(offsets, starts)
    entries = np.zeros(len(starts), _snippet_dtype(length))
    width = entries["bytes"].shape[1]
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    entries["bytes"] = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    entries["doc_id"], entries["n_windows"] = (
        passages["doc_id"].to_numpy()[passage_indices],
        n_windows,
    )
    entries["bytes"] *= _valid_snippet_mask(entries, length)
    unique_indices, inverse = _deduplicate_snippets(entries)
    is_duplicate = entries["doc_id"] > entries["doc_id"][unique_indices][inverse]
    order = np.argsort(keys[unique_indices], kind="stable")

    def build_removal_spans(responses: np.ndarray) -> Columns:
        masks = np.where(
            is_duplicate, (1 << n_windows) - 1, responses[np.argsort(order)][inverse]
        )
        bits = np.unpackbits(masks.astype("<u4").view(np.uint8), bitorder="little")
        snippet_indices, window_indices = np.divmod(np.flatnonzero(bits), 32)
        match_starts = starts[snippet_indices] + window_indices
        span_passages, span_starts, span_ends = merge_spans(
            passage_indices[snippet_indices], match_starts, match_starts + length
        )
        shift = passages["start"].to_numpy()[span_passages] - offsets[span_passages]
        block_offsets = run_offsets(
            run_start_mask(passages["block"].to_numpy()[span_passages])
        )
        return {
            "block": passages["block"].take(span_passages[block_offsets[:-1]]),
            "starts": to_list_array(block_offsets, span_starts + shift),
            "ends": to_list_array(block_offsets, span_ends + shift),
        }

    return BlockRequest(
        keys[unique_indices[order]], entries[unique_indices[order]], build_removal_spans
    )


def _extract_snippets(
    passages: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the partition key, start and window count of each snippet.

    Each window under a hot key becomes a separate snippet, keyed by its own hash.
    """
    units = _to_byte_units(passages["text"])
    signatures, starts, ends = signature_runs(units, length)
    is_hot_run = passages["crowded"].to_numpy(zero_copy_only=False)[
        parent_indices_at(units.bounds, starts)
    ]
    stride = np.where(is_hot_run, 1, _WINDOWS_PER_SNIPPET)
    snippet_counts = -((starts - ends) // stride)
    run_indices = np.repeat(np.arange(len(starts)), snippet_counts)
    snippet_starts = (
        starts[run_indices]
        + concat_ranges(np.zeros_like(snippet_counts), snippet_counts)
        * stride[run_indices]
    )
    keys = signatures[run_indices]
    is_hot_snippet = is_hot_run[run_indices]
    if is_hot_snippet.any():
        keys[is_hot_snippet] = window_hashes(units.values, length, units.reach)[
            snippet_starts[is_hot_snippet]
        ]
    return (
        keys,
        snippet_starts,
        np.minimum(ends[run_indices] - snippet_starts, stride[run_indices]),
    )


def _valid_snippet_mask(entries: np.ndarray, length: int) -> np.ndarray:
    width = entries["bytes"].shape[1]
    masks_by_count = (
        np.arange(width) < np.arange(_WINDOWS_PER_SNIPPET + 1)[:, None] + length - 1
    )
    return masks_by_count[entries["n_windows"]]


def _deduplicate_snippets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct snippet's smallest-id entry, and the inverse mapping."""
    contents = np.column_stack([entries["n_windows"], entries["bytes"]])
    id_order = np.argsort(entries["doc_id"], kind="stable")
    offsets = np.arange(len(entries) + 1) * contents.shape[1]
    inverse = (
        bytes_to_binary_array(contents.ravel(), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return id_order[np.unique(inverse[id_order], return_index=True)[1]], inverse


def _find_repeated_windows(length: int, entries: np.ndarray) -> np.ndarray:
    """Return, per snippet in a shard, a bitmask of windows that also occur under a smaller doc id."""
    unique_indices, inverse = _deduplicate_snippets(entries)
    snippets = entries[unique_indices]
    n_windows = snippets["n_windows"].astype(np.int64)
    offsets = lengths_to_offsets(n_windows + length - 1)
    min_ids = np.repeat(snippets["doc_id"], np.diff(offsets))
    sorter = BlockwiseSuffixSorter(
        snippets["bytes"][_valid_snippet_mask(snippets, length)]
    )
    for suffixes in sorter.sorted_buckets(concat_ranges(offsets[:-1], n_windows)):
        is_group_start = np.ones(len(suffixes), bool)
        is_group_start[1:] = ~sorter.share_prefix(suffixes[1:], suffixes[:-1], length)
        group_offsets = run_offsets(is_group_start)
        group_min_ids = np.minimum.reduceat(min_ids[suffixes], group_offsets[:-1])
        min_ids[suffixes] = np.repeat(group_min_ids, np.diff(group_offsets))

    padded = np.concatenate([min_ids, np.full(32, MAX_ID)])
    window_min_ids = np.lib.stride_tricks.sliding_window_view(padded, 32)[
        offsets[inverse]
    ]
    is_window = np.arange(32) < entries["n_windows"][:, None]
    is_repeated = is_window & (window_min_ids < entries["doc_id"][:, None])
    return np.packbits(is_repeated, bitorder="little").view("<u4")


def _remove_spans(_: int, rows: pa.RecordBatch, spans: pa.Table) -> Columns:
    _, offsets = texts_to_bytes(rows["text"])
    starts, ends = (flatten_list_column(spans[name])[0] for name in ("starts", "ends"))
    _, starts, ends = merge_spans(parent_indices_at(offsets, starts), starts, ends)
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": to_span_lists(offsets, starts, ends),
        "kept": remove_byte_spans(rows["text"], starts, ends),
    }
