"""Prefilter that discards text which cannot be a duplicate before suffixes are compared.

The signature of a window is the minimum hash of its half-length substrings (Schleimer, Wilkerson
and Aiken, "Winnowing", SIGMOD 2003). Identical windows share a signature, as do most adjacent
windows. Counting the relatively few signatures therefore rules out most windows as unique, and
never discards a window that also occurs in another document.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    mix64,
    parent_indices_at,
    run_offsets,
    run_start_mask,
    window_hashes,
    window_minima,
)
from twinfold.llm.blocks import (
    PACKED_SCHEMA,
    Blocks,
    BlockRequest,
    lookup_key_frequencies,
    frequency_request,
    serialize_block,
    store_blocks,
    build_text_blocks,
)
from twinfold.llm.texts import Columns

MAX_ID = 2**63 - 1
HOT_KEY_THRESHOLD = 4096


class Units(NamedTuple):
    """Texts split into units (words or bytes).

    Each entry of ``values`` represents the ``reach`` units starting at that position. ``excerpt``
    takes the start and end offsets of spans, in units, and returns their text.
    """

    values: np.ndarray
    reach: int
    bounds: np.ndarray
    excerpt: Callable[[np.ndarray, np.ndarray], pa.Array]


def build_document_blocks(docs: DataFrame) -> Blocks:
    return build_text_blocks(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def signature_runs(
    units: Units, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signature, start and end of each run of same-signature windows within a text."""
    half_size = (window_size + 1) // 2
    minima = window_minima(
        window_hashes(units.values, half_size, units.reach), window_size - half_size + 1
    )
    offsets = units.bounds
    splits = np.zeros(offsets[-1] + 1, bool)
    splits[: len(minima)] = run_start_mask(minima)
    splits[offsets] = splits[
        np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    ] = True
    splits = np.flatnonzero(splits)
    starts, ends = splits[:-1], splits[1:]
    in_bounds = starts + window_size <= offsets[parent_indices_at(offsets, starts) + 1]
    return mix64(minima[starts[in_bounds]]), starts[in_bounds], ends[in_bounds]


def find_shared_passages(
    blocks: Blocks,
    tokenize: Callable[[pa.Array], Units],
    window_size: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> Blocks:
    """Find passages covering every window of ``window_size`` units shared between documents.

    Each passage has its source ``block``, ``start`` offset, ``text`` and ``doc_id``, with null IDs
    replaced by ``MAX_ID``. It is flagged ``crowded`` if its signatures occur at least
    ``hot_key_threshold`` times. A block's weight is its number of signature runs, except that
    flagged passages count every window.
    """

    def build_request(block_id: int, batch: pa.RecordBatch) -> BlockRequest:
        units = tokenize(batch["text"])
        signatures, starts, ends = signature_runs(units, window_size)
        keys, key_indices, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )

        def extract_passages(frequencies: np.ndarray) -> Columns:
            shared_runs = np.flatnonzero(frequencies[key_indices] > 1)
            span_starts = starts[shared_runs]
            span_ends = ends[shared_runs]
            doc_indices = parent_indices_at(units.bounds, span_starts)
            is_hot = frequencies[key_indices[shared_runs]] >= hot_key_threshold
            weight = int(np.where(is_hot, span_ends - span_starts, 1).sum())
            is_passage_start = run_start_mask(doc_indices, is_hot)
            is_passage_start[1:] |= span_starts[1:] != span_ends[:-1]
            span_starts = span_starts[is_passage_start]
            span_ends = span_ends[run_offsets(is_passage_start)[1:] - 1]
            passages = {
                "block": np.full(len(span_starts), block_id),
                "start": span_starts,
                "doc_id": batch["doc_id"]
                .fill_null(MAX_ID)
                .take(doc_indices[is_passage_start]),
                "crowded": is_hot[is_passage_start],
                "text": units.excerpt(span_starts, span_ends + window_size - 1),
            }
            return serialize_block(pa.record_batch(passages), weight)

        return frequency_request(keys, counts, extract_passages)

    return store_blocks(
        lookup_key_frequencies(
            blocks, build_request, 4 * blocks.weight // window_size, PACKED_SCHEMA
        )
    )
