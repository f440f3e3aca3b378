"""NumPy helpers for ragged arrays. Segment i covers ``offsets[i]:offsets[i + 1]``."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty])
    totals = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_spans(
    parents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans that have the same parent.

    Positions are global, with the parents laid out consecutively along one axis.
    """
    order = np.argsort(starts)
    parents = parents[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(parents)
    is_run_start[1:] |= starts[1:] > max_ends[:-1]
    return (
        parents[is_run_start],
        starts[is_run_start],
        max_ends[run_offsets(is_run_start)[1:] - 1],
    )


def outside_spans_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions outside all spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def to_span_lists(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per segment, with segment-relative ``start`` and ``end``."""
    base_offsets = offsets[parent_indices_at(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(np.searchsorted(starts, offsets), spans)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets. Null lists are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)


def batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most ``max_elements`` elements.

    A segment that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(parent_indices_at(offsets, offsets[start] + max_elements)), start + 1
        )
        yield slice(start, end)
        start = end


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """View the eight bytes at each position as a big-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= _GOLDEN_RATIO
    return mixed


def window_hashes(values: np.ndarray, width: int, value_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` positions. Each value covers ``value_width`` of them."""
    return mix64(
        _fold_windows(
            values, width, value_width, lambda left, right: mix64(left) + right
        )
    )


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    return _fold_windows(values, width, 1, np.minimum)


def _fold_windows(
    values: np.ndarray, width: int, value_width: int, combine: Callable
) -> np.ndarray:
    while value_width < width:
        step = min(value_width, width - value_width)
        values = combine(values[:-step], values[step:])
        value_width += step
    return values
