"""Edit distance with affine gap costs, so deleting a word can cost less than one edit per letter.

Matching code points cost 0 and substitutions cost 1. A run of k insertions or k deletions costs
``gap_open + k * gap_extend``, including at either end of the string (Gotoh, "An improved algorithm
for matching biological sequences", J. Mol. Biol. 1982). Spark has no built-in equivalent, so this
is implemented as an Arrow UDF.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# (gap_open, gap_extend): the cost of opening a gap and the cost per character in it.
Gaps = tuple[float, float]
LEVENSHTEIN_GAP_COSTS: Gaps = (0.0, 1.0)

_MAX_BATCH_CELLS = 60_000
# Fixed-point scale: costs that are multiples of 1 / _STEPS are summed as int16 when they fit.
_STEPS = 32


def alignment_distances(
    one: Column | str, other: Column | str, costs: Sequence[Gaps]
) -> Column:
    """Return an array column of global alignment distances, one for each entry in ``costs``.

    The result is null if either string is null. For strings of lengths m and n, this takes
    O(m * n) time and O(m + n) memory.
    """
    if any(gap_open < 0 or gap_extend <= 0 for gap_open, gap_extend in costs):
        raise ValueError("A gap costs 0 or more to open, and more than 0 to extend.")
    gaps = np.array(costs, float)

    @F.arrow_udf("array<double>")
    def align(left: pa.Array, right: pa.Array) -> pa.Array:
        distances = np.zeros((len(left), len(gaps)))
        differs = pc.not_equal(left, right)
        indices = pc.indices_nonzero(differs).to_numpy()
        sides = [
            side.take(indices).to_numpy(zero_copy_only=False) for side in (left, right)
        ]
        distances[indices] = align_pairs(np.column_stack(sides), gaps)
        offsets = np.arange(len(left) + 1, dtype=np.int32) * len(gaps)
        return pa.ListArray.from_arrays(
            offsets, distances.ravel(), mask=differs.is_null()
        )

    return align(F.make_valid_utf8(one), F.make_valid_utf8(other))


def align_pairs(
    pairs: Sequence[tuple[str, str]] | np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the distance for each pair and row of ``gaps``, batching pairs of similar length."""
    texts = np.array(pairs, object).reshape(-1, 2)
    lengths = np.fromiter(map(len, texts.ravel()), int).reshape(-1, 2)
    shorter_first = np.argsort(lengths, axis=1, kind="stable")
    texts, lengths = (
        np.take_along_axis(array, shorter_first, 1) for array in (texts, lengths)
    )
    distances = np.empty((len(texts), len(gaps)))
    for batch in _batch_by_length(*lengths.T, _MAX_BATCH_CELLS // len(gaps)):
        short, long = map(_code_points, texts[batch].T, lengths[batch].max(axis=0))
        edit, costs = _quantize_costs(gaps, len(long))
        distances[batch] = _align(short, long, *lengths[batch].T, edit, costs) / float(
            edit
        )
    return distances


def _batch_by_length(
    short: np.ndarray, long: np.ndarray, max_cells: int
) -> Iterator[np.ndarray]:
    """Yield batches of pair indices whose longer strings differ in length by less than 20%.

    Each batch is sorted by descending length of the shorter string.
    """
    buckets = (4 * np.log2(long + 1)).astype(int)
    order = np.lexsort((-short, buckets))
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        size = max(max_cells // (long[indices].max(initial=0) + 1), 1)
        yield from (
            indices[start : start + size] for start in range(0, len(indices), size)
        )


def _code_points(texts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix of code points with one column per string, zero-padded to ``width``."""
    padded = texts.astype(f"U{max(width, 1)}").view(np.uint32).reshape(len(texts), -1)
    return np.ascontiguousarray(padded[:, :width].T)


def _quantize_costs(gaps: np.ndarray, length: int) -> tuple[np.number, np.ndarray]:
    """Return the edit and gap costs as scaled int16 if all sums stay exact, else as float64."""
    scaled = gaps * _STEPS
    max_cost = 4 * scaled[:, 0].max() + (length + 2) * max(scaled[:, 1].max(), _STEPS)
    if np.array_equal(scaled, scaled.round()) and max_cost <= np.iinfo(np.int16).max:
        return np.int16(_STEPS), scaled.astype(np.int16)
    return np.float64(1), gaps.astype(float)


def _align(
    short: np.ndarray,
    long: np.ndarray,
    n_rows: np.ndarray,
    n_columns: np.ndarray,
    edit: np.number,
    gaps: np.ndarray,
) -> np.ndarray:
    """Fill the dynamic programming tables for all pairs and gap costs, one row at a time.

    The array axes are (column, gap costs, pair). A horizontal gap may start at any earlier column,
    so its best start is a prefix minimum. This is computed over doubling spans because element-wise
    comparison of whole arrays is much faster than ``np.minimum.accumulate``.
    """
    gap_open, gap_extend = np.repeat(gaps.T[:, :, None], len(n_rows), axis=2)
    extend_cost = np.arange(len(long) + 1, dtype=gaps.dtype)[:, None, None] * gap_extend
    total_gap_cost = extend_cost + gap_open
    best = np.where(extend_cost > 0, total_gap_cost, 0)
    delete_cost = best + gap_open
    distances = best[n_columns, :, np.arange(len(n_rows))]
    for row, chars in enumerate(short, 1):
        np.minimum(delete_cost, best + gap_open, out=delete_cost)
        delete_cost += gap_extend
        np.minimum(
            best[:-1] + ((long != chars) * edit)[:, None], delete_cost[1:], out=best[1:]
        )
        best[0] = delete_cost[0]
        insert_cost = best[:-1] - extend_cost[:-1]
        for power in range((len(long) - 1).bit_length()):
            span = 1 << power
            insert_cost[span:] = np.minimum(insert_cost[span:], insert_cost[:-span])
        insert_cost += total_gap_cost[1:]
        np.minimum(best[1:], insert_cost, out=best[1:])
        finished = np.flatnonzero(n_rows == row)
        distances[finished] = best[n_columns[finished], :, finished]
    return distances
