"""Count pairs of ranks by direct addressing.

The matrix of all pairs is partitioned into tiles. Since low ranks are the most frequent, most pairs
fall into a few dense tiles near the origin, where a counter per cell is cheaper than sorting or
hashing. The other tiles are sparse, and are stored as sorted lists of coordinates and counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from twinfold.llm.arrays import run_offsets, run_start_mask, segment_sums

TILE_SIDE = 256
TILE_CELLS = TILE_SIDE**2
MIN_DENSE_ENTRIES = TILE_CELLS // 8


class Tiling:
    """Assigns ids to the cells of an ``n_left`` by ``n_right`` rank matrix in tile-major order."""

    def __init__(self, n_left: int, n_right: int) -> None:
        self.n_right = n_right
        self.n_columns = n_right // TILE_SIDE + 1
        if (n_left // TILE_SIDE + 1) * self.n_columns * TILE_CELLS > 2**63:
            raise ValueError(
                f"{n_left} by {n_right} ranks exceed 64 bits. Raise the least count."
            )

    def cells(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        tiles = left // TILE_SIDE * self.n_columns + right // TILE_SIDE
        return (
            tiles * TILE_CELLS
            + (left & TILE_SIDE - 1) * TILE_SIDE
            + (right & TILE_SIDE - 1)
        )

    def right(self, cells: np.ndarray) -> np.ndarray:
        return cells // TILE_CELLS % self.n_columns * TILE_SIDE + (
            cells & TILE_SIDE - 1
        )

    def ranks_sql(self, cell_column: str) -> tuple[str, str]:
        """Return SQL expressions that decode the left and right ranks from ``cell_column``."""
        tile = f"({cell_column} DIV {TILE_CELLS})"
        offset = f"({cell_column} % {TILE_CELLS})"
        return (
            f"{tile} DIV {self.n_columns} * {TILE_SIDE} + {offset} DIV {TILE_SIDE}",
            f"{tile} % {self.n_columns} * {TILE_SIDE} + {offset} % {TILE_SIDE}",
        )


def count_cells(
    cells: np.ndarray,
    weights: np.ndarray | None,
    min_dense_entries: int = MIN_DENSE_ENTRIES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells with their counts, or the sums of their positive integer ``weights``.

    A tile is dense if it has at least ``min_dense_entries`` entries, which keeps the memory used by
    the counters within a constant factor of the input size.
    """
    tiles = pa.array(cells // TILE_CELLS).dictionary_encode()
    tile_indices = tiles.indices.to_numpy()
    is_dense = np.bincount(tile_indices) >= min_dense_entries
    dense_indices = np.flatnonzero(is_dense[tile_indices])
    sparse_indices = np.flatnonzero(~is_dense[tile_indices])

    base_addresses = (np.cumsum(is_dense) - 1) * TILE_CELLS
    addresses = base_addresses[tile_indices[dense_indices]] + (
        cells[dense_indices] & TILE_CELLS - 1
    )
    counters = np.bincount(
        addresses, None if weights is None else weights[dense_indices]
    )
    nonzero = np.flatnonzero(counters)
    slots, cell_offsets = np.divmod(nonzero, TILE_CELLS)
    dense_cells = (
        tiles.dictionary.to_numpy()[is_dense][slots] * TILE_CELLS + cell_offsets
    )

    if weights is None:
        sparse_cells, sparse_totals = np.unique(
            cells[sparse_indices], return_counts=True
        )
    else:
        sparse_indices = sparse_indices[np.argsort(cells[sparse_indices])]
        runs = run_offsets(run_start_mask(cells[sparse_indices]))
        sparse_cells = cells[sparse_indices[runs[:-1]]]
        sparse_totals = segment_sums(weights[sparse_indices], runs)
    return np.append(dense_cells, sparse_cells), np.append(
        counters[nonzero].astype(np.int64), sparse_totals
    )
