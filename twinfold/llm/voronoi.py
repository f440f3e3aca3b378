"""In-memory Jaccard similarity join of a single region, using recursive Voronoi partitioning.

Jaccard distance is a metric, so if two sets within ``radius`` of each other have different nearest
pivots, each is at most ``2 * radius`` farther from the other's pivot than from its own. Sets in
this boundary window are replicated to the neighbouring cell (Jacox and Samet, "Metric space
similarity joins", TODS 2008). Sets far from all pivots go to an outer cell, because most texts are
at distance 1 from every pivot.

Each set has a bitmask, and two sets are compared only if their masks are disjoint. Replicas in the
same window share a bit, so each pair is compared in exactly one cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

from twinfold.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from twinfold.operators.components import find_roots

N_PIVOTS = 32
MAX_LEAF_SETS = 16
MASK_BITS = 62
# A cell is split recursively only if it holds at most this fraction of its parent region.
MAX_CELL_FRACTION = 0.8
_MATRIX_ROWS, _MATRIX_COLUMNS = 256, 8192

Links = tuple[np.ndarray, np.ndarray]


class SetCollection(NamedTuple):
    """Sets with full cardinalities in ``sizes``, storing only elements other sets may share."""

    nodes: np.ndarray
    masks: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray
    bounds: np.ndarray

    def take(
        self, indices: np.ndarray, masks: np.ndarray | None = None
    ) -> SetCollection:
        lengths = np.diff(self.bounds)[indices]
        return SetCollection(
            self.nodes[indices],
            self.masks[indices] if masks is None else masks,
            self.sizes[indices],
            self.elements[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )


class CellAssignment(NamedTuple):
    """Assignment of ``members`` to ``cells``, with their updated ``masks``.

    ``linked`` flags the members known to be connected to their cell's node in ``pivots``.
    """

    members: np.ndarray
    cells: np.ndarray
    masks: np.ndarray
    linked: np.ndarray
    pivots: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join that links sets with a Jaccard similarity of at least ``percent`` percent.

    With ``spanning``, only enough pairs are emitted to preserve the connected components. Sets
    connected to the same pivot are then not compared with each other, so a group of near-duplicates
    takes linear time.
    """

    percent: int
    spanning: bool

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance of a link, plus a floating-point tolerance."""
        return 1 - self.percent / 100 + 1e-9

    def links(self, region: SetCollection) -> Iterator[Links]:
        """Yield the node ids of linked pairs, skipping pairs whose masks overlap.

        The region is partitioned by pivots regardless of its size. Only leaf cells are compared
        pairwise, unless the mask bits are exhausted.
        """
        n_sets = len(region.nodes)
        free_bit = int(np.bitwise_or.reduce(region.masks)).bit_length()
        if free_bit + 2 > MASK_BITS:
            yield from self._compare_all(region)
            return
        stored_fraction = np.diff(region.bounds) / region.sizes
        centrality_order = np.lexsort(
            (mix64(region.nodes.view(np.uint64)), region.masks, -stored_fraction)
        )
        assignment = self.split(
            region, region.take(centrality_order[:N_PIVOTS]), free_bit
        )
        yield region.nodes[assignment.members[assignment.linked]], assignment.pivots[
            assignment.cells[assignment.linked]
        ]
        for cell_id in np.unique(assignment.cells):
            in_cell = assignment.cells == cell_id
            cell = region.take(assignment.members[in_cell], assignment.masks[in_cell])
            if len(cell.nodes) > 1 and not np.bitwise_and.reduce(cell.masks):
                should_split = (
                    MAX_LEAF_SETS < len(cell.nodes) <= MAX_CELL_FRACTION * n_sets
                )
                yield from self.links(cell) if should_split else self._compare_all(cell)

    def split(
        self, region: SetCollection, candidates: SetCollection, free_bit: int
    ) -> CellAssignment:
        """Assign each set to its nearest pivot's cell and replicate it to earlier cells' windows.

        A cell extends ``2 * radius`` from its pivot. The outer cell has the last index.
        """
        pivots, connected = self._choose_pivots(candidates)
        distances, linked = self._measure(region, candidates)
        distances = distances[:, pivots]
        linked = linked @ connected
        min_distances = distances.min(axis=1)
        outer_cell = len(pivots)
        primary_cells = np.where(
            min_distances <= 2 * self.radius, distances.argmin(axis=1), outer_cell
        )
        window_limits = np.minimum(min_distances + 2 * self.radius, 3 * self.radius)
        is_earlier = np.arange(outer_cell) < primary_cells[:, None]
        replicas, replica_cells = np.nonzero(
            is_earlier & (distances <= window_limits[:, None])
        )
        members = np.append(np.arange(len(primary_cells)), replicas)
        cells = np.append(primary_cells, replica_cells)
        linked = np.pad(linked & self.spanning, ((0, 0), (0, 1)))[members, cells]
        new_bits = (cells != primary_cells[members]) + 2 * linked
        masks = region.masks[members] | new_bits << free_bit
        return CellAssignment(members, cells, masks, linked, candidates.nodes[pivots])

    def _choose_pivots(self, candidates: SetCollection) -> tuple[list[int], np.ndarray]:
        """Greedily select candidates that lie outside the cells of earlier pivots.

        Return the pivot indices and a candidate-by-pivot connectivity matrix.
        """
        distances, linked = self._measure(candidates, candidates)
        pivots = []
        for candidate in range(len(candidates.nodes)):
            if np.all(distances[candidate, pivots] > 2 * self.radius):
                pivots.append(candidate)
        roots = find_roots(len(candidates.nodes), *np.nonzero(linked))
        return pivots, roots[:, None] == roots[pivots]

    def _compare_all(self, region: SetCollection) -> Iterator[Links]:
        order = np.argsort(region.masks)
        blocks = map(region.take, np.array_split(order, len(order) // _MATRIX_ROWS + 1))
        for left, right in combinations_with_replacement(blocks, 2):
            should_compare = left.masks[:, None] & right.masks == 0
            if left is right:
                should_compare = np.triu(should_compare, 1)
            if should_compare.any():
                rows, columns = np.nonzero(
                    should_compare & self._measure(left, right)[1]
                )
                yield left.nodes[rows], right.nodes[columns]

    def _measure(
        self, left: SetCollection, right: SetCollection
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard distances and link flags. Flags use exact integer arithmetic."""
        intersection = _intersection_sizes(left, right)
        union = left.sizes[:, None] + right.sizes - intersection
        is_same = left.nodes[:, None] == right.nodes
        linked = 100 * intersection >= self.percent * union
        return np.where(is_same, 0, 1 - intersection / union), is_same | linked


def _intersection_sizes(left: SetCollection, right: SetCollection) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of common elements."""
    sorted_elements = (np.sort(sets.elements) for sets in (left, right))
    common = np.intersect1d(
        *(values[run_start_mask(values)] for values in sorted_elements),
        assume_unique=True,
    )
    sizes = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    for left_matrix, right_matrix in zip(
        _iter_incidence_matrices(left, common),
        _iter_incidence_matrices(right, common),
        strict=True,
    ):
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _iter_incidence_matrices(
    sets: SetCollection, elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` by sorted ``elements`` in bounded column blocks."""
    if not len(elements):
        return
    columns = np.searchsorted(elements, sets.elements)
    is_present = elements.take(columns, mode="clip") == sets.elements
    rows, (block_ids, columns) = parent_indices(sets.bounds)[is_present], np.divmod(
        columns[is_present], _MATRIX_COLUMNS
    )
    for block_id in range(-(-len(elements) // _MATRIX_COLUMNS)):
        matrix = np.zeros(
            (len(sets.nodes), min(len(elements), _MATRIX_COLUMNS)), np.float32
        )
        matrix[rows[block_ids == block_id], columns[block_ids == block_id]] = 1
        yield matrix
