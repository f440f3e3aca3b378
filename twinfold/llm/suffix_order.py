"""Incremental multi-key sorting, where each key is computed only for items that are still tied."""

from __future__ import annotations

import numpy as np

from twinfold.llm.arrays import run_start_mask


class IncrementalSorter:
    """Keep ``items`` in ascending order of the keys so far; ``heads`` marks each tie group's start."""

    def __init__(self, items: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self.items = items[order]
        self.heads = run_start_mask(keys[order])
        self.tied = _drop_singleton_groups(np.arange(len(items)), self.heads)

    @property
    def key_bits(self) -> int:
        """The maximum bit width of the keys for the next ``refine`` call."""
        return 64 - (len(self.tied) // 2).bit_length()

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which must be aligned with ``items[tied]``."""
        group_ids = np.cumsum(self.heads[self.tied], dtype=np.uint64)
        keys = group_ids << np.uint64(self.key_bits) | keys.astype(
            np.uint64, copy=False
        )
        order = np.argsort(keys)
        self.items[self.tied] = self.items[self.tied[order]]
        self.heads[self.tied] = is_group_start = run_start_mask(keys[order])
        self.tied = _drop_singleton_groups(self.tied, is_group_start)

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Return the start index of each position's tie group.

        ``positions`` must be in ascending order and cover complete groups.
        """
        return np.maximum.accumulate(positions * self.heads[positions])


def build_suffix_array(keys: np.ndarray, step: int = 1) -> np.ndarray:
    """Sort the positions i by ``keys[i], keys[i + step], ...``, with later positions first on ties.

    Uses prefix doubling on the unsorted groups only (Larsson and Sadakane, "Faster suffix sorting",
    Theoretical Computer Science 2007).
    """
    size = len(keys)
    changed = np.arange(size)
    sorter = IncrementalSorter(changed, keys)
    rank = np.zeros(size, np.int64)
    while len(sorter.tied):
        rank[sorter.items[changed]] = sorter.ranks(changed) + size
        changed = sorter.tied
        positions = sorter.items[changed]
        next_ranks = rank.take(positions + step, mode="clip")
        sorter.refine(
            np.where(positions + step < size, next_ranks, size - 1 - positions)
        )
        step *= 2
    return sorter.items


def _drop_singleton_groups(
    positions: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    is_singleton = is_group_start.copy()
    is_singleton[:-1] &= is_group_start[1:]
    return positions[~is_singleton]
