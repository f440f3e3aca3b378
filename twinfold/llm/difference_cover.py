"""Blockwise suffix sorting with a difference cover.

For any two positions, some shift smaller than ``PERIOD`` moves both onto sampled positions. Once
the sample is ranked, two suffixes with a common ``PERIOD``-byte prefix can be compared with one
rank lookup each, so the suffix array can be built one bucket at a time (Kärkkäinen, "Fast BWT in
small space by blockwise suffix sorting", Theoretical Computer Science 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from twinfold.llm.arrays import sliding_uint64_view, run_offsets
from twinfold.llm.suffix_order import IncrementalSorter, build_suffix_array

# COVER is a perfect difference set: every residue modulo PERIOD is a difference of two elements.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

SUFFIXES_PER_BUCKET = 200_000
_SPLITTER_SAMPLE_SIZE = 4096
_IN_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_STEPS_TO_COVER = (_IN_COVER[:, None] & _IN_COVER[None, :]).argmax(axis=2)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class BlockwiseSuffixSorter:
    """Suffix sorter for ``data`` that stores ranks only for the cover sample and one bucket."""

    def __init__(self, data: np.ndarray) -> None:
        self._chunks = sliding_uint64_view(data, 3 * PERIOD)
        period_starts = np.arange(0, len(data) + PERIOD, PERIOD)
        sample = np.add.outer(period_starts, COVER).ravel()
        valid_sample = sample[sample < len(data)]
        sorter = self._by_leading_bytes(valid_sample)
        prefix_ranks = np.empty(len(valid_sample), np.int64)
        prefix_ranks[_sample_index(sorter.items)] = sorter.ranks(
            np.arange(len(valid_sample))
        )
        # Past the end, later positions rank lower, so a suffix sorts before any it is a prefix of.
        self._ranks = -sample
        self._ranks[build_suffix_array(prefix_ranks, len(COVER))] = np.arange(
            1, len(valid_sample) + 1
        )

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield consecutive suffix array buckets. Equal 8-byte prefixes always share a bucket."""
        keys = self._chunks[suffixes].astype(np.uint64)
        sample_stride = len(keys) // _SPLITTER_SAMPLE_SIZE + 1
        splitter_stride = max(bucket_size // sample_stride, 1)
        splitters = np.unique(
            np.sort(keys[::sample_stride])[splitter_stride::splitter_stride]
        )
        bucket_ids = np.searchsorted(splitters, keys, "right")
        for bucket_id in range(len(splitters) + 1):
            sorter = self._by_leading_bytes(suffixes[bucket_ids == bucket_id])
            while len(sorter.tied):
                sorter.refine(self._sides_of_pivots(sorter))
            yield sorter.items

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return whether each suffix pair shares its first ``length`` bytes (must be 8 or more)."""
        matching = np.arange(len(left))
        for offset in (length - 8, *range(0, length - 8, 8)):
            chunks = self._chunks[offset:]
            matching = matching[chunks[left[matching]] == chunks[right[matching]]]
        return np.bincount(matching, minlength=len(left)) > 0

    def _by_leading_bytes(self, suffixes: np.ndarray) -> IncrementalSorter:
        sorter = IncrementalSorter(suffixes, self._chunks[suffixes].astype(np.uint64))
        depth = 8
        while depth < PERIOD and len(sorter.tied):
            n_bytes = min(sorter.key_bits // 8, PERIOD - depth)
            chunks = self._chunks[depth:][sorter.items[sorter.tied]]
            sorter.refine(chunks >> np.uint64(64 - 8 * n_bytes))
            depth += n_bytes
        return sorter

    def _sides_of_pivots(self, sorter: IncrementalSorter) -> np.ndarray:
        """Return quicksort partition keys for all tie groups: 0 below, 1 at, 2 above the pivot."""
        suffixes = sorter.items[sorter.tied]
        tie_offsets = run_offsets(sorter.heads[sorter.tied])
        pivots = np.repeat(
            suffixes[(tie_offsets[:-1] + tie_offsets[1:]) // 2], np.diff(tie_offsets)
        )
        shifts = _STEPS_TO_COVER[suffixes % PERIOD, pivots % PERIOD]
        suffix_ranks, pivot_ranks = (
            self._ranks[_sample_index(pos + shifts)] for pos in (suffixes, pivots)
        )
        return np.sign(suffix_ranks - pivot_ranks) + 1


def _sample_index(positions: np.ndarray) -> np.ndarray:
    period, remainder = np.divmod(positions, PERIOD)
    return period * len(COVER) + _COVER_INDEX[remainder]
