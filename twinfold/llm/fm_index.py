"""FM-index over word IDs, with batched phrase search.

See Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000, and Grossi,
Gupta and Vitter, "High-order entropy-compressed text indexes", SODA 2003, for the wavelet tree.
"""

from __future__ import annotations

import numpy as np

from twinfold.llm.suffix_order import build_suffix_array

SAMPLE_RATE = 16


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumulative_sum(
            popcounts, dtype=np.int64, include_initial=True
        )
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """Wavelet tree that branches on the least significant bit first, with one bit vector per level.

    Each level stably partitions the symbols, zeros before ones, so the leaves are sorted. Tracing a
    position down to the leaves therefore gives its symbol's rank plus the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self._levels):
            bits = bit_vector.at(positions) if symbols is None else symbols >> level & 1
            n_ones = bit_vector.rank(positions)
            positions = np.where(bits, bit_vector.n_zeros + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """Burrows-Wheeler transform of positive ``symbols``, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        symbol_bits = max(int(text.max()).bit_length(), 1)
        symbols_per_key = min(63 // symbol_bits, len(text))
        keys = np.zeros(len(text), np.int64)
        for offset in range(symbols_per_key):
            keys <<= symbol_bits
            keys[: len(text) - offset] |= text[offset:]
        suffix_array = build_suffix_array(keys, symbols_per_key)
        is_sampled = suffix_array % sample_rate == 0
        self._n_rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's suffix array range by backward search. Symbol 0 never matches."""
        lower = np.zeros(len(starts), np.int64)
        upper = np.full(len(starts), self._n_rows)
        n_unknown = np.cumulative_sum(symbols == 0, include_initial=True)
        upper[n_unknown[starts + lengths] > n_unknown[starts]] = 0
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((lower < upper) & (lengths > n_matched))
            prev_symbols = symbols[starts[active] + lengths[active] - n_matched - 1]
            lower[active] = self._transform.sorted_rank(lower[active], prev_symbols)
            upper[active] = self._transform.sorted_rank(upper[active], prev_symbols)
        return lower, upper

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
