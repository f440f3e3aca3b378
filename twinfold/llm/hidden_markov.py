"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences.

The notation follows Rabiner, "A tutorial on hidden Markov models", Proceedings of the IEEE 1989.

Long sequences are split into segments that are processed in batches. A segment's transfer matrix,
the product of its emission and transition matrices, propagates alpha to the next segment and beta
to the previous one. Results match those of the unsplit sequence, while memory use and the number
of steps stay bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from twinfold.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
)

SEGMENT_TOKENS = 512
_MAX_BATCH_TOKENS = 300_000
_MAX_BATCH_MATRICES = 1024


class _Segments(NamedTuple):
    """A batch of sequence segments, with one entry per segment in each field.

    ``sequence`` is the index of the parent sequence, and ``goes_on`` is true if another segment
    follows. ``entering`` is the distribution of the first state given all earlier symbols.
    ``ahead`` is proportional to the likelihood of all later symbols given the next state.
    """

    sequence: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    goes_on: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray


class HiddenMarkovModel(NamedTuple):
    """Initial, transition and emission probabilities, or their expected counts.

    ``emission`` has one row per state. Keep it in Fortran order so each symbol's column is
    contiguous.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihoods(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        totals = np.zeros(len(offsets) - 1)
        for segments in self._segments(symbols, offsets, segment_tokens):
            log_probs = np.zeros(len(segments.starts))
            for _, _, _, scale in self._forward(symbols, segments):
                log_probs[: len(scale)] += np.log10(scale)
            np.add.at(totals, segments.sequence, log_probs)
        return totals

    def expected_counts(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        segment_tokens: int = SEGMENT_TOKENS,
    ) -> HiddenMarkovModel:
        """Compute the expected counts for the Baum-Welch E-step."""
        initial_counts, transition_sums, emission_counts = (
            np.zeros(param.shape) for param in self
        )
        for segments in self._segments(symbols, offsets, segment_tokens):
            steps = list(self._forward(symbols, segments))
            backward = segments.ahead[segments.goes_on].T
            backward /= np.sum(
                steps[-1][2][:, : backward.shape[1]] * (self.transition @ backward),
                axis=0,
            )
            for _, likelihoods, alpha, scale in reversed(steps):
                n_continuing = backward.shape[1]
                transition_sums += alpha[:, :n_continuing] @ backward.T
                beta = self.transition @ backward
                backward = likelihoods
                backward /= scale
                backward[:, :n_continuing] *= beta
                alpha[:, :n_continuing] *= beta
            initial_counts += steps[0][2] @ (
                segments.starts == offsets[segments.sequence]
            )
            observations = np.concatenate([step[0] for step in steps])
            for state, gamma in enumerate(
                np.concatenate([step[2] for step in steps], axis=1)
            ):
                np.add.at(emission_counts[state], observations, gamma.astype(float))
        return HiddenMarkovModel(
            initial_counts, transition_sums * self.transition, emission_counts
        )

    def _likelihoods(self, observations: np.ndarray) -> np.ndarray:
        return self.emission.T.take(observations, axis=0).T.copy()

    def _forward(
        self, symbols: np.ndarray, segments: _Segments
    ) -> Iterator[list[np.ndarray]]:
        """Yield the symbols, likelihoods, alphas and scales of active segments at each position."""
        active_counts = np.searchsorted(
            -segments.lengths, -np.arange(segments.lengths[0])
        )
        prior = segments.entering.T
        for position, n_active in enumerate(active_counts.tolist()):
            observations = (
                symbols[position:].take(segments.starts[:n_active]).astype(np.intp)
            )
            likelihoods = self._likelihoods(observations)
            alpha = likelihoods * prior[:, :n_active]
            scale = alpha.sum(axis=0)
            alpha /= scale
            prior = self.transition.T @ alpha
            yield [observations, likelihoods, alpha, scale]

    def _segments(
        self, symbols: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> Iterator[_Segments]:
        """Yield segments in bounded batches: non-final ones first, then by descending length."""
        n_segments = -(-np.diff(offsets) // max_length)
        sequence_ids = parent_indices(lengths_to_offsets(n_segments))
        starts = offsets[sequence_ids] + max_length * concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        remaining = offsets[sequence_ids + 1] - starts
        lengths = np.minimum(remaining, max_length)
        has_next = remaining > max_length
        priors = np.tile(self.initial, (len(starts), 1))
        backward = np.ones_like(priors)

        split_segments = np.flatnonzero(n_segments[sequence_ids] > 1)
        matrices = self._transfers(
            symbols, starts[split_segments], lengths[split_segments]
        )
        boundaries = np.flatnonzero(has_next[split_segments])
        for boundary, segment in zip(
            boundaries, split_segments[boundaries], strict=True
        ):
            next_prior = priors[segment] @ matrices[boundary]
            priors[segment + 1] = next_prior / next_prior.sum()
        for boundary, segment in zip(
            boundaries[::-1], split_segments[boundaries[::-1]], strict=True
        ):
            tail_likelihood = matrices[boundary + 1] @ backward[segment + 1]
            backward[segment] = tail_likelihood / tail_likelihood.sum()

        order = np.argsort(-(lengths + has_next), stable=True)
        columns = sequence_ids, starts, lengths, has_next, priors, backward
        for batch in batch_slices(
            lengths_to_offsets(lengths[order]), _MAX_BATCH_TOKENS
        ):
            yield _Segments(*(column[order[batch]] for column in columns))

    def _transfers(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return each segment's transfer matrix: scaled P(symbols, next state | first state)."""
        identity = np.eye(len(self.initial), dtype=self.transition.dtype)
        matrices = np.empty((len(starts), *identity.shape), identity.dtype)
        size_order = np.argsort(sizes, stable=True)
        for batch in np.array_split(size_order, len(starts) // _MAX_BATCH_MATRICES + 1):
            batch_starts = starts[batch]
            lengths = sizes[batch]
            # Axes: (next state, first state, segment).
            product = np.repeat(identity[:, :, None], len(batch), axis=2)
            n_finished = np.searchsorted(
                lengths, np.arange(lengths.max(initial=0) + 1), "right"
            )
            for position, finished in enumerate(map(slice, n_finished, n_finished[1:])):
                likelihoods = self._likelihoods(
                    symbols[position:].take(batch_starts, mode="clip")
                )
                product *= (likelihoods / product[:, 0].sum(axis=0))[:, None]
                propagated = self.transition.T @ product.reshape(len(identity), -1)
                product = propagated.reshape(product.shape)
                matrices[batch[finished]] = product[:, :, finished].T
        return matrices
