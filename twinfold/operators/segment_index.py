"""Prefilter the candidate pairs of dense blocks with an inverted index of segments (q-grams).

One edit changes at most one unigram and two bigrams of a string. The number of q-grams that two
strings do not share therefore gives a lower bound on their edit distance (Ukkonen, "Approximate
string-matching with q-grams and maximal matches", 1992). One band of a tile is indexed by segment,
and each record of the other band probes the index and sums the postings of its segments. The
matcher's weights turn these counts into an upper bound on each pair's score, and only pairs whose
bound reaches the threshold are generated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa

from twinfold.functions.comparison import Feature
from twinfold.operators.pairing import PairPrefilter
from twinfold.settings import Matcher

# Segments are hashed into buckets to bound the index size. Colliding segments count as equal.
NUM_SEGMENT_BUCKETS = 1021
_PAIRS_PER_BATCH = 65_536
# Tolerance relative to the weights, well above float32 rounding error.
_TOLERANCE = 1e-5

# Maps probe row indices to a matrix of upper bounds, one per (probe, indexed record) pair.
UpperBoundFn = Callable[[np.ndarray], np.ndarray]


class SegmentIndex:
    """Inverted index of segment counts per hash bucket for the ``indexed`` records of a tile.

    ``segments`` concatenates the segments of all records in the tile, and ``sizes`` gives the
    number of segments per record.
    """

    def __init__(
        self, segments: np.ndarray, sizes: np.ndarray, indexed: np.ndarray
    ) -> None:
        self.sizes = sizes.astype(np.min_scalar_type(sizes.max()))
        self._counts = np.zeros((len(sizes), NUM_SEGMENT_BUCKETS), self.sizes.dtype)
        np.add.at(
            self._counts,
            (np.repeat(np.arange(len(sizes)), sizes), segments % NUM_SEGMENT_BUCKETS),
            1,
        )
        self._postings = np.ascontiguousarray(self._counts[indexed].T)

    def shared(self, probes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the segments each probe shares with each indexed record."""
        overlaps = np.empty((len(probes), self._postings.shape[1]), self.sizes.dtype)
        for counts, totals in zip(self._counts[probes], overlaps, strict=True):
            [buckets] = counts.nonzero()
            np.add.reduce(
                np.minimum(self._postings[buckets], counts[buckets, None]), out=totals
            )
        return overlaps


def build_segment_prefilter(
    matcher: Matcher, threshold: float | None
) -> PairPrefilter | None:
    """Build a prefilter that keeps every pair scoring above ``threshold``.

    Returns None unless ``threshold`` is strictly between 0 and 1.
    """
    if threshold is None or not 0 < threshold < 1:
        return None
    min_score = threshold * (1 - 1e-12)
    slack = _TOLERANCE * sum(map(abs, [1, matcher.intercept, *matcher.weights]))
    min_weighted_sum = math.log(min_score / (1 - min_score)) - matcher.intercept - slack
    return partial(_iter_candidate_pairs, matcher, min_weighted_sum)


def _iter_candidate_pairs(
    matcher: Matcher, needed: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    indexed = len(left) + np.arange(len(right))
    terms = []
    for feature, weight in zip(matcher.features, matcher.weights, strict=True):
        inputs = [_get_feature_input(feature, batch) for batch in (left, right)]
        # Treat a negatively weighted feature as 0, unless its upper bound is its exact value.
        is_exact = feature.measure in ("present", "filled") and feature.at_least is None
        if inputs[0].type != inputs[1].type:
            needed -= max(weight, 0)
        elif weight > 0 or is_exact:
            terms.append(
                (
                    np.float32(weight),
                    _feature_upper_bound(feature, pa.concat_arrays(inputs), indexed),
                )
            )
    batch_size = max(_PAIRS_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        probes = np.arange(start, min(start + batch_size, len(left)))
        max_weighted_sums = np.zeros((len(probes), len(right)), np.float32)
        for weight, upper_bound in terms:
            max_weighted_sums += weight * upper_bound(probes)
        probe_offsets, right_indices = np.divmod(
            np.flatnonzero(max_weighted_sums >= needed), len(right)
        )
        if len(probe_offsets):
            yield probes[probe_offsets], right_indices


def _get_feature_input(feature: Feature, batch: pa.RecordBatch) -> pa.Array:
    """Return the feature's input column, casting stored and computed sets to the same list type."""
    values = batch[feature.input_name]
    is_set = pa.types.is_list(values.type)
    return values.cast(pa.list_(values.type.value_type)) if is_set else values


def _feature_upper_bound(
    feature: Feature, values: pa.Array, indexed: np.ndarray
) -> UpperBoundFn:
    """Build the feature's upper-bound function. The fallback is 1 if both values are non-null."""
    is_text = pa.types.is_string(values.type)
    has_value = values.is_valid().to_numpy(zero_copy_only=False)
    measure_bound = None
    if feature.measure == "filled":
        has_value = _get_set_sizes(values) > 0
    elif feature.measure == "edit" and is_text:
        measure_bound = _edit_upper_bound(
            values, indexed, min(feature.gaps[1], 1) if feature.gaps else 1
        )
    elif feature.measure == "equal" and (is_text or pa.types.is_integer(values.type)):
        measure_bound = partial(
            _apply_pairwise, np.equal, _dictionary_encode(values), indexed
        )
    elif feature.measure in ("jaccard", "containment") and feature.view != "value":
        measure_bound = _overlap_upper_bound(values, indexed, feature.measure)

    def upper_bound(probes: np.ndarray) -> np.ndarray:
        bound = _apply_pairwise(np.logical_and, has_value, indexed, probes)
        if measure_bound:
            bound = bound * measure_bound(probes)
        return (
            bound
            if feature.at_least is None
            else bound >= feature.at_least - _TOLERANCE
        )

    return upper_bound


def _edit_upper_bound(
    values: pa.Array, indexed: np.ndarray, min_edit_cost: float
) -> UpperBoundFn:
    raw_bytes = values.cast(pa.binary()).fill_null(b"").to_pylist()
    # With a NUL separator, a string of n characters has n + 1 unigrams and n + 1 bigrams.
    texts = [text.decode(errors="replace") + "\0" for text in raw_bytes]
    code_points = np.frombuffer("".join(["\0", *texts]).encode("utf-32-le"), "<u4")
    sizes = np.array([len(text) for text in texts])
    unigram_index = SegmentIndex(code_points[1:], sizes, indexed)
    bigram_index = SegmentIndex(code_points[:-1] * 83 + code_points[1:], sizes, indexed)
    penalty_per_edit = (min_edit_cost / np.maximum(sizes - 1, 1)).astype(np.float32)

    def upper_bound(probes: np.ndarray) -> np.ndarray:
        max_sizes = _apply_pairwise(np.maximum, unigram_index.sizes, indexed, probes)
        unmatched_bigrams = max_sizes - bigram_index.shared(probes)
        min_edits = np.maximum(
            max_sizes - unigram_index.shared(probes),
            unmatched_bigrams - unmatched_bigrams // 2,
        )
        return 1 - min_edits * _apply_pairwise(
            np.minimum, penalty_per_edit, indexed, probes
        )

    return upper_bound


def _overlap_upper_bound(
    sets: pa.Array, indexed: np.ndarray, measure: str
) -> UpperBoundFn:
    index = SegmentIndex(
        _dictionary_encode(sets.flatten()), _get_set_sizes(sets), indexed
    )
    sizes = np.maximum(index.sizes, 1).astype(np.float32)

    def upper_bound(probes: np.ndarray) -> np.ndarray:
        overlaps = index.shared(probes)
        if measure == "containment":
            return overlaps / _apply_pairwise(np.minimum, sizes, indexed, probes)
        return overlaps / (_apply_pairwise(np.add, sizes, indexed, probes) - overlaps)

    return upper_bound


def _apply_pairwise(
    combine: np.ufunc, values: np.ndarray, indexed: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    return combine.outer(values[probes], values[indexed])


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.fill_null(-1).to_numpy()


def _get_set_sizes(sets: pa.Array) -> np.ndarray:
    return sets.value_lengths().fill_null(0).to_numpy()
