"""Compression-based toxicity classification.

Two Zstandard dictionaries are trained, one on word windows from toxic texts and one on windows from
non-toxic texts. Each window is compressed with the non-toxic dictionary, then again with the toxic
dictionary prepended. A window is a hit if the bytes saved (its gain) reach a calibrated threshold,
and logistic regression maps a text's hit rate to a probability (based on Frank, Chui and Witten,
"Text categorization using compression models", DCC 2000).

Toxic text consists mostly of non-toxic words. Using the non-toxic dictionary in both compressions
cancels their effect, and encoding each word as its hash prevents partial-word matches. Otherwise,
noise from random matches would outweigh the few bytes saved on a toxic word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from twinfold.llm.texts import (
    NON_ALPHANUMERIC,
    Columns,
    add_columns,
    shingle_hashes,
    split_words,
)
from twinfold.session import materialize, materialize_with_metrics, run_concurrently

WINDOW_WORDS = 16
# Candidate thresholds in bytes, up to the guaranteed saving from one matched word.
GAIN_THRESHOLDS = range(1, 5)

# Zero padding keeps every window compressible, so zstandard never falls back to a stored block.
_PADDING_WORDS = 2
_WINDOW_BYTES = 8 * (WINDOW_WORDS + _PADDING_WORDS)
# Dictionary training fails with too few samples, so these blank windows are always appended.
_BLANK_WINDOWS = [bytes(_WINDOW_BYTES)] * 8
# Cap the toxic dictionary size relative to its input to avoid overfitting to individual texts.
_SMALLEST_DICTIONARY = 256
_TOXIC_BYTES_PER_WINDOW = 4
_PRIOR_WINDOWS = 4
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """The (non-toxic, toxic) dictionaries, minimum gain for a hit, and regression weights."""

    dictionaries: tuple[bytes, bytes]
    min_gain: int
    weights: tuple[float, ...]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 8000,
    dictionary_bytes: tuple[int, int] = (524_288, 65_536),
) -> ToxicityModel:
    """Train a toxicity model from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Up to ``rows_per_class`` ids per class are sampled by hash, and their texts are deduplicated by
    minimum shingle hash. Each dictionary is trained in a single task on all distinct windows of its
    class. The gain threshold and regression weights are fitted on a held-out third of the texts,
    using dictionaries trained on the rest. ``dictionary_bytes`` is (non-toxic, toxic); the first is
    larger so that it covers the benign words in the toxic dictionary. The intercept is corrected
    for downsampling, so scores reflect the class prior of the full label set.

    Null ids and labels are ignored. An id with both labels is treated as toxic, and an id with
    several rows uses ``max(text)``. If a class is missing, all texts get the same score, which is
    0.5 when there are no labels.
    """
    doc_labels, class_counts = materialize_with_metrics(
        labels.groupBy("doc_id").agg(F.expr("bool_or(boolean(toxic)) AS toxic")),
        toxic=F.expr("count_if(toxic)"),
        ordinary=F.expr("count_if(NOT toxic)"),
    )
    sample = materialize(
        _sample_labelled_texts(docs, doc_labels, rows_per_class), as_table=True
    )
    train = partial(_train_dictionaries, sizes=dictionary_bytes)
    training_sets = sample.filter("NOT calibrates"), sample
    calibration_dictionaries, dictionaries = run_concurrently(
        docs.sparkSession, train, training_sets
    )
    holdout = _with_hits(
        sample.filter("calibrates").select("toxic", "text"), calibration_dictionaries
    )
    min_gain, (intercept, *slopes) = _calibrate(holdout.drop("text").toArrow())
    prior_correction = max(class_counts["toxic"], rows_per_class) / max(
        class_counts["ordinary"], rows_per_class
    )
    return ToxicityModel(
        dictionaries, min_gain, (intercept + math.log(prior_correction), *slopes)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``n_windows``, ``n_hits`` and a toxicity ``score`` between 0 and 1 for each text.

    The score depends only on the text, so duplicate rows get the same score. Null and empty texts
    score like any other text with zero hits. Each text is processed entirely in memory, using tens
    of bytes per input byte. Existing columns are preserved unless they share a name with an output
    column. Empty input produces empty output.
    """

    def score_batch(rows: pa.RecordBatch) -> Columns:
        gains, offsets = compute_window_gains(rows["text"], model.dictionaries)
        n_hits = segment_sums(gains >= model.min_gain, offsets)
        n_windows = np.diff(offsets)
        scores = _sigmoid(_smoothed_hit_rate(n_hits, n_windows) @ model.weights)
        return {"n_windows": n_windows, "n_hits": n_hits, "score": scores}

    return add_columns(
        docs, score_batch, "n_windows bigint, n_hits bigint, score double", "text"
    )


def build_text_windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return windows of ``WINDOW_WORDS`` lowercased, hashed words, and per-text window offsets."""
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    n_words = np.diff(words.bounds)
    offsets = lengths_to_offsets(-(-n_words // WINDOW_WORDS))
    window_idx, word_idx = np.divmod(
        concat_ranges(offsets[:-1] * WINDOW_WORDS, n_words), WINDOW_WORDS
    )
    encoded = np.zeros((offsets[-1], WINDOW_WORDS + _PADDING_WORDS), "<u8")
    encoded[window_idx, word_idx] = words.hashes()
    return encoded.ravel().view(f"V{_WINDOW_BYTES}").tolist(), offsets


def compute_window_gains(
    texts: pa.Array, dictionaries: tuple[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved per window by adding the toxic dictionary, and per-text offsets."""
    (non_toxic_dict, toxic_dict), (windows, offsets) = dictionaries, build_text_windows(
        texts
    )
    baseline_sizes, combined_sizes = (
        np.fromiter(map(len, map(make_compressor(content).compress, windows)), np.int64)
        for content in (
            bytes(len(toxic_dict)) + non_toxic_dict,
            toxic_dict + non_toxic_dict,
        )
    )
    return baseline_sizes - combined_sizes, offsets


def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor that uses ``content`` as a raw-content dictionary.

    Raw-content mode loads no entropy tables, which would arbitrarily favour one class.
    """
    padded = bytes(8) + content + bytes(8)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=22,
        hash_log=20,
        search_log=4,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _sample_labelled_texts(
    docs: DataFrame, doc_labels: DataFrame, rows_per_class: int
) -> DataFrame:
    non_toxic_labels, toxic_labels = (
        doc_labels.filter(condition).orderBy(F.xxhash64("doc_id")).limit(rows_per_class)
        for condition in ("NOT toxic", "toxic")
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(F.broadcast(non_toxic_labels.unionByName(toxic_labels)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return (
        add_columns(labelled, _compute_sketches, "sketch bigint", "text")
        .groupBy("sketch", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("calibrates", F.expr("pmod(xxhash64(sketch), 3) = 0"))
    )


def _compute_sketches(rows: pa.RecordBatch) -> Columns:
    hashes, offsets = shingle_hashes(
        split_words(rows["text"], NON_ALPHANUMERIC, lower=True), 5
    )
    min_hashes = np.minimum.reduceat(np.append(hashes, ~np.uint64(0)), offsets[:-1])
    return {"sketch": np.where(np.diff(offsets) > 0, min_hashes.view(np.int64), 0)}


def _train_dictionaries(
    sample: DataFrame, sizes: tuple[int, int]
) -> tuple[bytes, bytes]:
    """Train the (non-toxic, toxic) dictionaries. Both are empty if either class has no windows."""

    def extract_windows(rows: pa.RecordBatch) -> Columns:
        windows, offsets = build_text_windows(rows["text"])
        return {"windows": to_list_array(offsets, pa.array(windows, pa.binary()))}

    def train_class_dictionary(group: pa.Table) -> pa.Table:
        # Shuffle the windows, since the trainer stops early on a run of input with no new content.
        windows = group.sort_by("turn")["window"].to_pylist() + _BLANK_WINDOWS
        max_toxic_size = _SMALLEST_DICTIONARY + _TOXIC_BYTES_PER_WINDOW * len(windows)
        size = min(max_toxic_size, sizes[1]) if group["toxic"][0].as_py() else sizes[0]
        dictionary = zstandard.train_dictionary(
            size, windows, k=8, d=8, f=24, split_point=1.0
        )
        return pa.table(
            {"toxic": group["toxic"][:1], "dictionary": [dictionary.as_bytes()]}
        )

    dict_by_label = dict(
        add_columns(sample, extract_windows, "windows array<binary>", "text")
        .selectExpr("toxic", "explode(windows) AS window")
        .distinct()
        .withColumn("turn", F.xxhash64("window"))
        .groupBy("toxic")
        .applyInArrow(train_class_dictionary, "toxic boolean, dictionary binary")
        .collect()
    )
    return (
        (dict_by_label[False], dict_by_label[True])
        if len(dict_by_label) == 2
        else (b"", b"")
    )


def _with_hits(docs: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    return add_columns(
        docs,
        partial(_count_hits, dictionaries),
        "n_windows int, hits array<int>",
        "text",
    )


def _count_hits(dictionaries: tuple[bytes, bytes], rows: pa.RecordBatch) -> Columns:
    gains, offsets = compute_window_gains(rows["text"], dictionaries)
    hits = np.column_stack(
        [segment_sums(gains >= threshold, offsets) for threshold in GAIN_THRESHOLDS]
    )
    return {"n_windows": np.diff(offsets), "hits": hits.tolist()}


def _calibrate(holdout: pa.Table) -> tuple[int, tuple[float, ...]]:
    """Return the gain threshold and regression weights with the lowest loss on the holdout set."""
    labels = holdout["toxic"].to_numpy().astype(float)
    n_windows = holdout["n_windows"].to_numpy()
    hits = flatten_list_column(holdout["hits"])[0].reshape(
        len(holdout), len(GAIN_THRESHOLDS)
    )
    fits = [
        _fit_logistic(_smoothed_hit_rate(n_hits, n_windows), labels)
        for n_hits in hits.T
    ]
    best_idx = int(np.argmin([loss for loss, _ in fits]))
    return GAIN_THRESHOLDS[best_idx], tuple(fits[best_idx][1].tolist())


def _smoothed_hit_rate(n_hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept column and the square root of the smoothed hit rate.

    A rate is used rather than a count because any long text has a few hits by chance.
    """
    return np.column_stack(
        [np.ones(len(n_hits)), np.sqrt(n_hits / (n_windows + _PRIOR_WINDOWS))]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression by Newton's method and return the loss and weights.

    Labels are smoothed as in Platt scaling.
    """
    n_toxic = labels.sum()
    targets = np.where(labels, 1 - 1 / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2))
    weights, ridge = np.zeros(features.shape[1]), _L2_PENALTY * np.eye(
        features.shape[1]
    )

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + candidate @ ridge @ candidate / 2
        )

    while True:
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (scores - targets) + ridge @ weights
        step = np.linalg.solve(
            features.T * (scores * (1 - scores)) @ features + ridge, gradient
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-9:
            return loss(weights), weights
        weights = next_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
