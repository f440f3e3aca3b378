"""Text quality classifier: a small neural network over pooled random-indexing vectors.

Word vectors are trained on all documents, labeled or not. Only the network is trained on a sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import flatten_list_column
from twinfold.llm.network import Network, fit_temperature, sigmoid, train_network
from twinfold.llm.random_indexing import (
    IndexingConfig,
    train_word_vectors,
    pool_documents,
)
from twinfold.llm.texts import Columns, add_columns


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the network on at most ``max_rows`` labeled IDs, sampled by hash.

    One in every ``calibration_one_in`` sampled texts is held out for temperature scaling.
    """

    max_rows: int = 20_000
    calibration_one_in: int = 5
    n_hidden: int = 32
    n_steps: int = 1500
    decay: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    network: Network
    temperature: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.network.logits(features) / self.temperature)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    indexing_config: IndexingConfig = IndexingConfig(),
    training_config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and ``score``, the probability of good quality.

    ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1. Scores depend only on the text, so
    duplicate rows get the same score. Null text is treated as empty and scored as the zero vector.
    Very long texts are not truncated and need tens of bytes of memory per word. Other columns are
    ignored, and empty input produces empty output. See ``train_quality_model`` for how null and
    conflicting labels are handled.
    """
    pooled_df = pool_documents(docs, train_word_vectors(docs, indexing_config))
    model = train_quality_model(
        pooled_df, labels, 2 * indexing_config.dimensions, training_config
    )
    return score_quality(pooled_df, model).drop("pooled")


def train_quality_model(
    pooled_df: DataFrame,
    labels: DataFrame,
    n_inputs: int,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train and calibrate the network on the ``pooled`` vectors of the labeled IDs.

    Null IDs and labels are dropped, an ID with conflicting labels is treated as low quality, and an
    ID with multiple rows contributes only one. Texts are deduplicated, so none leaks between the
    training and calibration sets. With no labels, every text scores 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.bool_and("quality").alias("is_good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(config.max_rows)
    )
    sample = (
        pooled_df.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.max("pooled").alias("pooled"))
        .select("is_good", "pooled", F.xxhash64("pooled").alias("key"))
        .distinct()
        .toArrow()
        .sort_by([("key", "ascending"), ("is_good", "ascending")])
    )
    features = flatten_list_column(sample["pooled"])[0].reshape(-1, n_inputs)
    is_good = sample["is_good"].to_numpy()
    is_holdout = sample["key"].to_numpy() % config.calibration_one_in == 0
    hyperparams = config.n_hidden, config.n_steps, config.decay
    network = train_network(features[~is_holdout], is_good[~is_holdout], *hyperparams)
    return QualityModel(
        network,
        fit_temperature(network.logits(features[is_holdout]), is_good[is_holdout]),
    )


def score_quality(pooled_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column. Rows must be pooled with the same word vectors used in training."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "score": model.probabilities(
                flatten_list_column(batch["pooled"])[0].reshape(len(batch), -1)
            )
        }

    return add_columns(pooled_df, score_batch, "score double", "pooled")
