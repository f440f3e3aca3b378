"""Cleaning and matching as stages of an MLlib ``Pipeline``, which can be tuned, saved and reloaded.

The stages operate on pairs that contain the fields of both records, suffixed ``_a`` and ``_b``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCols,
    HasLabelCol,
    HasPredictionCol,
    HasThreshold,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.comparison import Feature
from twinfold.functions.quoting import identifier
from twinfold.operators.matching import with_features, with_score
from twinfold.operators.records import clean_fields
from twinfold.operators.training import L2_PENALTY, fit_matcher
from twinfold.settings import Matcher, feature_from_json, matcher_from_json


class FieldCleaner(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Cleans the text columns ``inputCols`` in place."""

    def __init__(self, inputCols: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return clean_fields(dataset, self.getInputCols())


class _ScoreParams(
    HasPredictionCol, HasThreshold, DefaultParamsReadable, DefaultParamsWritable
):
    scoreCol = Param(
        Params._dummy(), "scoreCol", "match probability", TypeConverters.toString
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(scoreCol="score")


class PairMatcher(Estimator, _ScoreParams, HasLabelCol):
    """Fits a logistic regression on ``features`` to predict the boolean or 0/1 ``labelCol``.

    Null labels mean unsure and are ignored.
    """

    comparisons = Param(
        Params._dummy(), "comparisons", "features as JSON", TypeConverters.toString
    )
    l2 = Param(
        Params._dummy(), "l2", "penalty on the squared weights", TypeConverters.toFloat
    )

    def __init__(self, features: Sequence[Feature] = (), **params: object) -> None:
        super().__init__()
        self._setDefault(labelCol="is_match", l2=L2_PENALTY)
        self._set(comparisons=json.dumps(list(map(asdict, features))), **params)

    def _fit(self, dataset: DataFrame) -> PairMatcherModel:
        features = list(
            map(feature_from_json, json.loads(self.getOrDefault(self.comparisons)))
        )
        label = F.col("_pair")[self.getLabelCol()].cast("boolean").alias("is_match")
        examples = with_features(
            _prepare_pair_inputs(dataset, features), features
        ).select(label, *(identifier(feature.name) for feature in features))
        matcher = fit_matcher(examples.dropna(), features, self.getOrDefault(self.l2))
        return self._copyValues(PairMatcherModel(matcher))


class PairMatcherModel(Model, _ScoreParams):
    """Adds ``scoreCol``, and a ``predictionCol`` of 1.0 where the score exceeds ``threshold``.

    The model can be fitted by ``PairMatcher`` or built from the ``matcher`` of any saved settings.
    """

    weights = Param(
        Params._dummy(), "weights", "the matcher as JSON", TypeConverters.toString
    )

    def __init__(
        self, matcher: Matcher = Matcher((), (), 0.0), **params: object
    ) -> None:
        super().__init__()
        self._set(weights=json.dumps(asdict(matcher)), **params)

    @property
    def matcher(self) -> Matcher:
        return matcher_from_json(json.loads(self.getOrDefault(self.weights)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        matcher = self.matcher
        output_cols = {
            self.getOrDefault(self.scoreCol): F.col("score"),
            self.getPredictionCol(): (F.col("score") > self.getThreshold()).cast(
                "double"
            ),
        }
        columns = {name: F.col("_pair")[name] for name in dataset.columns} | output_cols
        scored = with_score(_prepare_pair_inputs(dataset, matcher.features), matcher)
        return scored.select(*(column.alias(name) for name, column in columns.items()))


def _prepare_pair_inputs(pairs: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Select the feature inputs of both records, and the original row as the struct ``_pair``."""
    inputs = {"_pair": F.struct("*")}
    for feature in features:
        for side in "ab":
            side_feature = replace(
                feature, fields=tuple(f"{field}_{side}" for field in feature.fields)
            )
            inputs[f"{feature.input_name}_{side}"] = side_feature.input_column()
    return pairs.select(*(column.alias(name) for name, column in inputs.items()))
