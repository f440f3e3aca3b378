"""Tests for the matcher as an MLlib pipeline stage and for user-defined table functions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from tests.helpers import bag
from twinfold.functions.comparison import Feature
from twinfold.operators.frames import create_local_df
from twinfold.operators.keyed import flat_map, register_flat_map
from twinfold.operators.ml_stages import FieldCleaner, PairMatcher


def test_matcher_pipeline_save_and_load_round_trip(spark, tmp_path):
    # The names are synthetic.
    rows = [("Oak Hill", " OAK hill.", 1), ("Elm", "Élm Park", 1), ("Oak", "Elm", 0)]
    rows += [("Ash", None, 0), ("Yew", "Yews", None)]
    pairs_df = create_local_df(spark, rows, "name_a string, name_b string, same int")
    features = [
        Feature("words", "jaccard", ("name",), "words"),
        Feature("same", "edit", ("name",), gaps=(0.5, 0.25)),
    ]
    stages = [
        FieldCleaner(["name_a", "name_b"]),
        PairMatcher(features, labelCol="same", scoreCol="p", threshold=0.6),
        SQLTransformer(statement="SELECT *, p > 0.6 AS is_above FROM __THIS__"),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    model = Pipeline.load(f"{tmp_path}/unfitted").fit(pairs_df)
    model.save(f"{tmp_path}/fitted")
    loaded_model = PipelineModel.load(f"{tmp_path}/fitted")
    assert loaded_model.stages[1].matcher == model.stages[1].matcher
    scored_df = loaded_model.transform(pairs_df)
    assert scored_df.columns == [*pairs_df.columns, "p", "prediction", "is_above"]
    assert bag(scored_df) == bag(model.transform(pairs_df))
    assert all(
        row.same == row.prediction == row.is_above
        for row in scored_df.dropna().collect()
    )


def test_registered_flat_map_supports_lateral_joins(spark):
    def letters(text, limit):
        return [
            [letter, position] for position, letter in enumerate((text or "")[:limit])
        ]

    rows = [(1, "abc", 2), (2, None, 1), (3, "é", 5)]
    df = create_local_df(spark, rows, "id int, t string, n int")
    letters_udtf = register_flat_map(
        spark, "letters", letters, "letter string, place int"
    )
    expected = [(1, "a", 0), (1, "b", 1), (3, "é", 0)]
    sql_df = spark.sql("SELECT id, l.* FROM {rows}, LATERAL letters(t, n) l", rows=df)
    assert bag(sql_df) == bag(expected)
    assert bag(sql_df.drop("id")) == bag(
        flat_map(df.drop("id"), letters, "l string, p int")
    )
    joined_df = df.lateralJoin(letters_udtf(F.col("t").outer(), F.col("n").outer()))
    assert bag(joined_df.drop("t", "n")) == bag(expected)
