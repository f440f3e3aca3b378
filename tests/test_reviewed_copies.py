"""Tests for review decisions on records with and without duplicates. All data is synthetic."""

from __future__ import annotations

from tests.helpers import bag
from twinfold.operators import review
from twinfold.operators.frames import create_local_df
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS


def test_only_records_with_duplicates_are_joined_to_decisions(spark, monkeypatch):
    flagged_ids = []
    with_profiles = review.with_profiles

    def spy_with_profiles(records, fields):
        flagged_ids.extend(
            row.id for row in records.filter("_named IS NOT NULL").collect()
        )
        return with_profiles(records, fields)

    monkeypatch.setattr(review, "with_profiles", spy_with_profiles)
    field_expr = "string(greatest(id, 2))"
    records = spark.range(5).selectExpr(
        "id", *(f"{field_expr} AS {name}" for name in MATCH_FIELDS)
    )
    decisions = [(0, 1, False), (3, 4, True)]
    labels_df = create_local_df(
        spark, decisions, "id_a bigint, id_b bigint, is_match boolean"
    )
    clusters = review.apply_decisions(records, labels_df, LISTING_SETTINGS).clusters
    assert bag(clusters[["id", "entity_id"]]) == bag(enumerate([0, 1, 0, 3, 3]))
    assert sorted(flagged_ids) == [0, 1]
