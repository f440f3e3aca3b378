"""Tests for indexing reference records for lookups. All data is synthetic."""

from __future__ import annotations

from tests.helpers import bag
from tests.spies import spy_row_counts
from twinfold.operators import linkage
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS


def test_only_records_with_many_duplicates_are_shuffled(spark, monkeypatch):
    shuffle_row_counts = spy_row_counts(monkeypatch, linkage, "first_per_group")
    field_expr = "string(greatest(id, 4))"
    records = spark.range(500).selectExpr(
        "id", *(f"{field_expr} AS {name}" for name in MATCH_FIELDS)
    )
    index = linkage.RecordIndex(records, LISTING_SETTINGS, n_best=2)
    assert shuffle_row_counts == [5]
    matches = index.best_matches(records.filter("id IN (3, 9)"))
    assert bag(matches[["id", "match_rank", "match_id"]]) == bag(
        [(3, 1, 0), (3, 2, 1), (9, 1, 9)]
    )
