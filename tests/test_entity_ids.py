"""Tests for assigning entity IDs to rows that have a cluster ID."""

from __future__ import annotations

from tests.helpers import bag
from tests.spies import spy_row_counts
from twinfold.operators import clustering


def test_only_rows_in_non_singleton_clusters_are_joined(
    spark, monkeypatch, either_plan
):
    join_row_counts = spy_row_counts(monkeypatch, clustering, "look_up")
    df = spark.range(501).selectExpr("id % 500 AS id")
    result = clustering.with_entity_ids(
        df.selectExpr("-least(id, 497) AS cluster_id", "id")
    )
    assert bag(result[["id", "entity_id"]]) == bag(
        (n, min(n, 497)) for n in [0, *range(500)]
    )
    assert sum(join_row_counts) < 10
