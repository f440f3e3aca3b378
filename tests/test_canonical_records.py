"""Tests for merging singleton, regular and oversized clusters. All records are synthetic."""

from __future__ import annotations

from tests.helpers import bag
from twinfold.operators import clustering
from twinfold.operators.frames import create_local_df


def test_merges_clusters_of_any_size_and_skips_voting_for_singletons(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "SLICE_ROWS", 2)
    row_counts, original_voted = [], clustering._voted

    def spy_voted(members_df, *args):
        row_counts.append(members_df.count())
        return original_voted(members_df, *args)

    monkeypatch.setattr(clustering, "_voted", spy_voted)
    rows = [
        (1, 1, None, None),
        (2, 1, "elm", "a"),
        (3, 2, "oak", "b"),
        (3, 2, "oaks", "a"),
    ]
    rows += [(5, 3, "fir", "a"), (5, 3, "fir", "a"), (5, 3, "firs", None)]
    schema = "entity_id bigint, cluster_size bigint, name string, source string"
    canonical_df = clustering.build_canonical_records(
        create_local_df(spark, rows, schema), ["name"], "source"
    )
    assert bag(canonical_df) == bag(
        [
            (1, 1, None, []),
            (2, 1, "elm", ["a"]),
            (3, 2, "oaks", ["a", "b"]),
            (5, 3, "fir", ["a"]),
        ]
    )
    assert row_counts == [2, 3]
