"""Tests for source agreement in regular and oversized entities. All data is synthetic."""

from __future__ import annotations

from tests.helpers import bag
from twinfold.operators import linkage
from twinfold.operators.frames import create_local_df


def test_only_oversized_entities_are_joined_to_their_totals(spark, monkeypatch, capsys):
    rows = [(1, 2, "a", "x"), (1, 2, "b", "x"), (3, 1, "a", "y")]
    rows += [
        (4, 5, *values)
        for values in zip(["a", "a", "b", "b", None], ["x", "y", "z", None, "z"])
    ]
    schema = "entity_id bigint, cluster_size bigint, source string, name string"
    clustered_df = create_local_df(spark, rows, schema)
    expected = bag((source, "name", 3, 1 / 3) for source in "ab")
    (
        agreement := linkage.compute_source_agreement(clustered_df, "source", ["name"])
    ).explain()
    assert "Join" not in capsys.readouterr().out
    assert bag(agreement) == expected
    monkeypatch.setattr(linkage, "SLICE_ROWS", 2)
    assert (
        bag(linkage.compute_source_agreement(clustered_df, "source", ["name"]))
        == expected
    )
