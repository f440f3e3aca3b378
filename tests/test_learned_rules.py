"""Tests for cost estimation and application of blocking rules in bulk. All data is synthetic."""

from __future__ import annotations

from tests.helpers import bag
from twinfold.functions.block_rules import BlockRule, KeyPart, conjunction
from twinfold.operators.blocking import pairs_by_rule
from twinfold.operators.frames import create_local_df

ROWS = [
    (1, "a:b", "c"),
    (2, "a", "b:c"),
    (3, "x y", "c"),
    (4, "y x", None),
    (5, "x y", "c"),
]
SCHEMA = "id bigint, name string, zip string"
NAME_ZIP_PARTS = KeyPart("name", "whole"), KeyPart("zip", "whole")
RULES = [
    conjunction(KeyPart("name", "tokens")),
    conjunction(*NAME_ZIP_PARTS),
    BlockRule("joined", NAME_ZIP_PARTS, ":"),
]


def test_ids_only_pairs_omit_keys_and_report_same_rules(spark, capsys):
    records = create_local_df(spark, ROWS, SCHEMA)
    id_pairs = pairs_by_rule(records, RULES * 22, ids_only=True)
    id_pairs.explain()
    assert "smaller_keys" not in capsys.readouterr().out
    assert bag(id_pairs) == bag(
        pairs_by_rule(records, RULES * 22).select(*id_pairs.columns)
    )
