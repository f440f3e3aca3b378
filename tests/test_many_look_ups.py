"""Tests for lookups with too many keys to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from twinfold.operators import skew
from twinfold.sources.store import TableStore


def test_large_table_is_prefiltered_without_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    hashes = spark.range(0, 20_000, 10).select(F.xxhash64("id"))
    filtered_df = skew.prefilter_by_hashes(
        spark.range(20_000), F.xxhash64("id"), hashes, 2000
    )
    filtered_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 20_000, 10)) and len(set(ids)) == len(ids) < 2300


def test_stored_table_is_prefiltered_before_exact_join(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    store = TableStore(spark, str(tmp_path))
    store.create("numbers", spark.range(20_000), partition_by="id")
    lookup_keys = spark.range(0, 20_000, 10).selectExpr("int(nullif(id, 0)) AS id")
    (matched_df := store.read_matching("numbers", lookup_keys)).explain()
    assert "_slot" in capsys.readouterr().out
    assert sorted(row.id for row in matched_df.collect()) == list(range(10, 20_000, 10))
