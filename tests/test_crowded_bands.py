"""Tests for the replication factor of records in a skewed block."""

from __future__ import annotations

import numpy as np

from tests.helpers import bag
from twinfold.operators import pairing


def test_band_size_grows_to_limit_replication(spark, monkeypatch):
    monkeypatch.setattr(pairing, "CROWDED_ROWS", 10)
    monkeypatch.setattr(pairing, "MAX_TASKS", 4)
    banded_dfs, with_bands = [], pairing._with_bands

    def spy_with_bands(*args):
        banded_dfs.append(with_bands(*args))
        return banded_dfs[-1]

    def same_remainder(left, right):
        yield np.equal.outer(
            left["id"].to_numpy() % 50, right["id"].to_numpy() % 50
        ).nonzero()

    monkeypatch.setattr(pairing, "_with_bands", spy_with_bands)
    df = spark.range(600).selectExpr("id", "'all' AS block")
    pairs = pairing.pairs_within_blocks(
        df, ["block"], band_rows=5, sieve=same_remainder
    )
    expected = [(a, b) for a in range(600) for b in range(a + 50, 600, 50)]
    assert bag(pairs.select("id_a", "id_b")) == bag(expected)
    assert [banded_df.count() for banded_df in banded_dfs] == [12 * 600] * 2
