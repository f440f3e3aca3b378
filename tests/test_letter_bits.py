"""Tests for the 64-bit character bitmask of a string. All text is synthetic."""

from __future__ import annotations

from collections import Counter

from twinfold.functions.comparison import char_bitmask
from twinfold.operators.frames import create_local_df


def test_bitmask_reads_each_char_once_and_caps_counts_at_two(spark):
    texts = ["", "oak hill", "??__ ", "é😀é\n"]
    df = create_local_df(spark, zip(texts), "name string").select(
        "name", char_bitmask("name")
    )
    for text, bitmask in df.collect():
        bucket_counts = Counter(ord(char) % 32 for char in text)
        assert bitmask % 2**64 == sum(
            (1 | (n > 1) << 32) << bit for bit, n in bucket_counts.items()
        )
    assert str(char_bitmask("name")).count("ascii") == 1
