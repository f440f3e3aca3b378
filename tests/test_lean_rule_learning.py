"""Tests for low per-record cost in rule learning. All text, even malformed text, is synthetic."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from twinfold.functions import text
from twinfold.operators.frames import create_local_df

TEXT_FRAGMENTS = [
    "oak",
    "hill",
    " ",
    " ",
    "  ",
    "\t",
    "\0",
    "é😀",
    "0",
    "12",
    "٣",
    "1234" * 2,
    "abcd" * 2,
]


def keys(value, part):
    if value is None:
        return set()
    tokens = [token for token in value.split(" ") if token]
    return {
        "whole": {value},
        "prefix": {value[:7]},
        "digits": {re.sub("[^0-9]", "", value)} - {""},
        "first_token": set(tokens[:1]),
        "tokens": set(tokens),
        "grams": {value[start : start + 4] for start in range(len(value) - 3)},
    }[part.kind]


def test_only_simple_values_skip_full_normalization(spark, monkeypatch):
    monkeypatch.setattr(text, "fold", lambda _: F.lit("folded"))
    expected = {
        'Oak\'s "Hill" 1': 'oak\'s "hill" 1',
        "555-0100": "555-0100",
        "A": "a",
        "": None,
    }
    dirty_values = [
        " a",
        "a ",
        "'a",
        'a"',
        "a  b",
        "a\n",
        "a\rb",
        "\x1fa",
        "é",
        "a\x85",
    ]
    expected |= dict.fromkeys(dirty_values, "folded")
    df = create_local_df(spark, [[value] for value in expected], "value string")
    assert dict(df.select("value", text.clean_text("value")).collect()) == expected
