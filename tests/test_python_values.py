"""Tests for bulk conversion of Arrow columns to Python values for user-defined functions."""

from __future__ import annotations

import pyarrow as pa
import pytest

from twinfold.operators.keyed import _to_python_list


@pytest.mark.parametrize(
    "values",
    [
        ["", None, "é\0"],
        [2**63 - 1, -1],
        [2**63 - 1, None],
        [0.1, None],
        [0.1],
        [[1], None],
    ],
)
def test_conversion_preserves_types_and_nulls(values):
    converted = _to_python_list(pa.array(values))
    assert [(type(value), value) for value in converted] == [
        (type(value), value) for value in values
    ]
