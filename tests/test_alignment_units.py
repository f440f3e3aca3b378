"""Tests that alignment uses int16 only when the result is exact. All strings are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import reference_alignment_distance
from twinfold.functions import alignment


@pytest.mark.parametrize(
    "length, gaps, kind",
    [
        (30, (0.25, 0.03125), np.int16),
        (1013, (2.0, 1.0), np.int16),
        (1030, (2.0, 1.0), np.float64),
        (30, (0.3, 0.1), np.float64),
    ],
)
def test_uses_integer_dtype_only_when_exact(monkeypatch, length, gaps, kind):
    seen_dtypes = set()
    original_align = alignment._align

    def spy_align(*args):
        distances = original_align(*args)
        seen_dtypes.add(distances.dtype.type)
        return distances

    monkeypatch.setattr(alignment, "_align", spy_align)
    long_text = ("oak hill\0" * length)[:length]
    pairs = [
        ("", long_text),
        (long_text, "oak\0"),
        ("z" * 25, long_text),
        (long_text, "hill é oak"),
    ]
    expected = [reference_alignment_distance(*pair, *gaps) for pair in pairs]
    distances = alignment.align_pairs(pairs, np.array([gaps]))
    assert distances.ravel() == pytest.approx(expected, abs=1e-9)
    assert seen_dtypes == {kind}
