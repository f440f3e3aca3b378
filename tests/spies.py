"""Test spies that record how many rows are passed to a shuffle step."""

from __future__ import annotations

from types import ModuleType

import pytest


def spy_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, func_name: str
) -> list[int]:
    """Patch a function and return a list that records its first argument's row count per call."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_func(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts
