"""Column expressions for unordered pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_pair(left_id: Column | str, right_id: Column | str) -> list[Column]:
    """Return two IDs in canonical order: the smaller as ``id_a`` and the larger as ``id_b``."""
    return [
        F.least(left_id, right_id).alias("id_a"),
        F.greatest(left_id, right_id).alias("id_b"),
    ]


def pair_count(size: str) -> Column:
    """Return the number of unordered pairs among ``size`` items. ``size`` is a SQL expression."""
    return F.expr(f"bigint({size}) * (({size}) - 1) DIV 2")
