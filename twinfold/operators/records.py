"""Clean raw rows and deduplicate them to one record per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.quoting import identifier
from twinfold.functions.text import clean_text


def clean_fields(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Replace ``fields`` with their cleaned values. Defaults to all string columns."""
    if fields is None:
        fields = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({field: clean_text(identifier(field)) for field in fields})


def get_latest_row_per_key(
    df: DataFrame, key: str, order_by: str, count: str | None = None
) -> DataFrame:
    """Return the full row with the largest ``order_by`` value for each key.

    If ``count`` is given, add a column of that name with the number of input rows per key.
    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    non_key_cols = [identifier(name) for name in df.columns if name != key]
    latest_row = F.max_by(F.struct(*non_key_cols), order_by).alias("_last")
    grouped = df.groupBy(key).agg(latest_row, F.expr("count(*) AS _rows"))
    return grouped.select(
        key, "_last.*", *([F.col("_rows").alias(count)] if count else [])
    )
