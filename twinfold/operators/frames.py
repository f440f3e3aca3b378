"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def explode_non_null(
    df: DataFrame, array_col: str, output_col: str, pos_col: str | None = None
) -> DataFrame:
    """Return one row per non-null element of ``array_col``, optionally with its 0-based position.

    For a plain ``explode``, Catalyst infers an empty-array filter that evaluates the array two
    more times. The outer variant avoids that filter.
    """
    element = (
        F.posexplode_outer(array_col).alias(pos_col, output_col)
        if pos_col
        else F.explode_outer(array_col).alias(output_col)
    )
    return df.select("*", element).where(f"{output_col} IS NOT NULL")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of re-evaluating it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def with_suffix(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to the name of every column that is not in ``keep``."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def symmetrize_pairs(pairs: DataFrame, *base_names: str) -> DataFrame:
    """Emit each pair in both directions, mapping ``x_a`` and ``x_b`` to ``x`` and ``other_x``."""
    projections = [
        ", ".join(
            f"{name}_{side} AS {name}, {name}_{other} AS other_{name}"
            for name in base_names
        )
        for side, other in ("ab", "ba")
    ]
    symmetric = pairs.selectExpr(
        "*", f"inline(array(struct({projections[0]}), struct({projections[1]})))"
    )
    return symmetric.drop(*(f"{name}_{side}" for name in base_names for side in "ab"))
