"""Global row indexes and running totals, computed without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinfold.session import materialize

ROWS_PER_RUN = 10_000

# monotonically_increasing_id() stores the row number within the partition in the lower 33 bits.
_ROW_IN_PARTITION_SQL = f"monotonically_increasing_id() & {(1 << 33) - 1}"


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order`` must have no ties."""
    partitioned = materialize(
        df.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_ROW_IN_PARTITION_SQL} AS {output_col}",
        )
    )
    return partitioned.withColumn(
        output_col, F.col(output_col) + _partition_offset(partitioned, "1")
    ).drop("_range")


def with_preceding_total(
    df: DataFrame, order: Sequence[Column | str], weight: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer ``weight`` over all preceding rows. ``order`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = (
        F.sum(weight).over(window)
        - F.col(weight)
        + _partition_offset(partitioned, weight)
    )
    return partitioned.withColumn(output_col, total).drop("_range")


def split_into_overlapping_runs(
    df: DataFrame,
    order: Sequence[Column | str],
    overlap: int,
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Split the ordered rows into runs, each extended with copies of the next ``overlap`` rows.

    Operations that look at most ``overlap`` rows ahead can then process each run independently.
    Adds ``position``, ``run`` and ``is_overlap``.
    """
    first_run_sql = f"greatest(position - {overlap}, 0) DIV {rows_per_run}"
    primary_run_sql = f"position DIV {rows_per_run}"
    return (
        with_row_index(df, order, "position")
        .withColumn(
            "run", F.expr(f"explode(sequence({first_run_sql}, {primary_run_sql}))")
        )
        .withColumn("is_overlap", F.expr(f"run < {primary_run_sql}"))
    )


def _partition_offset(partitioned: DataFrame, weight: str) -> Column:
    """Return the total weight of all preceding partitions. Collects one value per partition."""
    totals = dict(partitioned.groupBy("_range").agg(F.expr(f"sum({weight})")).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
