"""Data profiling to guide the choice of blocking keys and comparison features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.quoting import identifier, string_literal
from twinfold.functions.text import clean_text, tokens
from twinfold.operators.copies import group_exact_duplicates
from twinfold.operators.frames import (
    create_local_df,
    explode_non_null,
    with_column_evaluated_once,
)
from twinfold.session import materialize


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per raw text field with missing, changed and distinct counts and its mode.

    Values are aggregated before cleaning, so each distinct value is cleaned only once.
    """
    raw_counts = _unpivot_fields(df, fields).groupBy("field_name", "value").count()
    clean_counts = (
        with_column_evaluated_once(raw_counts, "clean", clean_text("value"))
        .groupBy("field_name", "clean")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("sum(if(value <=> clean, 0, count)) AS changed"),
            F.expr("count(value) AS spellings"),
        )
    )
    # Add a placeholder row per field so that every field appears even when the input is empty.
    placeholders = [(field, None, 0, 0, 0) for field in fields]
    placeholders = create_local_df(
        df.sparkSession, placeholders, clean_counts.schema.toNullable().toDDL()
    )
    return (
        clean_counts.union(placeholders)
        .groupBy("field_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(clean IS NULL, n, 0)) AS n_missing"),
            F.expr("sum(changed) AS n_changed"),
            F.expr("sum(spellings) AS n_distinct_raw"),
            F.expr("count(clean) AS n_distinct_clean"),
            F.expr("max(length(clean)) AS max_length"),
            F.expr("min(struct(-n, clean, n)) FILTER (WHERE clean IS NOT NULL) AS top"),
        )
        .selectExpr("* EXCEPT (top)", "top.clean AS top_value", "top.n AS top_count")
    )


def compute_token_frequencies(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``occurrences``, document frequency (``n_records``) and ``idf`` by field and token."""
    records = materialize(records.select(*map(identifier, fields)))
    counts_sql = ", ".join(
        f"{string_literal(field)}, count({identifier(field)})" for field in fields
    )
    n_non_null = records.selectExpr(f"map({counts_sql})").scalar()[F.col("field_name")]
    tokenized = _unpivot_fields(records, fields).withColumn("tokens", tokens("value"))
    return (
        explode_non_null(tokenized, "tokens", "token", "place")
        .groupBy("field_name", "token")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr("count_if(array_position(tokens, token) = place + 1) AS n_records"),
        )
        .withColumn("idf", F.ln(n_non_null / F.col("n_records")))
    )


def find_exact_duplicates(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each ``id`` duplicated on ``fields``, with its group's smallest id as ``keep_id``."""
    duplicates = group_exact_duplicates(records, fields).filter("copies > 1")
    return duplicates.selectExpr("id", "profile_id AS keep_id", "copies AS group_size")


def _unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.unpivot(
        [], [identifier(field) for field in fields], "field_name", "value"
    )
