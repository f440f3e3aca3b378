"""Parse and validate feeds of raw CSV records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.csv_record import leading_fields, try_parse_id, unquote
from twinfold.functions.quoting import identifier
from twinfold.operators.frames import with_column_evaluated_once
from twinfold.operators.records import clean_fields

ACCEPTED_CONDITION = "status = 'ok'"


def parse_lines(
    lines: DataFrame, fields: Sequence[str], strict: bool = False
) -> DataFrame:
    """Parse each ``csv_line`` into an ``id`` and the raw ``fields``, and add a ``status``.

    The status is the first match among ``blank``, ``quoting``, ``field_count``, ``bad_id`` and
    ``ok``. The id and fields are null unless it is ``ok``. With ``strict``, any other status fails
    the job.
    """
    status = F.expr(f"""CASE WHEN coalesce(csv_line, '') = '' THEN 'blank'
                 WHEN array_join(_fields, ',') <> csv_line THEN 'quoting'
                 WHEN size(_fields) <> {1 + len(fields)} THEN 'field_count'
                 WHEN _id IS NULL THEN 'bad_id'
                 ELSE 'ok' END""")
    if strict:
        message = F.concat_ws(": ", F.lit("Rejected line"), status, "csv_line")
        status = F.when(status == "ok", "ok").otherwise(F.raise_error(message))
    tokenized = with_column_evaluated_once(lines, "_fields", leading_fields("csv_line"))
    tokenized = tokenized.withColumn("_id", try_parse_id(unquote(F.get("_fields", 0))))
    return with_column_evaluated_once(tokenized, "status", status).select(
        *map(identifier, lines.columns),
        "status",
        F.expr(f"if({ACCEPTED_CONDITION}, _id, null) AS id"),
        *(
            unquote(F.expr(f"if({ACCEPTED_CONDITION}, _fields[{pos}], null)")).alias(
                field
            )
            for pos, field in enumerate(fields, start=1)
        ),
    )


def accepted_records(parsed: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``ok`` lines with ``fields`` cleaned and the raw text dropped."""
    return clean_fields(
        parsed.filter(ACCEPTED_CONDITION).drop("csv_line", "status"), fields
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their input columns, raw text and ``reason``."""
    input_cols = parsed.columns[: parsed.columns.index("status")]
    return parsed.filter(f"NOT {ACCEPTED_CONDITION}").select(
        *input_cols, F.col("status").alias("reason")
    )
