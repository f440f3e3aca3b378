"""Streaming jobs over feed lines: ``line_no``, ``source_name``, ``sent_at`` and ``csv_line``.

Lines may be duplicated or arrive arbitrarily late, so no watermark is used: the deduplication state
retains every line number seen, and late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twinfold.functions.block_rules import BlockRule
from twinfold.operators.blocking import with_keys
from twinfold.operators.feed import (
    ACCEPTED_CONDITION,
    accepted_records,
    parse_lines,
    rejected_lines,
)
from twinfold.operators.incremental import RECORDS_TABLE, filter_newer_records
from twinfold.operators.linkage import RecordIndex
from twinfold.operators.records import clean_fields, get_latest_row_per_key
from twinfold.session import materialize
from twinfold.settings import Settings
from twinfold.sources.store import Append, Change, TableStore, Upsert
from twinfold.streaming.batches import start_store_stream

REJECTED_LINES = "rejected_lines"
DAILY_QUALITY = "daily_quality"
UNDATED_LINES = "undated_lines"
DECISIONS = "decisions"

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


def maintain_records(
    lines_df: DataFrame,
    store: TableStore,
    fields: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest line per id, by ``line_no``, into ``records``.

    Invalid lines are appended to ``rejected_lines``.
    """

    def build_changes(parsed_df: DataFrame) -> dict[str, Change]:
        accepted_df = accepted_records(parsed_df, ["source_name", *fields])
        latest_df = get_latest_row_per_key(accepted_df, "id", "line_no")
        if store.exists(RECORDS_TABLE):
            latest_df = filter_newer_records(
                materialize(latest_df), store, RECORDS_TABLE, "line_no"
            )
        latest_df = latest_df.select("id", "line_no", "sent_at", "source_name", *fields)
        return {
            RECORDS_TABLE: Upsert(latest_df, ["id"]),
            REJECTED_LINES: Append(rejected_lines(parsed_df)),
        }

    return start_store_stream(
        _parse_unique_lines(lines_df, fields),
        store,
        RECORDS_TABLE,
        build_changes,
        interval=interval,
    )


def maintain_daily_quality(
    lines_df: DataFrame,
    store: TableStore,
    fields: Sequence[str],
    rules: Sequence[BlockRule],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain line counts per UTC day and source in ``daily_quality``.

    Counts all lines, rejected lines, and accepted lines without a blocking key. Late lines update
    the day they were sent. Lines without a timestamp are appended to ``undated_lines``.
    """
    key_cols = ["sent_day", "source_name"]
    metrics = {
        "n_lines": "1L",
        "n_rejected": f"bigint(NOT {ACCEPTED_CONDITION})",
        "n_without_keys": f"bigint({ACCEPTED_CONDITION} AND size(keys) = 0)",
    }

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(*(F.sum(name).alias(name) for name in metrics))

    def build_changes(parsed_df: DataFrame) -> dict[str, Change]:
        dated_df = with_keys(
            clean_fields(parsed_df.filter("sent_at IS NOT NULL"), fields), rules
        )
        daily_df = sum_metrics(
            dated_df.selectExpr(
                f"{_UTC_DAY} AS sent_day",
                "coalesce(source_name, '') AS source_name",
                *(f"{sql} AS {name}" for name, sql in metrics.items()),
            )
        )
        if store.exists(DAILY_QUALITY):
            daily_df = materialize(daily_df)
            daily_df = sum_metrics(
                daily_df.unionByName(
                    store.read(DAILY_QUALITY).join(daily_df, key_cols, "left_semi")
                )
            )
        undated_df = parsed_df.filter("sent_at IS NULL").select(*lines_df.columns)
        return {
            DAILY_QUALITY: Upsert(daily_df, key_cols),
            UNDATED_LINES: Append(undated_df),
        }

    return start_store_stream(
        _parse_unique_lines(lines_df, fields),
        store,
        DAILY_QUALITY,
        build_changes,
        interval=interval,
    )


def maintain_decisions(
    lines_df: DataFrame,
    store: TableStore,
    fields: Sequence[str],
    clustered_df: DataFrame,
    settings: Settings,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid line's best match in ``clustered_df``, and its entity, to ``decisions``."""
    reference_df = materialize(clustered_df.select("id", "entity_id", *settings.fields))
    index = RecordIndex(reference_df, settings, n_best=1)

    def build_changes(parsed_df: DataFrame) -> dict[str, Change]:
        accepted_df = accepted_records(parsed_df, fields)
        probes_df = accepted_df.selectExpr("line_no AS id", "id AS own_id", *fields)
        decisions_df = index.best_matches(materialize(probes_df)).selectExpr(
            "id AS line_no",
            "own_id AS id",
            "match_id",
            "match_entity_id AS entity_id",
            "score",
        )
        return {DECISIONS: Append(decisions_df)}

    return start_store_stream(
        _parse_unique_lines(lines_df, fields),
        store,
        DECISIONS,
        build_changes,
        interval=interval,
    )


def _parse_unique_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return parse_lines(lines_df.dropDuplicates(["line_no"]), fields)
