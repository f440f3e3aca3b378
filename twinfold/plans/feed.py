"""Parse the incremental listing feed and apply it to the stored tables.

Each job stores the last applied line number per id. The feed can therefore arrive in any batches
and in any order, and a redelivered line never overwrites a later correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinfold.operators import incremental
from twinfold.operators.feed import (
    ACCEPTED_CONDITION,
    accepted_records,
    parse_lines,
    rejected_lines,
)
from twinfold.operators.linkage import RecordIndex
from twinfold.operators.records import get_latest_row_per_key
from twinfold.plans.listings import listing_records, load_records
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS, RECORD_FIELDS
from twinfold.session import materialize
from twinfold.settings import Settings
from twinfold.sources.store import Change, Replace, TableStore, Upsert, open_store
from twinfold.sources.tables import read_table

ACCEPTED_LINES = "accepted_lines"
REJECTED_LINES = "rejected_lines"


def feed_parse(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the deduplicated feed; store the accepted rows, and the rejected lines with a reason."""
    parsed = materialize(_load_parsed_feed(spark, data_dir, strict))
    accepted = parsed.filter(ACCEPTED_CONDITION).drop("csv_line", "status")
    open_store(spark, store_dir).commit(
        {
            ACCEPTED_LINES: Replace(accepted),
            REJECTED_LINES: Replace(rejected_lines(parsed)),
        }
    )
    return parsed.select("line_no", "status", "id", *MATCH_FIELDS)


def feed_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest feed line per id into the stored records and return each record's outcome.

    If the store has no records table, it is initialized from the listings.
    """
    store = _open_records_store(spark, data_dir, store_dir)
    updates, progress_changes = _get_unapplied_lines(
        store, incremental.RECORDS_TABLE, data_dir
    )
    outcomes = incremental.with_upsert_outcome(
        updates, store, incremental.RECORDS_TABLE, RECORD_FIELDS
    )
    outcomes = materialize(outcomes)
    changed = outcomes.filter("outcome <> 'unchanged'").select("id", *RECORD_FIELDS)
    store.commit(
        {incremental.RECORDS_TABLE: Upsert(changed, ["id"]), **progress_changes}
    )
    return (
        store.read(incremental.RECORDS_TABLE)
        .join(store.read(_applied_lines_table(incremental.RECORDS_TABLE)), "id", "left")
        .join(outcomes.select("id", "outcome"), "id", "left")
        .fillna("unchanged", ["outcome"])
    )


def feed_preview(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry-run the upsert and return the old and new value of each stored field that would change.

    Only the partitions containing the incoming ids are read. If the store has no records table, it
    is initialized from the listings.
    """
    store = _open_records_store(spark, data_dir, store_dir)
    updates, _ = _get_unapplied_lines(store, incremental.RECORDS_TABLE, data_dir)
    stored = store.read_matching(incremental.RECORDS_TABLE, updates.select("id"))
    old = stored.unpivot("id", list(RECORD_FIELDS), "field_name", "old_value")
    new = updates.unpivot(
        ["id", "line_no"], list(RECORD_FIELDS), "field_name", "new_value"
    )
    changes = old.join(new, ["id", "field_name"]).filter(
        "old_value IS DISTINCT FROM new_value"
    )
    return changes.select("id", "line_no", "field_name", "old_value", "new_value")


def incremental_candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Apply the feed to the stored blocking keys and pairs; return the added and removed pairs.

    If the store has no blocking keys, they are initialized from the listings.
    """
    store = open_store(spark, store_dir)
    if not store.exists(incremental.RECORD_KEYS_TABLE):
        store.commit(
            incremental.initialize_pairs(listing_records(spark, data_dir), settings)
        )
    updates, progress_changes = _get_unapplied_lines(
        store, incremental.RECORD_KEYS_TABLE, data_dir
    )
    changes, changed_pairs = incremental.update_pairs(store, updates, settings)
    store.commit(changes | progress_changes)
    return changed_pairs


def incremental_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Apply the feed to the stored clusters and return each record's old and new entity id.

    If the store has no clusters, they are initialized from the listings.
    """
    store = open_store(spark, store_dir)
    if not store.exists(incremental.CLUSTERS_TABLE):
        store.commit(
            incremental.initialize_clusters(load_records(spark, data_dir), settings)
        )
    before = store.read(incremental.CLUSTERS_TABLE).selectExpr(
        "id", "entity_id AS old_entity_id"
    )
    updates, progress_changes = _get_unapplied_lines(
        store, incremental.CLUSTERS_TABLE, data_dir
    )
    store.commit(
        incremental.update_clusters(store, updates, settings) | progress_changes
    )
    after = store.read(incremental.CLUSTERS_TABLE).join(before, "id", "left")
    return after.select("id", "old_entity_id", "entity_id", "cluster_size")


def match_feed_to_records(
    spark: SparkSession,
    data_dir: str,
    n_best: int = 3,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Match each accepted feed line against the existing records and rank its best matches."""
    index = RecordIndex(load_records(spark, data_dir), settings, n_best)
    lines = accepted_records(_load_parsed_feed(spark, data_dir), MATCH_FIELDS)
    matches = index.best_matches(
        materialize(lines.selectExpr("line_no AS id", *MATCH_FIELDS))
    )
    return matches.filter("match_id IS NOT NULL").selectExpr(
        "id AS line_no", "match_rank", "match_id", "score"
    )


def _open_records_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> TableStore:
    store = open_store(spark, store_dir)
    if not store.exists(incremental.RECORDS_TABLE):
        records = listing_records(spark, data_dir).select("id", *RECORD_FIELDS)
        store.create(incremental.RECORDS_TABLE, records, partition_by="id")
    return store


def _load_parsed_feed(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    return parse_lines(
        read_table(spark, data_dir, "listing_feed").distinct(), MATCH_FIELDS, strict
    )


def _applied_lines_table(table: str) -> str:
    return f"lines_in_{table}"


def _get_unapplied_lines(
    store: TableStore, table: str, data_dir: str
) -> tuple[DataFrame, dict[str, Change]]:
    """Return each id's latest line, if new to ``table``, and the upsert that marks it applied."""
    applied_table = _applied_lines_table(table)
    lines = accepted_records(_load_parsed_feed(store.spark, data_dir), RECORD_FIELDS)
    latest = materialize(get_latest_row_per_key(lines, "id", "line_no"))
    if store.exists(applied_table):
        latest = materialize(
            incremental.filter_newer_records(latest, store, applied_table, "line_no")
        )
    return latest, {applied_table: Upsert(latest.select("id", "line_no"), ["id"])}
