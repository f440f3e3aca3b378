"""Incremental and streaming jobs must match a full recompute, whatever the batching or restarts."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_matches_sql, bag, write_tables
from twinfold.operators import incremental
from twinfold.operators.frames import create_local_df
from twinfold.plans import blocking_sql, feed, feed_sql, words_sql
from twinfold.plans.presets import LISTING_SETTINGS
from twinfold.session import materialize, steps_released
from twinfold.sources import store as stores
from twinfold.sources.store import TableStore
from twinfold.streaming import jobs, jobs_sql
from twinfold.streaming.feed import REJECTED_LINES, UNDATED_LINES

REJECTS_SQL = f"""
SELECT DISTINCT line_no, source_name, sent_at, csv_line, status AS reason
FROM listing_feed JOIN ({feed_sql.PARSED_FEED}) USING (line_no) WHERE status <> 'ok'
"""
UNDATED_SQL = "SELECT DISTINCT * FROM listing_feed WHERE sent_at IS NULL"

STREAMS = {
    jobs.stream_word_count: ("documents", words_sql.WORD_OCCURRENCES, {}),
    jobs.stream_feed_upsert: (
        "listing_feed",
        feed_sql.LATEST_LINES,
        {REJECTED_LINES: REJECTS_SQL},
    ),
    jobs.stream_feed_daily_quality: (
        "listing_feed",
        jobs_sql.DAILY_QUALITY,
        {UNDATED_LINES: UNDATED_SQL},
    ),
    jobs.stream_match_feed: ("listing_feed", jobs_sql.LINE_DECISIONS, {}),
    jobs.stream_candidate_pairs: ("listings", jobs_sql.ALL_ROWS_CANDIDATE_PAIRS, {}),
    jobs.stream_clusters: ("listings", jobs_sql.CLUSTERED_ROWS, {}),
}


def test_rejected_lines_are_quarantined_or_raise_in_strict_mode(spark, odd, tmp_path):
    feed.feed_parse(spark, odd.path, str(tmp_path))
    assert_matches_sql(
        TableStore(spark, str(tmp_path)).read(feed.REJECTED_LINES), odd, REJECTS_SQL
    )
    with pytest.raises(Exception, match="Rejected line"):
        feed.feed_parse(spark, odd.path, strict=True)


def test_feed_upsert_is_idempotent(spark, odd, tmp_path):
    first, second = (
        feed.feed_upsert(spark, odd.path, str(tmp_path)).collect() for _ in range(2)
    )
    assert bag(second) == bag((*row[:-1], "unchanged") for row in first)


def test_incremental_candidate_pairs_applies_feed_exactly_once(spark, odd, tmp_path):
    feed.incremental_candidate_pairs(spark, odd.path, str(tmp_path))
    assert feed.incremental_candidate_pairs(spark, odd.path, str(tmp_path)).isEmpty()
    stored_df = TableStore(spark, str(tmp_path)).read(incremental.CANDIDATE_PAIRS_TABLE)
    assert_matches_sql(
        stored_df, odd, blocking_sql.candidate_pairs_sql(feed_sql.MERGED_RECORDS)
    )


def test_corrections_split_and_merge_stored_clusters(spark, tmp_path):
    # Synthetic sites: the one with both phone numbers is the only link between the other two.
    phone_a = "555-0100"
    phone_b = "555-0199"
    both_phones = "555-0100/555-0199"
    phones = {**dict.fromkeys(range(20), phone_a), 20: both_phones, 21: phone_b}
    listings = [
        (n, n, "a", "Oak Hill", "1 Main St", None, phones[n], None) for n in phones
    ]
    store_dir = str(tmp_path / "store")

    def apply_batch(name, *corrections):
        lines = [
            (n, "a", None, f"{n},Oak Hill,1 Main St,,{phone}")
            for n, phone in corrections
        ]
        (tmp_path / name).mkdir()
        data = write_tables(
            tmp_path / name, {"listings": listings, "listing_feed": lines}
        )
        clusters_df = feed.incremental_clusters(spark, data.path, store_dir)
        return bag(clusters_df.select("entity_id", "cluster_size"))

    assert apply_batch("split", (20, phone_b)) == {(0, 20): 20, (20, 2): 2}
    assert apply_batch("first copy leaves", (0, phone_b)) == {(1, 19): 19, (0, 3): 3}
    assert apply_batch("again", (0, phone_b)) == {(1, 19): 19, (0, 3): 3}
    assert apply_batch("unite", (-1, both_phones)) == {(-1, 23): 23}


@pytest.mark.parametrize(
    "job, tables",
    [
        (feed.feed_upsert, [incremental.RECORDS_TABLE]),
        (
            feed.incremental_candidate_pairs,
            [incremental.RECORD_KEYS_TABLE, incremental.CANDIDATE_PAIRS_TABLE],
        ),
        (
            feed.incremental_clusters,
            [incremental.LINKS_TABLE, incremental.CLUSTERS_TABLE],
        ),
    ],
)
def test_batched_feed_with_redeliveries_matches_single_batch(
    spark, tmp_path, job, tables
):
    # Synthetic sites. Id 3 initially matches id 1 and is then corrected to match id 2.
    oak = ("Oak Hill", "1 Main St", "1", None)
    elm = ("Elm Park", "2 Lake Rd", "2", None)
    listings = [(1, 1, "a", *oak, None), (2, 2, "a", *elm, None)]
    csv_lines = ["3,Oak Hills,1 Main St,1,", "1,Other,9 Far Rd,9,"]
    csv_lines += ["3,Elm Parks,2 Lake Rd,2,", "1,Oak Hill,1 Main St,1,"]

    def run_batches(name, *batches):
        for batch_id, batch in enumerate(batches):
            (batch_dir := tmp_path / f"{name}-{batch_id}").mkdir()
            lines = [(line_no, "a", None, csv_lines[line_no]) for line_no in batch]
            data = write_tables(
                batch_dir, {"listings": listings, "listing_feed": lines}
            )
            job(spark, data.path, str(tmp_path / name))
        return [
            bag(TableStore(spark, str(tmp_path / name)).read(table)) for table in tables
        ]

    assert run_batches("pieces", [0, 3], [2], [1, 0]) == run_batches("whole", range(4))


@pytest.mark.parametrize(
    "job", [feed.incremental_candidate_pairs, feed.incremental_clusters]
)
def test_update_with_mismatched_settings_raises(spark, empty, tmp_path, job):
    job(spark, empty.path, str(tmp_path))
    with pytest.raises(incremental.SettingsMismatchError):
        job(spark, empty.path, str(tmp_path), replace(LISTING_SETTINGS, scoped=True))


def test_small_update_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_PARTITION", 4)
    # Synthetic sites, each listed twice with the same phone number. The update gives id 2 the
    # first site's number.
    schema = "id bigint, site_name string, address string, zip string, phone string"
    rows = [(n, "oak hill", "1 main st", None, f"55501{n // 2:02d}") for n in range(64)]
    records_df = materialize(create_local_df(spark, rows, schema))
    updates_df = materialize(create_local_df(spark, [(2, *rows[0][1:])], schema))
    store = TableStore(spark, str(tmp_path))
    store.commit(
        incremental.initialize_pairs(records_df, LISTING_SETTINGS)
        | incremental.initialize_clusters(records_df, LISTING_SETTINGS)
    )

    # Deliberately corrupt every partition that cannot hold rows for the first two sites.
    id_hashes = [row[0] for row in spark.range(4).selectExpr("xxhash64(id)").collect()]

    def is_unaffected(path):
        if path.parts[-3] != incremental.LINKS_TABLE:
            return min(pq.read_table(path)["id"].to_pylist()) > 3
        n_buckets = int(path.parts[-2].split("-")[1])
        bucket = int(path.name.split("=")[1])
        return all(id_hash % n_buckets != bucket for id_hash in id_hashes)

    partitions = list(tmp_path.glob("*/*/_partition=*"))
    unaffected = list(filter(is_unaffected, partitions))
    assert len(unaffected) > 0.7 * len(partitions)
    backups = {
        file: file.read_bytes()
        for path in unaffected
        for file in path.glob("*.parquet")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    changes, pairs_df = incremental.update_pairs(store, updates_df, LISTING_SETTINGS)
    store.commit(
        changes | incremental.update_clusters(store, updates_df, LISTING_SETTINGS)
    )
    for file, content in backups.items():
        file.write_bytes(content)

    assert bag(pairs_df) == bag([(0, 2, "added"), (1, 2, "added"), (2, 3, "removed")])
    unchanged_rows = [(n, n - n % 2, 2) for n in range(4, 64)]
    expected = [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), *unchanged_rows]
    assert bag(store.read(incremental.CLUSTERS_TABLE)) == bag(expected)


def test_releases_only_tables_materialized_inside_context(spark):
    outer_df = materialize(spark.range(3), as_table=True)
    with steps_released(spark):
        inner_df = materialize(outer_df, as_table=True)
        assert inner_df.count() == 3
    assert outer_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        inner_df.collect()
