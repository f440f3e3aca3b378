"""Streaming jobs that read Parquet files from an input directory and write to a table store.

Without an ``interval``, each job processes the available files in batches of ``files_per_batch``
and returns its output table. With one, it runs until stopped. In both cases, the next run on the
same store resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinfold.operators import incremental
from twinfold.operators.clustering import cluster
from twinfold.plans.listings import load_records
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS
from twinfold.settings import Settings, load_settings
from twinfold.sources.store import TableStore
from twinfold.streaming import feed, listings, words
from twinfold.streaming.batches import read_table_stream


def stream_word_count(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update word counts incrementally as documents arrive."""
    store = TableStore(spark, store_dir)
    documents_df = read_table_stream(spark, input_dir, "documents", files_per_batch)
    words.maintain_word_counts(
        documents_df, store, interval=interval
    ).awaitTermination()
    return store.read(words.WORD_COUNTS)


def stream_feed_upsert(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate and clean incoming feed lines, and upsert the latest record per id."""
    store = TableStore(spark, store_dir)
    lines_df = read_table_stream(spark, input_dir, "listing_feed", files_per_batch)
    feed.maintain_records(lines_df, store, MATCH_FIELDS, interval).awaitTermination()
    return store.read(incremental.RECORDS_TABLE)


def stream_feed_daily_quality(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Count lines received, rejected, or lacking a blocking key, per source and day."""
    store = TableStore(spark, store_dir)
    lines_df = read_table_stream(spark, input_dir, "listing_feed", files_per_batch)
    query = feed.maintain_daily_quality(
        lines_df, store, MATCH_FIELDS, settings.rules, interval
    )
    query.awaitTermination()
    return store.read(feed.DAILY_QUALITY)


def stream_match_feed(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    data_dir: str,
    settings_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Link each feed line to its matching entity, if any, among the listings in ``data_dir``."""
    store = TableStore(spark, store_dir)
    settings = load_settings(spark, settings_dir)
    clustered_df = cluster(load_records(spark, data_dir), settings)
    lines_df = read_table_stream(spark, input_dir, "listing_feed", files_per_batch)
    query = feed.maintain_decisions(
        lines_df, store, MATCH_FIELDS, clustered_df, settings, interval
    )
    query.awaitTermination()
    return store.read(feed.DECISIONS)


def stream_candidate_pairs(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Emit each candidate pair once, as soon as a listing shares a blocking key with another."""
    store = TableStore(spark, store_dir)
    listings_df = read_table_stream(spark, input_dir, "listings", files_per_batch)
    listings.maintain_candidate_pairs(
        listings_df, store, settings, interval
    ).awaitTermination()
    return store.read(listings.EMITTED_PAIRS)


def stream_clusters(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Update entity clusters incrementally as new and corrected listings arrive."""
    store = TableStore(spark, store_dir)
    listings_df = read_table_stream(spark, input_dir, "listings", files_per_batch)
    listings.maintain_clusters(
        listings_df, store, settings, interval=interval
    ).awaitTermination()
    records_df = store.read(incremental.PROFILED_RECORDS_TABLE).select("id", "row_no")
    return records_df.join(store.read(incremental.CLUSTERS_TABLE), "id")
