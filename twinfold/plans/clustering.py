"""Jobs for clustering listings into site entities and reporting on the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.operators import clustering
from twinfold.operators.average_linkage import cluster_by_average_linkage
from twinfold.operators.clustering import MATCH_THRESHOLD, cluster
from twinfold.operators.labels import get_labels_for_records
from twinfold.operators.linkage import compute_source_agreement, compute_source_overlap
from twinfold.operators.review import apply_decisions
from twinfold.operators.rule_statistics import keys_across_entities
from twinfold.plans.listings import load_records
from twinfold.plans.presets import LISTING_SETTINGS, MATCH_FIELDS
from twinfold.session import materialize
from twinfold.settings import Settings
from twinfold.sources.store import Replace, open_store
from twinfold.sources.tables import read_table

SITES = "sites"
RECORD_ENTITIES = "record_entities"
CORRECTED_ENTITIES = "corrected_entities"
OVERRULED_LINKS = "overruled_links"


def cluster_records(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MATCH_THRESHOLD,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Cluster records into entities using connected components of matches above the threshold."""
    clustered = cluster(load_records(spark, data_dir), settings, threshold)
    return clustered.select("id", "entity_id", "cluster_size")


def cluster_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Return each record's confidence score: its mean link score to the rest of its cluster."""
    clustered = cluster(load_records(spark, data_dir), settings)
    return clustered.select("id", "entity_id", "n_links", "confidence_score")


def cluster_average_linkage(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MATCH_THRESHOLD,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Cluster by average linkage, so that one weak chain of matches does not merge two sites."""
    return cluster_by_average_linkage(
        load_records(spark, data_dir), settings, threshold
    )


def apply_review_decisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: float = MATCH_THRESHOLD,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Apply manual review decisions: merge confirmed pairs and keep rejected pairs separate.

    Stores the record-to-entity mapping and the links overruled by a rejection.
    """
    records = load_records(spark, data_dir)
    labels = get_labels_for_records(
        read_table(spark, data_dir, "listing_labels"), records
    )
    clusters, overruled_links = apply_decisions(records, labels, settings, threshold)
    store = open_store(spark, store_dir)
    store.commit(
        {
            CORRECTED_ENTITIES: Replace(clusters),
            OVERRULED_LINKS: Replace(overruled_links),
        }
    )
    return store.read(CORRECTED_ENTITIES)


def duplicate_sets(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Summarise each duplicate cluster with its members and link statistics."""
    profiled, links = clustering.link_records(load_records(spark, data_dir), settings)
    return clustering.summarise_duplicate_clusters(
        clustering.cluster_from_links(profiled, links), links
    )


def cluster_size_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Count clusters by size, to show the number of sites and reveal over-merged clusters."""
    clustered = cluster(load_records(spark, data_dir, "n_rows"), settings)
    return clustered.groupBy("cluster_size").agg(
        F.expr("count_if(id = entity_id) AS n_clusters"),
        F.expr("count(*) AS n_records"),
        F.expr("sum(n_rows) AS n_input_rows"),
    )


def canonical_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = LISTING_SETTINGS,
) -> DataFrame:
    """Build and store one canonical record per cluster, along with the record-to-site mapping."""
    clustered = materialize(
        cluster(load_records(spark, data_dir, "source_name"), settings)
    )
    sites = clustering.build_canonical_records(
        clustered, MATCH_FIELDS, listed="source_name"
    )
    store = open_store(spark, store_dir)
    store.commit(
        {
            SITES: Replace(sites.withColumnRenamed("source_name", "source_names")),
            RECORD_ENTITIES: Replace(clustered.select("id", "entity_id")),
        }
    )
    return store.read(SITES)


def source_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Count the sites shared by each pair of sources."""
    clustered = cluster(load_records(spark, data_dir, "source_name"), settings)
    return compute_source_overlap(clustered, "source_name")


def source_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Compute how often each source's values agree with other sources for the same site."""
    clustered = cluster(load_records(spark, data_dir, "source_name"), settings)
    return compute_source_agreement(clustered, "source_name", MATCH_FIELDS)


def shared_block_keys(
    spark: SparkSession, data_dir: str, settings: Settings = LISTING_SETTINGS
) -> DataFrame:
    """Find blocking keys shared across sites (e.g. switchboard numbers) and their wasted comparisons."""
    return keys_across_entities(
        cluster(load_records(spark, data_dir), settings), settings.rules
    )
