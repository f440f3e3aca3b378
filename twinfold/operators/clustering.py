"""Cluster scored pairs into entities and build cluster reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.functions.pairs import pair_count
from twinfold.functions.quoting import identifier
from twinfold.operators.components import connected_components
from twinfold.operators.copies import RECORD_PAIR_COUNT_SQL, with_profiles
from twinfold.operators.matching import score_profiles
from twinfold.operators.ordering import with_row_index
from twinfold.operators.skew import (
    SLICE_ROWS,
    look_up,
    split_by_hashes,
    join_groups_to_members,
    with_group_totals,
)
from twinfold.session import materialize, materialize_with_count, get_shuffle_partitions
from twinfold.settings import Settings

MATCH_THRESHOLD = 0.5


def link_records(
    records: DataFrame, settings: Settings, threshold: float = MATCH_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the records with their profiles, and the profile pairs scoring above ``threshold``."""
    profiled = with_profiles(records, settings.fields)
    return profiled, materialize(score_profiles(profiled, settings, above=threshold))


def cluster_from_links(
    profiled: DataFrame, links: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Cluster transitively linked records, separately for each value of ``by``.

    Adds ``entity_id`` (the cluster's smallest id), ``cluster_size``, the record's ``n_links`` and
    ``confidence_score`` (its mean link score to the other members, or 1 for a singleton).
    """
    # Symmetrizing duplicates a profile's self-link, so each row counts half of the neighbours.
    n_neighbours_sql = "if(id = other_id, (copies - 1) / 2, other_copies)"
    profile_aggs = [
        F.max("copies").alias("copies"),
        F.expr(f"bigint(sum({n_neighbours_sql})) AS n_links"),
        F.expr(f"sum({n_neighbours_sql} * score) AS link_total"),
    ]
    linked, n_linked = materialize_with_count(
        connected_components(links, by, totals=profile_aggs, sided=["copies"])
    )
    entity_aggs = {"entity_id": F.min("id"), "cluster_size": F.sum("copies")}
    entities = with_group_totals(
        linked, [*by, "component"], "id", n_linked, **entity_aggs
    )
    entities = entities.withColumnRenamed("id", "profile_id").drop("component")
    output_exprs = {
        "entity_id": "coalesce(entity_id, id)",
        "cluster_size": "coalesce(cluster_size, 1)",
        "n_links": "coalesce(n_links, 0)",
        "confidence_score": "coalesce(link_total / (cluster_size - 1), 1)",
    }
    clustered = join_groups_to_members(
        profiled, entities, [*by, "profile_id"], "copies", n_linked
    )
    return clustered.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    ).drop("link_total")


def cluster(
    records: DataFrame, settings: Settings, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Block, score and cluster ``records``; see ``cluster_from_links`` for the added columns."""
    return cluster_from_links(*link_records(records, settings, threshold)).drop(
        "profile_id", "copies"
    )


def with_cluster_ids(clustered: DataFrame, n_clusters: int | None = None) -> DataFrame:
    """Add ``cluster_id``, which numbers the clusters 0 to k-1 by ascending ``entity_id``."""
    entities = clustered.filter("id = entity_id").select("entity_id", "cluster_size")
    cluster_ids = with_row_index(entities, ["entity_id"], "cluster_id")
    return join_groups_to_members(
        clustered, cluster_ids, ["entity_id"], "cluster_size", n_clusters
    )


def attach_clusters(
    rows: DataFrame, assignments: DataFrame, n_ids: int | None = None
) -> DataFrame:
    """Add ``cluster_id`` and ``confidence_score`` to raw rows. Fail if an id has no cluster."""
    membership = assignments.select("id", "cluster_id", "confidence_score")
    required_id_sql = (
        "coalesce(cluster_id, raise_error(concat('No cluster for id ', id)))"
    )
    joined = look_up(rows, membership, ["id"], counted=n_ids)
    return joined.withColumn("cluster_id", F.expr(required_id_sql))


def with_entity_ids(annotated: DataFrame) -> DataFrame:
    """Add ``entity_id``, the smallest ``id`` within each ``cluster_id``.

    Rows in single-id clusters are not shuffled. The input is scanned several times.
    """
    id_bounds = F.min("id").alias("entity_id"), F.max("id").alias("_last")
    id_ranges = annotated.groupBy("cluster_id").agg(*id_bounds)
    entities, n_entities = materialize_with_count(
        id_ranges.filter("entity_id < _last").drop("_last")
    )
    key_hash = F.xxhash64("cluster_id")
    members, singletons = split_by_hashes(
        annotated, key_hash, entities.select(key_hash), n_entities
    )
    joined = look_up(members, entities, ["cluster_id"], counted=n_entities)
    combined = joined.unionByName(singletons, allowMissingColumns=True)
    return combined.withColumn("entity_id", F.coalesce("entity_id", "id"))


def cluster_count() -> Column:
    """Return an aggregate that counts the clusters in clustered records, including singletons."""
    return F.expr("count_if(id = entity_id)")


def summarise_duplicate_clusters(clustered: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per multi-record cluster, with its member ids and link statistics.

    All of a cluster's ids must fit in a single row, so use this for reporting only. Downstream
    jobs should read the clustered records, which have no such limit.
    """
    members = materialize(
        clustered.filter("cluster_size > 1").select("id", "entity_id")
    )
    link_stats = (
        look_up(links, members.withColumnRenamed("id", "id_a"), ["id_a"])
        .groupBy("entity_id")
        .agg(
            F.expr(f"sum({RECORD_PAIR_COUNT_SQL}) AS n_links"),
            F.min("score").alias("weakest_score"),
        )
    )
    clusters = members.groupBy("entity_id").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr("sort_array(collect_list(id)) AS member_ids"),
    )
    return clusters.join(
        with_row_index(link_stats, ["entity_id"], "set_no"), "entity_id"
    ).select(
        "entity_id",
        "set_no",
        "cluster_size",
        "member_ids",
        "n_links",
        "weakest_score",
        (F.col("n_links") / pair_count("cluster_size")).alias("density"),
    )


def build_canonical_records(
    clustered: DataFrame, fields: Sequence[str], listed: str
) -> DataFrame:
    """Merge each cluster into one canonical record, using the most frequent value per text field.

    Ties are broken by the longest value, then the smallest. The ``listed`` field is instead
    collected into a sorted array of its distinct values.

    ``clustered`` is scanned three times, so materialize it first. Singletons are not shuffled and
    regular clusters are shuffled once. Oversized clusters are aggregated across many tasks.
    """
    singleton_array = F.array_compact(F.array(identifier(listed))).alias(listed)
    singletons = clustered.filter("cluster_size = 1").select(
        "entity_id", "cluster_size", *map(identifier, fields), singleton_array
    )
    regular = clustered.filter(f"cluster_size BETWEEN 2 AND {SLICE_ROWS}").repartition(
        get_shuffle_partitions(clustered.sparkSession), "entity_id"
    )
    oversized = clustered.filter(f"cluster_size > {SLICE_ROWS}")
    return (
        _voted(regular, fields, listed)
        .union(_voted(oversized, fields, listed))
        .union(singletons)
    )


def _voted(clustered: DataFrame, fields: Sequence[str], listed: str) -> DataFrame:
    values = F.array(*map(identifier, [*fields, listed]))
    # Keep rows with null values so that all-null clusters are not dropped.
    value_counts = (
        clustered.select(
            "entity_id", "cluster_size", F.posexplode(values).alias("field", "value")
        )
        .groupBy("entity_id", "cluster_size", "field", "value")
        .agg(F.expr("count(*) AS votes"))
    )
    modes = [
        F.expr(
            "min(struct(-votes, -length(value), value)) "
            f"FILTER (WHERE field = {pos} AND value IS NOT NULL)"
        )["value"].alias(field)
        for pos, field in enumerate(fields)
    ]
    collected = F.expr(
        f"sort_array(collect_list(value) FILTER (WHERE field = {len(fields)}))"
    )
    return value_counts.groupBy("entity_id", "cluster_size").agg(
        *modes, collected.alias(listed)
    )
