"""Record linkage across tables and sources, as opposed to deduplication within one table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinfold.functions.quoting import identifier
from twinfold.operators.clustering import MATCH_THRESHOLD
from twinfold.operators.copies import select_representatives, with_profiles
from twinfold.operators.frames import symmetrize_pairs
from twinfold.operators.matching import (
    prepare_for_matching,
    score_candidates,
    with_score,
)
from twinfold.operators.pairing import (
    look_up_by_keys,
    pairs_within_blocks,
    join_pair_records,
)
from twinfold.operators.segment_index import build_segment_prefilter
from twinfold.operators.skew import (
    SLICE_ROWS,
    first_per_group,
    split_by_key_frequency,
    join_groups_to_members,
    with_group_totals,
)
from twinfold.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)
from twinfold.settings import Settings


class RecordIndex:
    """An index of reference records, built once and reused to look up any number of batches.

    The records are read three times, so materialize them. Only heavily duplicated records are
    shuffled.
    """

    def __init__(self, records: DataFrame, settings: Settings, n_best: int) -> None:
        self._settings = settings
        self._n_best = n_best
        # Exact duplicates tie and ties go to the smallest id, so only the first n_best can rank.
        fields = [identifier(field) for field in settings.fields]
        frequent, rare = split_by_key_frequency(records, fields, n_best)
        top_duplicates = first_per_group(
            frequent, fields, ["id"], n_best, "_copy"
        ).drop("_copy")
        candidates = rare.unionByName(top_duplicates)
        self._carried = [
            name for name in records.columns if name not in settings.fields
        ]
        self._known = materialize(prepare_for_matching(candidates, settings))

    def best_matches(
        self, probes: DataFrame, threshold: float = MATCH_THRESHOLD
    ) -> DataFrame:
        """Left-join each probe record to its best matches above ``threshold``.

        Probes must have a unique ``id`` and are not compared with each other. Adds ``match_rank``,
        ``score``, and the reference record's uncompared columns with the prefix ``match_``. An
        unmatched probe appears once, with nulls in these columns.
        """
        profiled = with_profiles(probes, self._settings.fields)
        keyed = prepare_for_matching(select_representatives(profiled), self._settings)
        prefilter = build_segment_prefilter(self._settings.matcher, threshold)
        pairs = look_up_by_keys(keyed, self._known, sieve=prefilter)
        matches = with_score(pairs, self._settings.matcher, above=threshold).selectExpr(
            "id_a AS profile_id",
            "copies_a AS copies",
            "score",
            *(f"{name}_b AS match_{name}" for name in self._carried),
        )
        order = [F.round("score", 9).desc(), "match_id"]
        top_matches = first_per_group(
            matches, ["profile_id"], order, self._n_best, "match_rank"
        )
        matched = join_groups_to_members(
            profiled, top_matches, ["profile_id"], "copies"
        )
        return matched.drop("profile_id", "copies")


def mutual_best_matches(
    records: DataFrame,
    settings: Settings,
    source_col: str,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Find cross-source pairs in which each record is the other's best match in its source.

    Returns ``id_a < id_b``, ``source_a``, ``source_b`` and ``score``. Ties go to the smallest id,
    so exact duplicates within a source are deduplicated to that id first.
    """
    deduplicated = (
        records.filter(F.col(source_col).isNotNull())
        .groupBy(F.col(source_col).alias("source"), *map(identifier, settings.fields))
        .agg(F.min("id").alias("id"))
    )
    cross_source_condition = "id_a < id_b AND source_a <> source_b"
    link_sql = "struct(id_a, id_b, source_a, source_b, score) AS link"
    links = score_candidates(
        materialize(deduplicated), settings, threshold, cross_source_condition
    )
    return (
        symmetrize_pairs(links.selectExpr("*", link_sql), "id", "source")
        .groupBy("id", "other_source")
        .agg(F.expr("min(struct(-round(score, 9), other_id, link)).link AS link"))
        .groupBy("link")
        .count()
        .filter("count = 2")
        .select("link.*")
    )


def compute_source_agreement(
    clustered: DataFrame, source_col: str, fields: Sequence[str]
) -> DataFrame:
    """Compute, per source and text field, how often values agree with other sources for an entity.

    ``n_comparisons`` counts the pairs of non-null values, and ``agreement`` is the fraction that
    are equal. Both are derived from group counts. An entity with a normal ``cluster_size`` is
    shuffled once and aggregated in one task; only oversized clusters are salted.
    """
    group_cols = ["entity_id", "field_name"]
    stack_args = [
        column
        for field in fields
        for column in (F.lit(field), F.col(identifier(field)))
    ]

    def count_agreements(
        members: DataFrame, with_total: Callable[..., DataFrame]
    ) -> DataFrame:
        value_counts = (
            members.select(
                "entity_id", source_col, F.stack(F.lit(len(fields)), *stack_args)
            )
            .toDF("entity_id", source_col, "field_name", "value")
            .dropna()
            .groupBy(*group_cols, source_col, "value")
            .count()
        )
        per_value = with_total(
            value_counts, [*group_cols, "value"], "holders", F.sum("count")
        )
        per_source = per_value.groupBy(*group_cols, source_col).agg(
            F.expr("sum(count) AS own"),
            F.expr("sum(count * (holders - count)) AS agreeing"),
        )
        return with_total(per_source, group_cols, "filled", F.sum("own"))

    def with_window_total(
        df: DataFrame, keys: Sequence[str], name: str, total: Column
    ) -> DataFrame:
        return df.withColumn(name, total.over(Window.partitionBy(*keys)))

    def with_salted_total(
        df: DataFrame, keys: Sequence[str], name: str, total: Column
    ) -> DataFrame:
        return with_group_totals(materialize(df), keys, source_col, **{name: total})

    is_oversized = f"cluster_size > {SLICE_ROWS}"
    projected = clustered.select(
        "entity_id", "cluster_size", source_col, *map(identifier, fields)
    )
    matched, metrics = materialize_with_metrics(
        projected.filter("cluster_size > 1"), n_huge=F.expr(f"count_if({is_oversized})")
    )
    n_partitions = get_shuffle_partitions(clustered.sparkSession)
    counts = count_agreements(
        matched.filter(f"NOT {is_oversized}").repartition(n_partitions, "entity_id"),
        with_window_total,
    )
    if metrics["n_huge"]:
        counts = counts.unionByName(
            count_agreements(matched.filter(is_oversized), with_salted_total)
        )
    return (
        counts.groupBy(source_col, "field_name")
        .agg(
            F.expr("sum(own * (filled - own)) AS n_comparisons"),
            F.expr("sum(agreeing) AS equal"),
        )
        .filter("n_comparisons > 0")
        .selectExpr(
            source_col,
            "field_name",
            "n_comparisons",
            "equal / n_comparisons AS agreement",
        )
    )


def compute_source_overlap(clustered: DataFrame, source_col: str) -> DataFrame:
    """Compute cluster counts and Jaccard similarity for each pair of sources sharing a cluster."""
    entity_sources = clustered.select("entity_id", F.col(source_col).alias("id"))
    entity_sources = materialize(entity_sources.dropna().distinct())
    totals = entity_sources.groupBy("id").agg(F.expr("count(*) AS n_sites"))
    overlaps = materialize(
        pairs_within_blocks(entity_sources, ["entity_id"])
        .groupBy("id_a", "id_b")
        .count()
    )
    return join_pair_records(overlaps, totals).selectExpr(
        "id_a AS source_a",
        "id_b AS source_b",
        "n_sites_a",
        "n_sites_b",
        "count AS n_shared",
        "count / (n_sites_a + n_sites_b - count) AS jaccard",
    )
