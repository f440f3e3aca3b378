"""Correct clusters using manual review decisions on record pairs.

Confirmed matches (must-link constraints) are merged first and override all other decisions. Links
are then applied in descending score order. A link is overruled if it would put both records of a
rejected pair (a cannot-link constraint) in the same cluster.

Order matters only within connected components that contain a rejected pair; all others become a
single cluster. A disputed component is resolved in one task if it is within the size limit. Larger
ones are contracted with joins, along links that cannot be overruled, until they split into
components within the limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.pairs import ordered_pair
from twinfold.functions.quoting import identifier
from twinfold.operators.clustering import MATCH_THRESHOLD, cluster_from_links
from twinfold.operators.components import NotConvergedError, connected_components
from twinfold.operators.copies import expand_to_record_pairs, with_profiles
from twinfold.operators.frames import symmetrize_pairs
from twinfold.operators.keyed import group_reduce
from twinfold.operators.matching import score_profiles
from twinfold.operators.pairing import join_pair_records
from twinfold.operators.skew import (
    look_up,
    split_by_key_frequency,
    join_groups_to_members,
)
from twinfold.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from twinfold.settings import Settings

MAX_EDGES_IN_MEMORY = 1_000_000
MAX_STEPS = 100

# Edge types, in the order they are applied.
_CONFIRMED, _REJECTED, _LINK = range(3)


class ReviewResult(NamedTuple):
    """The corrected ``clusters`` assignments and the ``overruled`` links with their scores."""

    clusters: DataFrame
    overruled: DataFrame


def apply_decisions(
    records: DataFrame,
    labelled_pairs: DataFrame,
    settings: Settings,
    threshold: float = MATCH_THRESHOLD,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    max_steps: int = MAX_STEPS,
) -> ReviewResult:
    """Cluster ``records`` subject to ``labelled_pairs`` (``id_a``, ``id_b``, ``is_match``).

    Scores are rounded to 9 decimals and ties are broken by id. Each ``id`` gets an ``entity_id``, a
    ``cluster_size``, the ``old_entity_id`` it would have without the labels, and ``has_conflict``,
    which is true if confirmed matches forced a rejected pair into its cluster. Raises
    ``NotConvergedError`` if a disputed component still has more than ``edges_in_memory`` edges
    after ``max_steps`` contraction steps.

    Unlabelled exact duplicates share the cluster of their first record, so they are compared once.
    """
    labelled_pairs = materialize(labelled_pairs.select("id_a", "id_b", "is_match"))
    labelled_ids = labelled_pairs.selectExpr(
        "explode(array(id_a, id_b)) AS id"
    ).distinct()
    # The tag only separates a labelled record from its duplicates' profile; unique records skip it.
    maybe_duplicates, unique_records = split_by_key_frequency(
        records, [identifier(name) for name in settings.fields]
    )
    tagged = maybe_duplicates.join(
        labelled_ids.selectExpr("id", "id AS _named"), "id", "left"
    )
    tagged = materialize(tagged.unionByName(unique_records, allowMissingColumns=True))
    profiled = with_profiles(tagged, [*settings.fields, "_named"]).drop("_named")
    links = materialize(score_profiles(profiled, settings, above=threshold))

    resolved_links = materialize(
        join_pair_records(
            links,
            _resolve_groups(links, labelled_pairs, edges_in_memory, max_steps),
            "left",
        )
        .withColumn("stands", F.expr("group_a <=> group_b"))
        .select(*links.columns, "stands")
    )
    confirmed_links = labelled_pairs.filter("is_match").selectExpr(
        "id_a", "id_b", "1L", "1L", "1D"
    )
    accepted_links = (
        resolved_links.filter("stands").drop("stands").union(confirmed_links)
    )
    new_clusters = materialize(
        cluster_from_links(profiled, accepted_links).select(
            "id", "entity_id", "cluster_size"
        )
    )
    conflicts, n_conflicts = materialize_with_count(
        join_pair_records(labelled_pairs.filter("NOT is_match"), new_clusters)
        .filter("entity_id_a = entity_id_b")
        .selectExpr("entity_id_a", "cluster_size_a", "true")
        .toDF("entity_id", "cluster_size", "has_conflict")
        .distinct()
    )
    old_clusters = cluster_from_links(profiled, links).selectExpr(
        "id", "entity_id AS old_entity_id"
    )
    flagged = join_groups_to_members(
        new_clusters, conflicts, ["entity_id"], "cluster_size", n_conflicts
    )
    clusters = flagged.join(old_clusters, "id").select(
        *new_clusters.columns, "old_entity_id", "has_conflict"
    )
    overruled = expand_to_record_pairs(
        resolved_links.filter("NOT stands").drop("stands"), profiled
    )
    return ReviewResult(clusters.fillna(False, ["has_conflict"]), overruled)


def _resolve_groups(
    links: DataFrame, labelled_pairs: DataFrame, limit: int, max_steps: int
) -> DataFrame:
    """Map each ``id`` that has an edge to another id to its final ``group`` label."""

    def to_edges(pairs: DataFrame, kind_sql: str, cost_sql: str) -> DataFrame:
        sort_key_sql = (
            f"struct({kind_sql} AS kind, {cost_sql} AS weakness, id_a, id_b) AS turn"
        )
        return pairs.filter("id_a <> id_b").selectExpr("id_a", "id_b", sort_key_sql)

    constraint_edges = to_edges(
        labelled_pairs, f"if(is_match, {_CONFIRMED}, {_REJECTED})", "0D"
    )
    edges = materialize(
        to_edges(links, str(_LINK), "-round(score, 9)").union(constraint_edges)
    )
    groups = edges.selectExpr("explode(array(id_a, id_b)) AS member").distinct()
    groups = materialize(groups.selectExpr("member", "member AS id"))
    for merges in _iter_merge_steps(edges, limit, max_steps):
        merges, n_merges = materialize_with_count(merges)
        relabelled = look_up(groups, merges, ["id"], counted=n_merges)
        groups = materialize(
            relabelled.selectExpr("member", "coalesce(component, id) AS id"), True
        )
    return groups.toDF("id", "group")


def _iter_merge_steps(
    edges: DataFrame, limit: int, max_steps: int
) -> Iterator[DataFrame]:
    """Yield mappings from cluster ``id`` to the ``component`` it merges into, to apply in order."""
    for step in range(max_steps + 1):
        components = materialize(
            connected_components(edges.filter(f"turn.kind <> {_REJECTED}"))
        )
        internal_edges = materialize(
            join_pair_records(edges, components)
            .filter("component_a = component_b")
            .selectExpr(*edges.columns, "component_a AS component")
        )
        disputed, metrics = materialize_with_metrics(
            internal_edges.groupBy("component")
            .agg(
                F.expr(f"count(*) > {limit} AS is_large"),
                F.expr(f"any(turn.kind = {_REJECTED}) AS is_disputed"),
            )
            .filter("is_disputed"),
            n_disputed=F.expr("count(*)"),
            n_large=F.count_if("is_large"),
        )
        internal_edges, members = (
            look_up(df, disputed, ["component"], counted=metrics["n_disputed"])
            for df in (internal_edges, components)
        )
        schema = "id bigint, component bigint"
        resolved = group_reduce(
            internal_edges.filter("NOT is_large"),
            "component",
            _constrained_union_find,
            schema,
            "turn",
        )
        yield resolved.unionByName(
            members.filter("is_disputed IS NULL").select("id", "component")
        )
        if not metrics["n_large"]:
            return
        remaining_edges = materialize(
            internal_edges.filter("is_large").select(*edges.columns), as_table=True
        )
        safe_links = (
            _find_safe_links(remaining_edges)
            if step
            else remaining_edges.filter(f"turn.kind = {_CONFIRMED}")
        )
        merges = materialize(connected_components(materialize(safe_links)))
        yield merges
        edges = materialize(_contract_edges(remaining_edges, merges), as_table=True)
    raise NotConvergedError(
        f"A disputed component is still too large after {max_steps} steps."
    )


def _find_safe_links(edges: DataFrame) -> DataFrame:
    """Return links that cannot be overruled, regardless of the edges applied before them.

    Nothing merges into a cluster before its strongest link is applied. That link is therefore safe
    if the cluster is in no rejected pair, or if it is also the other endpoint's strongest link.
    """
    return (
        symmetrize_pairs(edges, "id")
        .groupBy("id")
        .agg(
            F.expr(
                f"min_by(other_id, turn) FILTER (WHERE turn.kind = {_LINK}) AS favourite"
            ),
            F.expr(f"every(turn.kind = {_LINK}) AS is_free"),
        )
        .filter("favourite IS NOT NULL")
        .groupBy(*ordered_pair("id", "favourite"))
        .agg(F.expr("any(is_free) OR count(*) = 2 AS is_certain"))
        .filter("is_certain")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` and keep the first edge per cluster pair. Rejections override links."""
    endpoints = (F.coalesce(f"component_{side}", f"id_{side}") for side in "ab")
    return (
        join_pair_records(edges, merges, "left")
        .select(*ordered_pair(*endpoints), "turn")
        .filter("id_a <> id_b")
        .groupBy("id_a", "id_b")
        .agg(F.min("turn").alias("turn"))
    )


def _constrained_union_find(
    _component: int, edges: Iterable[dict[str, Any]]
) -> Iterator[tuple[int, int]]:
    """Run union-find over sorted edges, tracking cannot-link constraints between roots."""
    parents, cannot_link = {}, defaultdict(set)

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for edge in edges:
        roots = find_root(edge["id_a"]), find_root(edge["id_b"])
        smaller, larger = sorted(roots, key=lambda root: len(cannot_link[root]))
        if smaller == larger or larger in cannot_link[smaller]:
            continue
        if edge["turn"]["kind"] == _REJECTED:
            cannot_link[smaller].add(larger)
            cannot_link[larger].add(smaller)
            continue
        parents[smaller] = larger
        for other in cannot_link.pop(smaller):
            cannot_link[other].remove(smaller)
            cannot_link[other].add(larger)
            cannot_link[larger].add(other)
    return ((node, find_root(node)) for node in parents)
