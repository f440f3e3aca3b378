"""Average-linkage agglomerative clustering, which is robust to chaining through weak links.

Clusters are merged in descending order of affinity (mean pairwise score) while it exceeds the
threshold. Pairs not generated by blocking score 0. Merges never cross connected components of the
link graph, so components are processed independently: small ones are clustered in memory, and large
ones are contracted with distributed joins until they split into small enough components.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.quoting import identifier
from twinfold.operators.clustering import (
    MATCH_THRESHOLD,
    cluster_from_links,
    link_records,
)
from twinfold.operators.components import NotConvergedError, connected_components
from twinfold.operators.copies import select_representatives
from twinfold.operators.frames import symmetrize_pairs
from twinfold.operators.keyed import group_reduce
from twinfold.operators.matching import prepare_for_matching, with_score
from twinfold.operators.pairing import pairs_sharing_keys, join_pair_records
from twinfold.operators.skew import (
    broadcast_if_small,
    first_per_group,
    prepare_key_set,
    look_up,
    join_groups_to_members,
    with_group_totals,
)
from twinfold.session import materialize, materialize_with_count
from twinfold.settings import Settings

MAX_EDGES_IN_MEMORY = 1_000_000
MAX_STEPS = 100

_AFFINITY_SQL = "round(total / copies_a / copies_b, 9)"
_EDGE_COLUMNS = ["id_a", "id_b", "copies_a", "copies_b", "total"]


def cluster_by_average_linkage(
    records: DataFrame,
    settings: Settings,
    threshold: float = MATCH_THRESHOLD,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the ``entity_id``, ``cluster_size`` and link graph ``component_id`` for each ``id``.

    Raises ``NotConvergedError`` if a component still has more than ``edges_in_memory`` edges after
    ``max_steps`` distributed merge steps.
    """
    profiled, links = link_records(records, settings, threshold)
    component_records = cluster_from_links(profiled, links).selectExpr(
        *map(identifier, profiled.columns), "entity_id AS component", "n_links"
    )
    component_records = materialize(_split_weak_profiles(component_records, links))
    linked_profiles = select_representatives(component_records).filter("n_links > 0")
    pairs = pairs_sharing_keys(
        prepare_for_matching(linked_profiles, settings), within=["component"]
    )
    edges = with_score(pairs, settings.matcher).selectExpr(
        *_EDGE_COLUMNS[:-1], "score * copies_a * copies_b AS total", "component"
    )

    assignments = linked_profiles.selectExpr("id AS profile_id", "copies", "id")
    for merges in _iter_merge_steps(edges, threshold, edges_in_memory, max_steps):
        with_targets = look_up(assignments, merges, ["id"])
        assignments = materialize(
            with_targets.selectExpr("profile_id", "copies", "coalesce(joins, id) AS id")
        )
    with_sizes = with_group_totals(
        assignments, ["id"], "profile_id", size=F.sum("copies")
    )
    with_sizes = with_sizes.withColumnRenamed("id", "name")
    return join_groups_to_members(
        component_records, with_sizes, ["profile_id"], "copies"
    ).selectExpr(
        "id",
        "coalesce(name, id) AS entity_id",
        "coalesce(size, 1) AS cluster_size",
        "component AS component_id",
    )


def _split_weak_profiles(profiled: DataFrame, links: DataFrame) -> DataFrame:
    """Split profiles whose records score higher with another record than with their duplicates.

    In all other profiles the duplicates would merge first anyway, so they start as one cluster.
    """
    self_score_sql = "coalesce(max(score) FILTER (WHERE id = other_id), 0)"
    weak_profiles, n_weak = materialize_with_count(
        symmetrize_pairs(links, "id", "copies")
        .filter("copies > 1")
        .groupBy(F.col("id").alias("profile_id"))
        .agg(F.expr(f"round({self_score_sql}, 9) < round(max(score), 9) AS is_loose"))
        .filter("is_loose")
    )
    flagged = profiled.join(
        broadcast_if_small(weak_profiles, n_weak), "profile_id", "left"
    )
    singleton_exprs = {
        "profile_id": "if(is_loose, id, profile_id)",
        "copies": "if(is_loose, 1, copies)",
    }
    return flagged.withColumns(
        {name: F.expr(sql) for name, sql in singleton_exprs.items()}
    ).drop("is_loose")


def _iter_merge_steps(
    edges: DataFrame, threshold: float, edges_in_memory: int, max_steps: int
) -> Iterator[DataFrame]:
    """Yield mappings from cluster ``id`` to its merge target ``joins``, to be applied in order."""
    merge_component = partial(_merge_in_memory, threshold=threshold)
    for _ in range(max_steps + 1):
        edges = materialize(edges)
        edge_counts = edges.groupBy("component").count()
        large_components, n_large = materialize_with_count(
            edge_counts.filter(f"count > {edges_in_memory}")
        )
        large_components = broadcast_if_small(large_components, n_large)
        small_component_edges = edges.join(large_components, "component", "left_anti")
        yield group_reduce(
            small_component_edges,
            "component",
            merge_component,
            "id bigint, joins bigint",
        )
        if not n_large:
            return
        edges = edges.join(large_components, "component", "left_semi")
        guaranteed_merges = materialize(_find_guaranteed_merges(edges, threshold))
        yield guaranteed_merges.select("id", "joins")
        edges = edges.join(
            prepare_key_set(guaranteed_merges.select("component")),
            "component",
            "left_anti",
        )
        merges = materialize(_find_next_merges(edges, threshold, edges_in_memory))
        yield merges.select("id", "joins")
        edges = materialize(_contract_edges(edges, merges), as_table=True)
        components = materialize(
            connected_components(edges.filter(f"{_AFFINITY_SQL} > {threshold}"))
        )
        internal_edges = join_pair_records(edges, components).filter(
            "component_a = component_b"
        )
        edges = internal_edges.selectExpr(*_EDGE_COLUMNS, "component_a AS component")
    raise NotConvergedError(
        f"A component is still too large after {max_steps} steps of merging."
    )


def _find_next_merges(edges: DataFrame, threshold: float, limit: int) -> DataFrame:
    """Find merges that the sequential algorithm is guaranteed to make.

    Returns each cluster ``id`` with its merge target ``joins`` and the merged ``size``. When a
    component's top edges are tied, few clusters are mutual nearest neighbours, so the first
    ``limit`` tied edges are processed sequentially in memory.
    """
    edges = edges.withColumn("affinity", F.expr(_AFFINITY_SQL)).filter(
        F.col("affinity") > threshold
    )
    best_first = [F.desc("affinity"), "id_a", "id_b"]
    top_edges = first_per_group(edges, ["component"], best_first, limit, "rank")
    schema = "id bigint, joins bigint, size bigint"
    tie_merges = materialize(
        group_reduce(
            top_edges, "component", partial(_merge_ties, limit), schema, "rank"
        )
    )
    return tie_merges.union(
        _find_mutual_nearest_neighbours(edges).join(tie_merges, "id", "left_anti")
    )


def _merge_ties(
    limit: int, _component: int, best_first: Iterable[dict[str, Any]]
) -> Iterator[tuple[int, int, int]]:
    """Greedily merge cliques of edges tied at the highest affinity, in ascending id order."""
    _, tied_edges = next(groupby(best_first, itemgetter("affinity")))
    higher_neighbours, sizes = defaultdict(set), {}
    for edge in tied_edges:
        higher_neighbours[edge["id_a"]].add(edge["id_b"])
        sizes |= {edge["id_a"]: edge["copies_a"], edge["id_b"]: edge["copies_b"]}
    # If the limit truncated the ties, the neighbour sets of this id and later ids may be incomplete.
    cutoff_id = (
        max(higher_neighbours)
        if sum(map(len, higher_neighbours.values())) == limit
        else math.inf
    )
    merged_ids = set()
    for cluster_id in sorted(higher_neighbours):
        members, candidates = [cluster_id], (
            set()
            if cluster_id in merged_ids
            else higher_neighbours[cluster_id] - merged_ids
        )
        while candidates:
            members.append(min(candidates))
            candidates.remove(members[-1])
            if members[-1] >= cutoff_id:
                break
            candidates &= higher_neighbours[members[-1]]
        if len(members) > 1:
            merged_ids.update(members)
            size = sum(sizes[member] for member in members)
            yield from ((member, cluster_id, size) for member in members)
        if candidates:
            return


def _find_guaranteed_merges(edges: DataFrame, threshold: float) -> DataFrame:
    """Return the members of components that collapse into one cluster regardless of merge order.

    A typical case is a group of duplicates plus its misspellings, which would otherwise take one
    step per member. The hub is the largest member. If every other member's surplus (its scores to
    the hub in excess of the threshold) exceeds its shortfall (the total by which its scores fall
    below the threshold), the hub's cluster keeps growing until it covers the component.
    """
    threshold_sql = f"{threshold + 1e-9}D"
    symmetric_edges = symmetrize_pairs(edges, "id", "copies")
    members = symmetric_edges.groupBy("component", "id", "copies").agg(
        F.expr(f"sum(least(total / copies, {threshold_sql} * other_copies)) AS reached")
    )
    aggregates = {
        "hub": F.expr("max(struct(copies, id)).id"),
        "size": F.sum("copies"),
        "joins": F.min("id"),
    }
    members = materialize(
        with_group_totals(materialize(members), ["component"], "id", **aggregates)
    )
    hubs = prepare_key_set(members.selectExpr("hub AS other_id"))
    surpluses = symmetric_edges.join(hubs, "other_id", "left_semi").selectExpr(
        "id", f"total / copies - {threshold_sql} * other_copies AS surplus"
    )
    shortfall_sql = f"greatest({threshold_sql} * (size - copies) - reached, 0)"
    uncertain_members = members.join(surpluses, "id", "left").filter(
        f"id <> hub AND coalesce(surplus, 0) <= {shortfall_sql}"
    )
    return members.join(
        prepare_key_set(uncertain_members.select("component")), "component", "left_anti"
    )


def _find_mutual_nearest_neighbours(edges: DataFrame) -> DataFrame:
    """Return both clusters of each mutual nearest neighbour pair, with their merged id and size.

    A merged cluster's affinity never exceeds the highest affinity of its parts. These pairs would
    therefore also merge in the sequential algorithm, and can be merged in parallel (Sumengen et
    al., "Scaling Hierarchical Agglomerative Clustering to Billion-sized Datasets", 2021).
    """
    return (
        symmetrize_pairs(edges, "id", "copies")
        .groupBy("id", "copies")
        .agg(F.expr("min(struct(-affinity, other_id)).other_id AS favourite"))
        .groupBy(
            F.expr("least(id, favourite) AS joins"),
            F.expr("greatest(id, favourite) AS last"),
        )
        .agg(F.expr("count(*) AS votes"), F.expr("sum(copies) AS size"))
        .filter("votes = 2")
        .selectExpr("explode(array(joins, last)) AS id", "joins", "size")
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    endpoint_a, endpoint_b = (
        f"struct(coalesce(joins_{side}, id_{side}) AS id, coalesce(size_{side}, copies_{side}) AS copies)"
        for side in "ab"
    )
    return (
        join_pair_records(edges, merges, "left")
        .selectExpr(
            f"least({endpoint_a}, {endpoint_b}) AS a",
            f"greatest({endpoint_a}, {endpoint_b}) AS b",
            "total",
        )
        .filter("a.id <> b.id")
        .selectExpr("a.id", "b.id", "a.copies", "b.copies", "total")
        .toDF(*_EDGE_COLUMNS)
        .groupBy(*_EDGE_COLUMNS[:-1])
        .agg(F.sum("total").alias("total"))
    )


def _merge_in_memory(
    _component: int, edges: Iterable[dict[str, Any]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Cluster one component greedily in memory, breaking ties by smallest cluster ids."""
    sizes = {}
    score_sums = defaultdict(dict)
    heap = []
    parents = {}

    def affinity(a: int, b: int) -> float:
        return round(score_sums[a][b] / sizes[a] / sizes[b], 9)

    def push_candidate(a: int, b: int) -> None:
        if (value := affinity(a, b)) > threshold:
            heapq.heappush(heap, (-value, a, b))

    for edge in edges:
        a, b = edge["id_a"], edge["id_b"]
        sizes[a], sizes[b] = edge["copies_a"], edge["copies_b"]
        score_sums[a][b] = score_sums[b][a] = edge["total"]
        push_candidate(a, b)
    while heap:
        neg_affinity, a, b = heapq.heappop(heap)
        if a in parents or b in parents or affinity(a, b) != -neg_affinity:
            continue
        parents[b] = a
        sizes[a] += sizes[b]
        for neighbour, score_sum in score_sums.pop(b).items():
            del score_sums[neighbour][b]
            if neighbour != a:
                score_sums[a][neighbour] = score_sums[neighbour][a] = (
                    score_sums[a].get(neighbour, 0) + score_sum
                )
        for neighbour in score_sums[a]:
            push_candidate(min(a, neighbour), max(a, neighbour))
    # Clusters merge into smaller ids, so in ascending order each parent's root is already resolved.
    for cluster_id in sorted(parents):
        parents[cluster_id] = parents.get(parents[cluster_id], parents[cluster_id])
        yield cluster_id, parents[cluster_id]
