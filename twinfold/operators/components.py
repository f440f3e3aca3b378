"""Connected components by randomised contraction.

Each step maps every node to the node with the smallest hash among itself and its neighbours, then
rewrites the edges to connect the resulting groups. The graph shrinks geometrically, even on long
chains, and a high-degree node (hub) costs only a partial aggregate
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.functions.pairs import ordered_pair
from twinfold.operators.frames import symmetrize_pairs
from twinfold.operators.pairing import find_skewed_ids, salted_join_pair_records
from twinfold.operators.skew import (
    SLICE_ROWS,
    broadcast_if_small,
    is_small,
    salted_join,
)
from twinfold.session import (
    materialize_with_count,
    materialize_with_metrics,
    steps_released,
)

MAX_STEPS = 100
MAX_EDGES_IN_MEMORY = 1_000_000


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm reaches its iteration limit without converging."""


class _ComponentMapping(NamedTuple):
    """The node-to-``component`` mapping of one step, and any hubs that require salting."""

    groups: DataFrame
    n_nodes: int
    hubs: DataFrame | None


def connected_components(
    edges: DataFrame,
    by: Sequence[str] = (),
    max_steps: int = MAX_STEPS,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
    totals: Sequence[Column] = (),
    sided: Sequence[str] = (),
) -> DataFrame:
    """Label each ``id`` in the edges ``id_a``, ``id_b`` with a member id as its ``component``.

    Each value of the numeric ``by`` columns defines a separate graph. ``edges`` is scanned twice,
    so materialize it if it is expensive to compute. Once contraction leaves at most
    ``edges_in_memory`` edges, they are resolved in memory in a final step.

    The first step already groups edges by node, so it also computes the ``totals`` aggregates over
    each node's edges. These can reference ``id`` and the ``sided`` columns under the names that
    ``symmetrize_pairs`` gives them.
    """
    mappings = [_assign_groups(edges, by, 0, totals, sided)]
    with steps_released(edges.sparkSession):
        edges, n_edges = _contract_edges(edges, mappings[-1], by)
        while n_edges > edges_in_memory:
            if len(mappings) >= max_steps:
                raise NotConvergedError(
                    f"Components are unfinished after {max_steps} steps."
                )
            mappings.append(_assign_groups(edges, by, len(mappings)))
            edges, n_edges = _contract_edges(edges, mappings[-1], by)
        if n_edges:
            mappings.append(_resolve_in_memory(edges, by))
    composed = mappings.pop()
    for mapping in reversed(mappings):
        composed = _compose_mappings(mapping, composed, by)
    return composed.groups


def _assign_groups(
    edges: DataFrame,
    by: Sequence[str],
    step: int,
    totals: Sequence[Column] = (),
    sided: Sequence[str] = (),
) -> _ComponentMapping:
    min_hash_id_sql = (
        f"if(xxhash64(id, {step}) <= xxhash64(other_id, {step}), id, other_id)"
    )
    groups, metrics = materialize_with_metrics(
        symmetrize_pairs(edges, "id", *sided)
        .withColumn("choice", F.expr(min_hash_id_sql))
        .groupBy(*by, "id")
        .agg(
            F.expr(f"min_by(choice, xxhash64(choice, {step})) AS component"),
            F.expr("count(*) AS degree"),
            *totals,
        ),
        n_nodes=F.expr("count(*)"),
        has_hubs=F.expr(f"any(degree > {SLICE_ROWS})"),
    )
    # Only a hub can represent many nodes, so its salt also covers joins on its component.
    needs_salt = metrics["has_hubs"] and not is_small(metrics["n_nodes"])
    hubs = find_skewed_ids(edges, by) if needs_salt else None
    return _ComponentMapping(groups.drop("degree"), metrics["n_nodes"], hubs)


def _contract_edges(
    edges: DataFrame, mapping: _ComponentMapping, by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the materialized edges between the groups in ``mapping``, and their count."""
    groups = broadcast_if_small(
        mapping.groups.select(*by, "id", "component"), mapping.n_nodes
    )
    contracted = (
        salted_join_pair_records(
            edges.select(*by, "id_a", "id_b"), groups, "inner", by, mapping.hubs
        )
        .filter("component_a <> component_b")
        .select(*by, *ordered_pair("component_a", "component_b"))
        .distinct()
    )
    return materialize_with_count(contracted, as_table=True)


def _compose_mappings(
    first: _ComponentMapping, second: _ComponentMapping, by: Sequence[str]
) -> _ComponentMapping:
    """Compose ``first`` with ``second``. Components missing from ``second`` are unchanged."""
    join_keys = [*by, "component"]
    lookup = second.groups.selectExpr(*by, "id AS component", "component AS final")
    if is_small(second.n_nodes):
        joined = first.groups.join(F.broadcast(lookup), join_keys, "left")
    else:
        joined = salted_join(first.groups, lookup, join_keys, "left", first.hubs)
    remapped = joined.withColumn("component", F.coalesce("final", "component"))
    return first._replace(groups=remapped.select(*first.groups.columns))


def _resolve_in_memory(edges: DataFrame, by: Sequence[str]) -> _ComponentMapping:
    def label_components(graph: pa.Table) -> pa.Table:
        endpoints = np.concatenate([graph["id_a"].to_numpy(), graph["id_b"].to_numpy()])
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        roots = find_roots(len(ids), *node_indices.reshape(2, -1))
        group_cols = {name: pa.repeat(graph[name][0], len(ids)) for name in by}
        return pa.table({**group_cols, "id": ids, "component": ids[roots]})

    schema = edges.selectExpr(
        *by, "id_a AS id", "id_b AS component"
    ).schema.toNullable()
    return _ComponentMapping(
        *materialize_with_count(
            edges.groupBy(*by).applyInArrow(label_components, schema)
        ),
        hubs=None,
    )


def find_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root, using vectorised union-find by minimum index with path compression."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent
