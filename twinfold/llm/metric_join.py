"""Distributed Voronoi join: regions are recursively partitioned until each fits in one task.

This follows Silva and Reed, "Exploiting MapReduce-based similarity joins", SIGMOD 2012. A region
that pivots fail to shrink is split into tiles, so the result stays exact and no task exceeds its
capacity.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import flatten_list_column
from twinfold.llm.texts import arrow_schema, build_record_batch
from twinfold.llm.voronoi import (
    MASK_BITS,
    N_PIVOTS,
    MAX_CELL_FRACTION,
    JaccardJoin,
    SetCollection,
)
from twinfold.operators.components import find_roots
from twinfold.operators.skew import broadcast_if_small, first_per_group
from twinfold.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

REGION_ELEMENTS = 1_000_000
# Each set costs a fixed overhead on top of its elements, which also bounds the sets per task.
_WEIGHT_SQL = "size(elements) + 400"
_MEMBER_COLUMNS = ("node", "size", "elements")
_CELL_SCHEMA = (
    "region bigint, cell bigint, limit double, mask bigint, linked_to bigint, "
    "node bigint, size bigint, elements array<bigint>"
)
_LINK_SCHEMA = "id_a bigint, id_b bigint"
_TO_TILE = "has_pairs AND is_stuck"
_TO_SPLIT = "has_pairs AND NOT is_stuck"
_CENTRALITY_ORDER = ("-size(elements) / size", "mask", "xxhash64(node)")


def join_regions(
    members: DataFrame, join: JaccardJoin, capacity: int = REGION_ELEMENTS
) -> DataFrame:
    """Return the links (``id_a``, ``id_b``) between similar nodes within each ``region``.

    ``members`` is a materialized table of ``region``, ``node``, ``size`` and the ``elements`` that
    may be shared with other sets. A task holds at most roughly ``capacity`` elements.
    """
    members = members.selectExpr(
        "region", "double('inf') AS limit", "0L AS mask", *_MEMBER_COLUMNS
    )
    ready_dfs, link_dfs = [], []
    for free_bit in range(0, MASK_BITS, 2):
        oversized, result = materialize_with_metrics(
            _find_oversized_regions(members, capacity, free_bit),
            n_large=F.count("*"),
            n_tiled=F.count_if(F.expr(_TO_TILE)),
            n_split=F.count_if(F.expr(_TO_SPLIT)),
        )
        oversized = broadcast_if_small(oversized, result["n_large"])
        members = members.drop("limit").join(oversized, "region", "left")
        ready_dfs.append(members.filter("weight IS NULL"))
        if result["n_tiled"]:
            ready_dfs.append(
                _tile_regions(members.filter(_TO_TILE), capacity, free_bit)
            )
        if not result["n_split"]:
            break
        cells = _split_regions(members.filter(_TO_SPLIT), join, capacity, free_bit)
        link_dfs.append(cells.filter("linked_to <> node").select("node", "linked_to"))
        members = cells.selectExpr(
            "xxhash64(region, cell) AS region", "limit", "mask", *_MEMBER_COLUMNS
        )

    def join_region(region: pa.Table) -> pa.Table:
        return _region_links(join, region)

    regions = reduce(
        DataFrame.union,
        (df.select("region", "mask", *_MEMBER_COLUMNS) for df in ready_dfs),
    )
    result = regions.groupBy("region").applyInArrow(join_region, _LINK_SCHEMA)
    return reduce(DataFrame.union, link_dfs, result)


def _find_oversized_regions(
    members: DataFrame, capacity: int, free_bit: int
) -> DataFrame:
    is_last_level = free_bit + 2 >= MASK_BITS
    return (
        members.groupBy("region")
        .agg(
            F.expr(f"sum({_WEIGHT_SQL}) AS weight"),
            F.expr("bit_and(mask) = 0 AND count(*) > 1 AS has_pairs"),
            F.expr(f"sum({_WEIGHT_SQL}) > min(limit) OR {is_last_level} AS is_stuck"),
        )
        .filter(f"weight > {capacity}")
    )


def _split_regions(
    members: DataFrame, join: JaccardJoin, capacity: int, free_bit: int
) -> DataFrame:
    """Hash regions into slices, replicate their pivots to each slice, and materialize the cells."""
    n_slices = f"ceil(weight / {capacity})"
    order = [F.expr(key) for key in _CENTRALITY_ORDER]
    candidates = first_per_group(
        members, ["region"], order, N_PIVOTS, "rank"
    ).selectExpr(
        "region",
        f"explode(sequence(0, {n_slices} - 1)) AS slice",
        "rank",
        "mask",
        *_MEMBER_COLUMNS,
    )
    sliced = members.withColumn("slice", F.expr(f"pmod(xxhash64(node), {n_slices})"))
    # toDF assigns new attribute ids, which avoids ambiguous column references between the sides.
    sides = (side.toDF(*side.columns) for side in (sliced, candidates))
    grouped_members, grouped_pivots = (
        side.groupBy("region", "slice") for side in sides
    )
    assign_cells = partial(_assign_to_cells, join, free_bit, arrow_schema(_CELL_SCHEMA))
    return materialize(
        grouped_members.cogroup(grouped_pivots).applyInArrow(
            assign_cells, _CELL_SCHEMA
        ),
        as_table=True,
    )


def _assign_to_cells(
    join: JaccardJoin,
    free_bit: int,
    schema: pa.Schema,
    rows: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    if not rows.num_rows:
        return schema.empty_table()
    split = join.split(
        _rows_to_sets(rows), _rows_to_sets(candidates.sort_by("rank")), free_bit
    )
    assigned = rows.take(split.members)
    columns = {
        **{name: assigned[name] for name in ("region", *_MEMBER_COLUMNS)},
        "cell": split.cells,
        "limit": MAX_CELL_FRACTION * assigned["weight"].to_numpy(),
        "mask": split.masks,
        "linked_to": pa.array(
            split.pivots.take(split.cells, mode="clip"), mask=~split.linked
        ),
    }
    return pa.table(build_record_batch(columns, schema))


def _tile_regions(members: DataFrame, capacity: int, free_bit: int) -> DataFrame:
    """Split each mask's members into parts, and create a region per pair with disjoint masks."""
    part_counts, n_masks = materialize_with_count(
        members.groupBy("region", "mask").agg(
            F.expr(f"ceil(2 * sum({_WEIGHT_SQL}) / {capacity}) AS n")
        )
    )
    part_counts = broadcast_if_small(part_counts, n_masks)
    other_part_counts = part_counts.selectExpr(
        "region", "mask AS other_mask", "n AS other_n"
    )
    side_bits = f"CASE WHEN own = other THEN 0L WHEN own < other THEN 1L ELSE 2L END << {free_bit}"
    return (
        members.join(part_counts, ["region", "mask"])
        .join(other_part_counts, "region")
        .filter("mask & other_mask = 0")
        .withColumn("other_part", F.expr("explode(sequence(0, other_n - 1))"))
        .selectExpr(
            "*",
            "array(mask, pmod(xxhash64(node, region), n)) AS own",
            "array(other_mask, other_part) AS other",
        )
        .selectExpr(
            "xxhash64(region, least(own, other), greatest(own, other)) AS region",
            f"mask | ({side_bits}) AS mask",
            *_MEMBER_COLUMNS,
        )
    )


def _rows_to_sets(rows: pa.Table) -> SetCollection:
    scalar_columns = (rows[name].to_numpy() for name in ("node", "mask", "size"))
    return SetCollection(*scalar_columns, *flatten_list_column(rows["elements"]))


def _region_links(join: JaccardJoin, region: pa.Table) -> pa.Table:
    sets = _rows_to_sets(region)
    src, dst = np.concatenate([np.empty((2, 0), np.int64), *join.links(sets)], axis=1)
    if join.spanning:
        nodes = np.sort(sets.nodes)
        roots = find_roots(
            len(nodes), np.searchsorted(nodes, src), np.searchsorted(nodes, dst)
        )
        src, dst = nodes, nodes[roots]
    return pa.table({"id_a": src[src != dst], "id_b": dst[src != dst]})
