"""Near-duplicate detection with an exact Jaccard similarity join of word shingles in metric space.

Pivots cannot separate unrelated texts, since they are all at distance 1. Prefix filtering on global
shingle frequencies therefore defines the initial regions for the Voronoi join: two similar sets
must share one of their rarest shingles (Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", WWW 2007), and a region is a connected component of sets that share such shingles. No link
crosses regions. Identical sets are deduplicated before the join. Shingles are compared by their
64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    parent_indices,
    segment_sums,
)
from twinfold.llm.blocks import (
    Blocks,
    BlockRequest,
    lookup_key_frequencies,
    frequency_request,
    cogroup_blocks,
    build_text_blocks,
)
from twinfold.llm.metric_join import REGION_ELEMENTS, join_regions
from twinfold.llm.texts import (
    Columns,
    bytes_to_binary_array,
    distinct_per_text,
    shingle_hashes,
    split_words,
)
from twinfold.llm.voronoi import JaccardJoin
from twinfold.operators.components import connected_components
from twinfold.operators.frames import symmetrize_pairs
from twinfold.operators.skew import look_up, with_group_totals
from twinfold.session import materialize, shuffles_released

_BYTES_PER_WORD = 5
_SET_SCHEMA = (
    "block bigint, place int, doc_id bigint, size bigint, digest binary, "
    "elements array<bigint>, n_rarest int"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and lowercased (A to
    Z only). A shorter text is a single shingle. ``region_elements`` is the number of shingles a
    task may hold, and only affects performance.
    """

    shingle_words: int = 5
    percent: int = 75
    region_elements: int = REGION_ELEMENTS


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    A class is a connected component of linked rows, and ``component_id`` is its smallest id.
    ``count_links`` adds ``n_links``, the number of other rows that the row links to directly. This
    requires all pairwise comparisons among near duplicates, which clustering alone does not.

    A null or blank text has no shingles and no links. Every row is a separate document, so
    duplicate rows are linked. Null ids sort last, and a class with only null ids has a null id.
    Other columns are ignored, and empty input gives empty output. A very long text is held in full
    by one task, using tens of bytes of memory per input byte.
    """
    blocks = build_text_blocks(docs.select("doc_id", "text"))
    sets, nodes, links = _similarity_join(blocks, similarity, spanning=not count_links)
    classes = _assign_classes(nodes, links)
    columns = [
        "doc_id",
        "size AS n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
    ]
    if count_links:
        classes = classes.join(_link_counts(nodes, links), "digest")
        columns.append("coalesce(n_links, 0) AS n_links")
    return look_up(sets.drop("elements"), classes, ["digest"]).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class, with all columns. Ties break arbitrarily.

    Rows without words are always kept. See ``near_duplicate_classes`` for how classes are defined.
    """
    required_columns = ("doc_id", "text")
    renamed = docs.toDF(
        *(
            name if name in required_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    blocks = build_text_blocks(renamed)
    sets, nodes, links = _similarity_join(blocks, similarity, spanning=True)
    duplicates = (
        look_up(
            sets.drop("elements"), _assign_classes(nodes, links), ["digest"], "inner"
        )
        .filter("block <> first.block OR place <> first.place")
        .select("block", "place")
    )
    deduplicated = cogroup_blocks(
        blocks, duplicates, _drop_rows_by_index, renamed.schema.toNullable().toDDL()
    )
    return deduplicated.toDF(*docs.columns)


def _similarity_join(
    blocks: Blocks, similarity: SimilarityConfig, spanning: bool
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set, one node per distinct candidate set, and the nodes' links."""
    if not 0 < similarity.percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    with shuffles_released(blocks.table.sparkSession):
        n_shingles = blocks.weight // _BYTES_PER_WORD
        sets = materialize(
            lookup_key_frequencies(
                blocks,
                partial(_request_shingle_frequencies, similarity),
                n_shingles,
                _SET_SCHEMA,
            ),
            True,
        )
        nodes = materialize(
            sets.filter("n_rarest > 0")
            .groupBy("digest")
            .agg(
                F.expr(
                    "min(struct(doc_id IS NULL AS is_null, doc_id, block, place)) AS first"
                ),
                F.expr("count(*) AS n_copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("size", "elements", "n_rarest")
                ),
            )
            .withColumn("node", F.monotonically_increasing_id()),
            as_table=True,
        )
        members = nodes.select("node", "size", "elements").join(
            _assign_regions(nodes), "node"
        )
        join = JaccardJoin(similarity.percent, spanning)
        links = join_regions(materialize(members), join, similarity.region_elements)
        return sets, nodes, materialize(links, as_table=True)


def _request_shingle_frequencies(
    similarity: SimilarityConfig, block: int, rows: pa.RecordBatch
) -> BlockRequest:
    hashes, offsets = shingle_hashes(
        split_words(rows["text"], lower=True), similarity.shingle_words
    )
    keys, key_indices = np.unique(hashes, return_inverse=True)
    key_indices, offsets = distinct_per_text(key_indices, offsets)

    def build_set_rows(key_frequencies: np.ndarray) -> Columns:
        """Build a row per set, listing its shared shingles rarest first if enough for a link."""
        shingles = keys[key_indices]
        frequencies = key_frequencies[key_indices]
        sizes = np.diff(offsets)
        n_shared = segment_sums(frequencies > 1, offsets)
        min_overlap = -(-sizes * similarity.percent // 100)
        is_candidate = n_shared >= np.maximum(min_overlap, 1)
        row_indices = parent_indices(offsets)
        shared_indices = np.flatnonzero((frequencies > 1) & is_candidate[row_indices])
        shared_indices = shared_indices[
            np.argsort(
                row_indices[shared_indices] << 16 | frequencies[shared_indices],
                stable=True,
            )
        ]
        digests = np.column_stack(
            [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
        )
        # Empty sets are not duplicates of each other and must not share a join key.
        empty_rows = np.flatnonzero(sizes == 0)
        digests[empty_rows, 0], digests[empty_rows, 1] = block, empty_rows
        return {
            "block": np.full(len(rows), block),
            "place": np.arange(len(rows)),
            "doc_id": rows["doc_id"],
            "size": sizes,
            "digest": bytes_to_binary_array(
                digests.ravel().view(np.uint8), 16 * np.arange(len(offsets))
            ),
            "elements": to_list_array(
                lengths_to_offsets(n_shared * is_candidate),
                shingles[shared_indices].view(np.int64),
            ),
            "n_rarest": (n_shared - min_overlap + 1) * is_candidate,
        }

    return frequency_request(keys, np.bincount(key_indices), build_set_rows)


def _assign_regions(nodes: DataFrame) -> DataFrame:
    """Assign a ``region`` to each ``node`` that shares one of its rarest shingles with another."""
    postings = nodes.selectExpr(
        "node", "explode(slice(elements, 1, n_rarest)) AS shingle"
    )
    hubs = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("hub"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
    )
    spokes = look_up(postings, hubs, ["shingle"], "inner").filter("node <> hub")
    edges = materialize(
        spokes.selectExpr("hub AS id_a", "node AS id_b").distinct(), as_table=True
    )
    return connected_components(edges).selectExpr("id AS node", "component AS region")


def _assign_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ``digest`` to the ``first`` row of its class."""
    components = connected_components(links).withColumnRenamed("id", "node")
    labelled = materialize(
        nodes.join(components, "node", "left").selectExpr(
            "digest", "first", "coalesce(component, node) AS component"
        )
    )
    classes = with_group_totals(
        labelled, ["component"], "digest", earliest=F.min("first")
    )
    return classes.selectExpr("digest", "earliest AS first")


def _link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    copy_counts = nodes.selectExpr("node AS other_id", "n_copies")
    neighbor_counts = (
        look_up(symmetrize_pairs(links, "id"), copy_counts, ["other_id"], "inner")
        .groupBy(F.col("id").alias("node"))
        .agg(F.sum("n_copies").alias("n_others"))
    )
    return nodes.join(neighbor_counts, "node", "left").selectExpr(
        "digest", "n_copies - 1 + coalesce(n_others, 0) AS n_links"
    )


def _drop_rows_by_index(_: int, rows: pa.RecordBatch, dropped: pa.Table) -> Columns:
    return rows.take(np.delete(np.arange(len(rows)), dropped["place"].to_numpy()))
