"""Deduplicate word sequences across documents, using prefix-partitioned suffix trees.

A maximal repeat starts with a window whose occurrences are preceded by different words. Only
suffixes that start with such a window are inserted into the tree, each truncated where the next one
starts, so the tree is about the size of the repeated text. Prefixes are extended until the suffixes
under each one fit in memory (Mansour, Allam, Skiadopoulos and Kalnis, "ERA", VLDB 2011). Each
subtree is then built independently, and its nodes at least one window deep are the repeats.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    flatten_list_column,
    to_list_array,
    merge_spans,
    mix64,
    outside_spans_mask,
    parent_indices_at,
    parent_indices,
    batch_slices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    to_span_lists,
    window_hashes,
)
from twinfold.llm.blocks import (
    BucketHandler,
    BlockRequest,
    exchange_requests,
    cogroup_blocks,
)
from twinfold.llm.long_texts import IS_SECTION, non_margin_slice, build_sectioned_blocks
from twinfold.llm.passages import Units, find_shared_passages
from twinfold.llm.suffix_tree import longest_earlier_repeats
from twinfold.llm.texts import (
    SLICE_BYTES,
    Columns,
    Words,
    add_columns,
    excerpts,
    build_record_batch,
    split_words,
    texts_to_bytes,
)
from twinfold.operators.skew import broadcast_if_small, look_up
from twinfold.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    get_shuffle_partitions,
    shuffles_released,
)

SUBTREE_BYTES = 8_000_000
_WINDOWS_PER_BUCKET = 1_000_000
_NODE_BYTES = 200
_MAX_CHUNK_WORDS = 1_000_000

_WINDOW_DTYPE = np.dtype([("key", "u4"), ("context", "u8"), ("repeated", "?")])
_MIXED_CONTEXT = 0
_UNIQUE, _CONTINUES, _BEGINS = 0, 1, 2

_RUNS_SCHEMA = "starts array<bigint>, extents array<int>, ids array<bigint>"
_SUFFIXES_SCHEMA = f"block bigint, text string, n_words bigint, {_RUNS_SCHEMA}"
_REPEATS_SCHEMA = "leaf binary, first_id bigint, repeat bigint"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>, kept string"
_SECTION_RESULT_SCHEMA = f"{_RESULT_SCHEMA}, row bigint, section bigint"


def remove_repeated_words(
    docs: DataFrame,
    length: int = 50,
    subtree_bytes: int = SUBTREE_BYTES,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every ``length``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. For each row, returns
    ``doc_id``, ``n_words``, the maximal ``removed`` word spans, and the ``kept`` words joined by
    spaces. Sequences are matched on the original input.

    Null text has no words, and null ids sort last. Rows with the same id, including duplicate rows,
    are not deduplicated against each other. Other columns are ignored. ``subtree_bytes`` and
    ``block_bytes`` only affect performance. Empty input gives empty output. A text longer than a
    block is searched in sections by several tasks; splitting and reassembling it takes a few bytes
    of memory per input byte.
    """
    if length < 1:
        raise ValueError("A repeat must have a word.")
    blocks, n_sections = build_sectioned_blocks(docs, length, block_bytes)
    passages = find_shared_passages(blocks, _to_word_units, length)
    handler = BucketHandler(_classify_windows, _WINDOW_DTYPE, np.dtype("u1"))
    n_buckets = passages.weight * length // (4 * _WINDOWS_PER_BUCKET) + 1
    with shuffles_released(docs.sparkSession):
        suffixes_df = exchange_requests(
            passages,
            partial(_build_window_request, length),
            handler,
            n_buckets,
            _SUFFIXES_SCHEMA,
        )
        suffixes_df = suffixes_df.withColumn("leaf", F.unhex(F.sha2("text", 256)))
        suffixes_df = materialize(suffixes_df, as_table=True)
        repeats_df = _find_repeats(suffixes_df, subtree_bytes)
    lengths_expr = "transform(ids, id -> if(id > first_id, n_words, repeat)) AS lengths"
    spans_df = look_up(suffixes_df.drop("text"), repeats_df, ["leaf"], "inner")
    spans_df = spans_df.selectExpr("block", "starts", "extents", lengths_expr)
    if not n_sections:
        return cogroup_blocks(
            blocks, spans_df, partial(_remove_repeats, length), _RESULT_SCHEMA
        )
    spans_df = materialize(spans_df, as_table=True)

    def remove_repeats_where(condition: str, schema: str) -> DataFrame:
        filtered_blocks = blocks._replace(table=blocks.table.filter(condition))
        return cogroup_blocks(
            filtered_blocks,
            spans_df.filter(condition),
            partial(_remove_repeats, length),
            schema,
        )

    sections_df = remove_repeats_where(IS_SECTION, _SECTION_RESULT_SCHEMA)
    merged_df = sections_df.groupBy("row").applyInArrow(_merge_sections, _RESULT_SCHEMA)
    return remove_repeats_where(f"NOT ({IS_SECTION})", _RESULT_SCHEMA).union(merged_df)


def _to_word_units(texts: pa.Array) -> Units:
    words = split_words(texts)

    def extract_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return excerpts(
            texts_to_bytes(texts)[0], words.starts[starts], words.ends[ends - 1]
        )

    return Units(words.hashes(), 1, words.bounds, extract_spans)


def _build_window_request(
    length: int, block: int, passages: pa.RecordBatch
) -> BlockRequest:
    """Build a request to find the windows that start a repeat.

    Its callback lists each suffix that starts at such a window, with its positions. Positions at
    most one window apart form a run, stored as its start and the extent to its last position.
    """
    words = split_words(passages["text"])
    hashes = words.hashes()
    n_windows = np.diff(words.bounds) - length + 1
    window_starts = concat_ranges(words.bounds[:-1], n_windows)
    offsets = lengths_to_offsets(n_windows)
    left_contexts = hashes[window_starts - 1]
    # Give the first window of each passage a unique left context.
    left_contexts[offsets[:-1]] = mix64(
        mix64(np.array([block], np.uint64)) + offsets[:-1].astype(np.uint64)
    )
    keys, inverse, entries = _aggregate_windows(
        window_hashes(hashes, length)[window_starts], left_contexts
    )

    def extract_suffixes(responses: np.ndarray) -> Columns:
        labels = responses[inverse]
        passage_indices = parent_indices(offsets)
        run_bounds = run_offsets(
            run_start_mask(passage_indices) | (labels != _CONTINUES)
        )
        is_repeat_start = labels[run_bounds[:-1]] == _BEGINS
        first = run_bounds[:-1][is_repeat_start]
        n_words = np.diff(run_bounds)[is_repeat_start] + length - 1
        starts = window_starts[first]
        passage_indices = passage_indices[first]
        positions = (
            passages["start"].to_numpy()[passage_indices]
            + starts
            - words.bounds[passage_indices]
        )
        encoded = _encode_phrases(words, starts, starts + n_words)
        suffix_ids = encoded.indices.to_numpy()
        order = np.argsort(suffix_ids, stable=True)
        is_run_start = run_start_mask(suffix_ids[order], passage_indices[order])
        is_run_start[1:] |= np.diff(positions[order]) > length
        first = order[is_run_start]
        last = order[run_offsets(is_run_start)[1:] - 1]
        suffix_offsets = lengths_to_offsets(np.bincount(suffix_ids[first]))
        return {
            "block": passages["block"].take(
                passage_indices[first[suffix_offsets[:-1]]]
            ),
            "text": encoded.dictionary,
            "n_words": n_words[first[suffix_offsets[:-1]]],
            "starts": to_list_array(suffix_offsets, positions[first]),
            "extents": to_list_array(
                suffix_offsets, positions[last] - positions[first]
            ),
            "ids": to_list_array(
                suffix_offsets, passages["doc_id"].take(passage_indices[first])
            ),
        }

    return BlockRequest(keys, entries, extract_suffixes)


def _aggregate_windows(
    keys: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the inverse mapping, and one ``_WINDOW_DTYPE`` entry per key."""
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    key_contexts = np.empty(len(unique_keys), np.uint64)
    key_contexts[inverse] = contexts
    key_contexts[inverse[key_contexts[inverse] != contexts]] = _MIXED_CONTEXT
    entries = np.empty(len(unique_keys), _WINDOW_DTYPE)
    entries["key"], entries["context"], entries["repeated"] = (
        unique_keys,
        key_contexts,
        counts > 1,
    )
    return unique_keys, inverse, entries


def _classify_windows(entries: np.ndarray) -> np.ndarray:
    _, inverse, aggregated = _aggregate_windows(entries["key"], entries["context"])
    aggregated["repeated"][inverse[entries["repeated"]]] = True
    labels = np.where(aggregated["context"] == _MIXED_CONTEXT, _BEGINS, _CONTINUES)
    return np.where(aggregated["repeated"], labels, _UNIQUE)[inverse]


def _find_repeats(suffixes_df: DataFrame, subtree_bytes: int) -> DataFrame:
    """Return each distinct suffix's minimum doc id and the prefix length shared with smaller ids."""
    leaves, metrics = materialize_with_metrics(
        suffixes_df.groupBy("leaf", "text")
        .agg(F.min(F.array_min("ids")).alias("first_id"))
        .withColumn("weight", F.octet_length("text") + _NODE_BYTES)
        .selectExpr("*", "0 AS trunk", "0 AS repeat"),
        weight=F.sum("weight"),
    )
    leaves = _resolve_frequent_prefixes(leaves, subtree_bytes)
    n_groups = max(
        (metrics["weight"] or 0) // subtree_bytes,
        get_shuffle_partitions(leaves.sparkSession),
    )
    group_key = F.expr(
        f"pmod(xxhash64(substring_index(text, ' ', trunk + 1)), {n_groups}L)"
    )
    return (
        leaves.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(_find_subtree_repeats, _REPEATS_SCHEMA)
    )


def _resolve_frequent_prefixes(leaves: DataFrame, subtree_bytes: int) -> DataFrame:
    """Match each suffix against the prefixes that are too frequent to fit in one subtree.

    Sets ``trunk`` to the length of the longest such prefix, and ``repeat`` to the length of the
    longest one that occurs in an earlier document. The search depth grows eightfold per iteration.
    """
    prev_depth, depth = 0, 4
    while True:
        hashed_df = add_columns(
            leaves.filter(f"trunk = {prev_depth}"),
            partial(_hash_prefixes, prev_depth, depth),
            "prefixes array<bigint>",
            "text",
        )
        prefixes_df = hashed_df.selectExpr(
            "leaf", "first_id", "weight", "posexplode(prefixes) AS (place, prefix)"
        ).withColumn("depth", F.col("place") + prev_depth + 1)
        frequent_df, n_frequent = materialize_with_count(
            prefixes_df.groupBy("prefix")
            .agg(
                F.expr(f"sum(weight) > {subtree_bytes} AND count(*) > 1 AS is_large"),
                F.min("first_id").alias("node_id"),
            )
            .filter("is_large")
        )
        if not n_frequent:
            return leaves
        match_depths_df = (
            prefixes_df.join(broadcast_if_small(frequent_df, n_frequent), "prefix")
            .groupBy("leaf")
            .agg(
                F.max("depth").alias("deepest"),
                F.expr("max(depth) FILTER (WHERE node_id < first_id) AS shared"),
            )
        )
        leaves = materialize(
            leaves.join(match_depths_df, "leaf", "left").selectExpr(
                "* EXCEPT (trunk, repeat, deepest, shared)",
                "coalesce(deepest, trunk) AS trunk",
                "coalesce(shared, repeat) AS repeat",
            )
        )
        prev_depth, depth = depth, 8 * depth


def _hash_prefixes(after: int, depth: int, leaves: pa.RecordBatch) -> Columns:
    words = split_words(leaves["text"])
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    positions = concat_ranges(np.ones_like(starts), lengths).astype(np.uint64)
    prefix_sums = np.cumulative_sum(
        mix64(words.hashes() + mix64(positions)), include_initial=True
    )
    counts = np.clip(lengths, after, depth) - after
    hashes = prefix_sums[concat_ranges(starts + after + 1, counts)] - np.repeat(
        prefix_sums[starts], counts
    )
    return {
        "prefixes": to_list_array(lengths_to_offsets(counts), hashes.view(np.int64))
    }


def _find_subtree_repeats(leaves: pa.Table) -> pa.Table:
    suffixes = [text + b" " for text in leaves["text"].cast(pa.binary()).to_pylist()]
    subtree_repeats = longest_earlier_repeats(suffixes, leaves["first_id"].to_pylist())
    repeat_lengths = np.maximum(
        np.array(subtree_repeats, np.int64), leaves["repeat"].to_numpy()
    )
    return leaves.select(["leaf", "first_id"]).append_column(
        "repeat", pa.array(repeat_lengths)
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_list_array(offsets, words), pa.scalar(b" ", words.type))


def _encode_phrases(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.DictionaryArray:
    """Dictionary-encode the text of each span, as periodic text repeats a span at every word."""
    joined_bytes, _ = texts_to_bytes(_join_words(words.values, words.bounds[[0, -1]]))
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    chunks = [
        excerpts(
            joined_bytes, offsets[starts[batch]], offsets[ends[batch]] - 1
        ).dictionary_encode()
        for batch in batch_slices(lengths_to_offsets(ends - starts), _MAX_CHUNK_WORDS)
    ]
    return pa.chunked_array(
        chunks, pa.dictionary(pa.int32(), pa.binary())
    ).combine_chunks()


def _remove_repeats(
    length: int, _: int, rows: pa.RecordBatch, repeats: pa.Table
) -> Columns:
    words = split_words(rows["text"])
    non_margin = non_margin_slice(rows, len(words.values))
    starts, extents, lengths = (
        flatten_list_column(repeats[name])[0]
        for name in ("starts", "extents", "lengths")
    )
    offsets, starts, ends = (
        np.clip(positions, non_margin.start, non_margin.stop) - non_margin.start
        for positions in (words.bounds, starts, starts + extents + lengths)
    )
    is_valid = (lengths >= length) & (starts < ends)
    _, starts, ends = merge_spans(
        parent_indices_at(offsets, starts[is_valid]), starts[is_valid], ends[is_valid]
    )
    kept_indices = np.flatnonzero(outside_spans_mask(offsets[-1], starts, ends))
    return {
        **dict(zip(rows.column_names, rows.columns, strict=True)),
        "n_words": np.diff(offsets),
        "removed": to_span_lists(offsets, starts, ends),
        "kept": _join_words(
            words.values[non_margin].take(kept_indices),
            np.searchsorted(kept_indices, offsets),
        ),
    }


def _merge_sections(sections: pa.Table) -> pa.Table:
    """Combine a text's sections into one row, merging spans that touch at a section boundary."""
    sections = sections.sort_by("section")
    offsets = lengths_to_offsets(sections["n_words"].to_numpy())
    removed = sections["removed"].combine_chunks()
    section_starts = offsets[removed.value_parent_indices().to_numpy()]
    starts, ends = (
        section_starts + removed.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    _, starts, ends = merge_spans(np.zeros_like(starts), starts, ends)
    kept_text = b" ".join(filter(None, sections["kept"].cast(pa.binary()).to_pylist()))
    row = {
        "doc_id": sections["doc_id"][:1],
        "n_words": offsets[-1:],
        "removed": to_span_lists(offsets[[0, -1]], starts, ends),
        "kept": pa.array([kept_text]),
    }
    return pa.table(build_record_batch(row, sections.select(list(row)).schema))
