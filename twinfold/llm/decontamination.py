"""Benchmark decontamination of training texts, using one FM-index per corpus shard.

Each shard is indexed once. Every benchmark window is looked up by backward search, and the matches
are located and merged into spans to remove. A benchmark that fits in one block needs a single pass
and no shuffle. For a larger one, the indexes are materialized and searched block by block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    merge_spans,
    parent_indices_at,
    concat_ranges,
    to_span_lists,
    segment_sums,
)
from twinfold.llm.fm_index import FmIndex
from twinfold.llm.parcels import map_rows, map_slices, store_large_rows
from twinfold.llm.texts import (
    NON_ALPHANUMERIC,
    SLICE_BYTES,
    Columns,
    Words,
    add_columns,
    distinct_per_text,
    unique_column_name,
    split_words,
    remove_byte_spans,
)
from twinfold.session import materialize, steps_released

BENCHMARK_BLOCK_BYTES = 8_000_000
_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_HITS_SCHEMA = f"removed {_SPANS_TYPE}, item_ids array<string>"
_RESULT_SCHEMA = f"{_HITS_SCHEMA}, n_words bigint, n_hit bigint, cleaned string"
_STORED_INDEX_SCHEMA = "rows array<bigint>, index binary"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find and remove every ``window``-word n-gram that ``docs`` shares with ``benchmark``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, ASCII
    digits and non-ASCII characters, with A-Z lowercased. An item shorter than ``window`` words is
    treated as a single window. A large benchmark is searched in blocks of about ``block_bytes``,
    which does not affect the result. Only one block is broadcast at a time, and only its matches
    are written.

    Adds the columns ``n_words``, ``removed`` (merged word spans), ``n_hit`` (total words in those
    spans), ``item_ids`` (sorted, as strings) and ``cleaned`` (the text without those spans). Other
    columns are preserved unless their names collide with these.

    A null text has no words and stays null. A null item ID becomes the empty string, and item IDs
    are deduplicated. Rows are processed independently, and empty input produces empty output. Even
    a very long text is loaded in full by one task, using tens of bytes of memory per input byte.
    """
    blocks = _split_benchmark(benchmark, block_bytes)
    if len(blocks) == 1:
        search_fn = partial(
            _search_and_remove_spans, _broadcast_windows(blocks[0], window)
        )
        result_df = add_columns(docs, search_fn, _RESULT_SCHEMA, "text")
    else:
        hits_df = _with_hits(docs, blocks, window)
        result_df = add_columns(
            hits_df,
            _merge_and_remove_spans,
            _RESULT_SCHEMA,
            "text",
            "removed",
            "item_ids",
        )
    return result_df.withColumn("cleaned", F.coalesce("cleaned", "text"))


class _ShardIndex:
    """FM-index over a shard's texts, with their vocabulary and per-text word offsets."""

    def __init__(self, words: Words) -> None:
        word_ids, self._vocabulary = words.numbered()
        self.bounds = words.bounds
        self._index = FmIndex(
            np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR)
        )

    def hits(self, windows: Columns) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the starts and ends of merged ``windows`` matches, and the item IDs per text."""
        shard_word_ids = pc.index_in(windows["vocabulary"], self._vocabulary).fill_null(
            -_FIRST_WORD
        )
        symbols = (shard_word_ids.to_numpy() + _FIRST_WORD)[windows["words"]]
        lower, upper = self._index.search(
            symbols, windows["starts"], windows["lengths"]
        )

        # Deduplicate identical windows across items so each phrase is located only once.
        matched_windows = np.flatnonzero(lower < upper)
        matches = np.column_stack([lower, upper - lower, windows["lengths"]])[
            matched_windows
        ]
        phrases, window_phrase_ids = np.unique(matches, axis=0, return_inverse=True)
        first_rows, n_rows, lengths = phrases.T
        positions = self._index.locate(concat_ranges(first_rows, n_rows))
        order = np.argsort(positions)
        phrase_ids = np.repeat(np.arange(len(phrases)), n_rows)[order]
        offsets_with_separators = self.bounds + np.arange(len(self.bounds))
        starts = positions[order] - parent_indices_at(
            offsets_with_separators, positions[order]
        )

        text_phrases = distinct_per_text(
            phrase_ids, np.searchsorted(starts, self.bounds)
        )
        items, item_offsets = _phrases_to_items(
            *text_phrases, window_phrase_ids, windows["items"][matched_windows]
        )
        spans = _merge_spans_per_text(self.bounds, starts, starts + lengths[phrase_ids])
        return *spans, to_list_array(item_offsets, windows["item_ids"].take(items))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.selectExpr("coalesce(string(item_id), '') AS item_id", "text")
    n_bytes = (
        items.agg(F.expr("sum(octet_length(item_id) + octet_length(text))")).first()[0]
        or 0
    )
    n_blocks = n_bytes // block_bytes + 1
    block_expr = f"pmod(xxhash64(item_id, text), {n_blocks})"
    return [
        items.filter(f"{block_expr} = {block}").distinct() for block in range(n_blocks)
    ]


def _with_hits(docs: DataFrame, blocks: Sequence[DataFrame], window: int) -> DataFrame:
    """Add the unmerged ``removed`` spans and ``item_ids`` collected from all benchmark blocks."""
    row_id_col = unique_column_name(docs, "row")
    keyed_df = docs.drop("removed", "item_ids").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    keyed_df = materialize(keyed_df, as_table=True)
    texts_df = keyed_df.select(F.col(row_id_col).alias("row"), "text")
    with steps_released(docs.sparkSession):
        indexes_df, _ = store_large_rows(
            map_slices(texts_df, _indexed, _STORED_INDEX_SCHEMA, SLICE_BYTES)
        )
        block_dfs = []
        for items in blocks:
            windows = _broadcast_windows(items, window)
            block_hits_df = map_rows(
                indexes_df,
                partial(_search_stored_index, windows),
                f"row bigint, {_HITS_SCHEMA}",
            )
            block_dfs.append(materialize(block_hits_df, as_table=True))
            windows.destroy()
        # Each row has at most one entry per block, which bounds the size of collect_list.
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("removed", "item_ids")
        ]
        hits_df = (
            reduce(DataFrame.union, block_dfs)
            .groupBy(F.col("row").alias(row_id_col))
            .agg(*agg_exprs)
        )
        hits_df = materialize(hits_df)
    coalesced_cols = {
        name: F.coalesce(name, F.array()) for name in ("removed", "item_ids")
    }
    return (
        keyed_df.join(hits_df, row_id_col, "left")
        .withColumns(coalesced_cols)
        .drop(row_id_col)
    )


def _words(texts: pa.Array) -> Words:
    return split_words(texts, NON_ALPHANUMERIC, lower=True)


def _broadcast_windows(items: DataFrame, window: int) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(
        _build_windows(items.toArrow(), window)
    )


def _build_windows(items: pa.Table, window: int) -> Columns:
    words = _words(items["text"].combine_chunks())
    word_ids, vocabulary = words.numbered()
    n_words = np.diff(words.bounds)
    n_windows = np.where(n_words > 0, np.maximum(n_words - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(n_windows)), n_windows)
    return {
        "vocabulary": vocabulary,
        "words": word_ids,
        "starts": concat_ranges(words.bounds[:-1], n_windows),
        "lengths": np.minimum(n_words, window)[item_indices],
        "items": item_indices,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _search_and_remove_spans(windows: Broadcast, shard: pa.RecordBatch) -> Columns:
    words = _words(shard["text"])
    return _remove_spans(shard["text"], words, *_ShardIndex(words).hits(windows.value))


def _indexed(shard: pa.RecordBatch) -> Columns:
    index = _ShardIndex(_words(shard["text"]))
    return {"rows": [shard["row"].to_numpy()], "index": [cloudpickle.dumps(index)]}


def _search_stored_index(windows: Broadcast, stored: pa.RecordBatch) -> Columns:
    index = cloudpickle.loads(stored["index"][0].as_buffer())
    starts, ends, item_ids = index.hits(windows.value)
    matched_rows = np.unique(parent_indices_at(index.bounds, starts))
    return {
        "row": stored["rows"].flatten().take(matched_rows),
        "removed": to_span_lists(index.bounds, starts, ends).take(matched_rows),
        "item_ids": item_ids.take(matched_rows),
    }


def _merge_and_remove_spans(shard: pa.RecordBatch) -> Columns:
    words = _words(shard["text"])
    spans = shard["removed"]
    text_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        text_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    return _remove_spans(
        shard["text"],
        words,
        *_merge_spans_per_text(words.bounds, starts, ends),
        shard["item_ids"],
    )


def _remove_spans(
    texts: pa.Array,
    words: Words,
    starts: np.ndarray,
    ends: np.ndarray,
    item_ids: pa.Array,
) -> Columns:
    n_hit = segment_sums(ends - starts, np.searchsorted(starts, words.bounds))
    cleaned = remove_byte_spans(texts, words.starts[starts], words.ends[ends - 1])
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": n_hit,
        "removed": to_span_lists(words.bounds, starts, ends),
        "item_ids": [sorted(set(ids)) for ids in item_ids.to_pylist()],
        "cleaned": cleaned.take(pa.array(np.arange(len(texts)), mask=n_hit == 0)),
    }


def _phrases_to_items(
    phrase_ids: np.ndarray,
    offsets: np.ndarray,
    window_phrase_ids: np.ndarray,
    window_items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Map each text's matched phrases to the distinct benchmark items that contain them."""
    n_windows = np.bincount(window_phrase_ids)
    items_by_phrase = window_items[np.argsort(window_phrase_ids)]
    items = items_by_phrase[
        concat_ranges(lengths_to_offsets(n_windows)[phrase_ids], n_windows[phrase_ids])
    ]
    return distinct_per_text(items, lengths_to_offsets(n_windows[phrase_ids])[offsets])


def _merge_spans_per_text(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return merge_spans(parent_indices_at(offsets, starts), starts, ends)[1:]
