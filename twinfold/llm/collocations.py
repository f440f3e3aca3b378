"""Collocation mining using direct-address tiling.

Words are ranked by frequency, and the rank pairs of adjacent words are counted as cells of a tiled
matrix. Frequent pairs are then ranked and extended with the next word, and so on. A phrase can be
frequent only if it is also frequent without its first word and without its last word (the Apriori
property), so each level prunes more of the corpus while counts stay exact. The text is scanned
once, and no single machine holds the full vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import flatten_list_column, mix64, run_start_mask
from twinfold.llm.blocks import Blocks, cogroup_blocks
from twinfold.llm.pair_tiles import TILE_CELLS, Tiling, count_cells
from twinfold.llm.parcels import map_slices, store_large_rows
from twinfold.llm.tally import (
    COUNTED_BLOCK_SCHEMA,
    ENTRIES_PER_TASK,
    KeyCounts,
    KeyTypeSpec,
    KeyCounter,
    build_counted_block,
)
from twinfold.llm.texts import Columns, hashes_of, split_words, texts_to_bytes
from twinfold.operators.skew import first_per_group, look_up
from twinfold.session import IntermediateTables, materialize, shuffles_released

# Punctuation and line breaks that end a phrase, and the language code used when it is unknown.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
UNDETERMINED_LANG = "und"

_IS_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_WORD_BLOCK_SCHEMA = (
    f"{COUNTED_BLOCK_SCHEMA}, languages array<struct<lang: binary, n: bigint>>"
)


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate is
    subsumed by a longer one that contains it and has at least ``absorbed_percent`` percent of its
    count. ``block_bytes`` and ``entries_per_task`` limit task memory and do not affect results.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    block_bytes: int = 8_000_000
    entries_per_task: int = ENTRIES_PER_TASK


def find_collocations(
    docs: DataFrame, mining: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each non-subsumed candidate ``phrase`` and its Dice ``score``, per ``lang``.

    For a phrase that occurs ``a`` times and splits into parts that occur ``l`` and ``r`` times, the
    score is 2a / (l + r) in integer millionths. The lowest-scoring split is used, with ties going
    to the earliest. ``n`` is the language's total word count. See ``frequent_phrases`` for
    tokenization and edge cases.
    """
    phrases, lang_totals = frequent_phrases(docs, mining)
    split_sql = "array(slice(whole, 1, k), slice(whole, k + 1, size(whole)))"
    parts = (
        phrases.filter("size(words) > 1")
        .selectExpr("lang", "words AS whole", "count AS a")
        .withColumn("k", F.expr("explode(sequence(1, size(whole) - 1))"))
        .selectExpr("*", f"posexplode({split_sql}) AS (side, words)")
    )
    parts = materialize(
        look_up(parts, phrases, ["lang", "words"], "inner"), as_table=True
    )
    subsumed = parts.filter(
        f"100 * {_cast_decimal_sql('a')} >= {mining.absorbed_percent} * {_cast_decimal_sql('count')}"
    )
    score_sql = f"2000000 * {_cast_decimal_sql('a')} DIV ({_cast_decimal_sql('l')} + r) AS score"
    scored = (
        parts.join(
            subsumed.selectExpr("lang", "words AS whole"),
            ["lang", "whole"],
            "left_anti",
        )
        .groupBy("lang", "whole", "a", "k")
        .agg(F.min_by("count", "side").alias("l"), F.max_by("count", "side").alias("r"))
        .groupBy("lang", "whole", "a")
        .agg(F.expr(f"min(struct({score_sql}, k, l, r)) AS cut"))
        .selectExpr(
            "lang",
            "array_join(whole, ' ') AS phrase",
            "a",
            "cut.l",
            "cut.r",
            "cut.score",
        )
    )
    with_totals = look_up(
        materialize(scored, as_table=True),
        lang_totals,
        ["lang"],
        "inner",
        lang_totals.count(),
    )
    return with_totals.select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(
    docs: DataFrame, limit: int = 2000, mining: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top ``limit`` collocations per language, with a 1-based ``rank``.

    Phrases are ranked by descending score, then descending count, then byte order.
    """
    collocations = find_collocations(docs, mining)
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    top_ranked = first_per_group(collocations, ["lang"], order_by, limit, "rank")
    return top_ranked.selectExpr(
        "lang", "bigint(rank) AS rank", *collocations.columns[1:]
    )


def frequent_phrases(
    docs: DataFrame, mining: CollocationConfig = CollocationConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return frequent n-grams (``words``, ``count``) and total word counts (``n``), per ``lang``.

    Text is split on spaces, tabs and ``PHRASE_DELIMITERS``, and A-Z is lowercased. Occurrences may
    overlap. Null text is treated as empty and a null language as ``und``. Duplicate rows are each
    counted, other columns are ignored, and empty input yields no phrases. A text larger than the
    block size gets its own block and needs tens of bytes of memory per input byte.
    """
    texts = docs.selectExpr(
        f"binary(coalesce(string(lang), '{UNDETERMINED_LANG}')) AS lang", "text"
    )
    with shuffles_released(docs.sparkSession):
        blocks, intermediates = _store_counted_blocks(
            map_slices(texts, _build_word_block, _WORD_BLOCK_SCHEMA, mining.block_bytes)
        )
        lang_totals = materialize(
            blocks.table.selectExpr("inline(languages)")
            .groupBy(F.expr("string(lang) AS lang"))
            .agg(F.sum("n").alias("n"))
        )
        levels, tiling = [], None
        while True:
            counter = KeyCounter(
                blocks,
                _PAIR_KEY_KIND if tiling else _WORD_KEY_KIND,
                mining.entries_per_task,
            )
            ranked, n_ranked = counter.ranked(mining.min_count)
            levels.append(
                materialize(_decode_phrases(ranked, levels, tiling), as_table=True)
            )
            if not n_ranked or len(levels) >= mining.max_words:
                intermediates.release()
                return reduce(DataFrame.union, levels).drop("rank"), lang_totals
            next_tiling = Tiling(n_ranked, tiling.n_right if tiling else n_ranked)
            extend_fn, prev_intermediates = (
                partial(_extend_phrases, tiling, next_tiling),
                intermediates,
            )
            key_blocks = blocks._replace(table=blocks.table.select("block", "payload"))
            blocks, intermediates = _store_counted_blocks(
                cogroup_blocks(
                    key_blocks, counter.answers(ranked), extend_fn, COUNTED_BLOCK_SCHEMA
                )
            )
            prev_intermediates.release()
            tiling = next_tiling


def _store_counted_blocks(packed_df: DataFrame) -> tuple[Blocks, IntermediateTables]:
    blocks_df = packed_df.withColumn("block", F.monotonically_increasing_id())
    with IntermediateTables(packed_df.sparkSession) as intermediates:
        table, metrics = store_large_rows(
            blocks_df, weight=F.expr("coalesce(sum(weight), 0)")
        )
    return Blocks(table, metrics["weight"]), intermediates


def _cast_decimal_sql(column: str) -> str:
    return f"cast({column} AS decimal(20))"


def _build_word_block(rows: pa.RecordBatch) -> Columns:
    """Encode the words as a sequence of ``<word> <lang>`` keys, with nulls at phrase boundaries."""
    words = split_words(rows["text"], PHRASE_DELIMITERS + b" \t", lower=True)
    word_ids, vocab = words.numbered()
    languages = rows["lang"].dictionary_encode()
    lang_codes = languages.dictionary.cast(vocab.type)
    n_langs = len(languages.dictionary)
    lang_ids = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))
    keys = pa.array(word_ids.astype(np.int64) * n_langs + lang_ids).dictionary_encode()
    key_word_ids, key_lang_ids = np.divmod(keys.dictionary.to_numpy(), n_langs)
    space = pa.scalar(b" ", vocab.type)
    key_strings = pc.binary_join_element_wise(
        vocab.take(key_word_ids), lang_codes.take(key_lang_ids), space
    )

    is_delimiter = np.frombuffer(
        texts_to_bytes(rows["text"])[0].tobytes().translate(_IS_DELIMITER), bool
    )
    follows_boundary = np.zeros(len(word_ids) + 1, bool)
    follows_boundary[np.searchsorted(words.starts, np.flatnonzero(is_delimiter))] = True
    follows_boundary[words.bounds] = True
    key_indices = np.insert(
        keys.indices.to_numpy(), np.flatnonzero(follows_boundary), -1
    )
    sequence = pa.DictionaryArray.from_arrays(
        key_indices, key_strings, mask=key_indices < 0
    )
    lang_totals = zip(
        lang_codes.to_pylist(),
        np.bincount(lang_ids, minlength=n_langs).tolist(),
        strict=True,
    )
    return {
        **build_counted_block(_WORD_KEY_KIND, sequence),
        "languages": [list(lang_totals)],
    }


def _extend_phrases(
    tiling: Tiling | None,
    onward: Tiling,
    _: int,
    rows: pa.RecordBatch,
    answers: pa.Table,
) -> Columns:
    """Build a block of (n+1)-gram cells from frequent n-grams at consecutive positions."""
    keys = rows["key"]
    frequent_keys = answers["keys"].combine_chunks().flatten()
    if tiling:
        indices = pc.index_in(keys, frequent_keys)
    else:
        indices = pc.index_in(
            keys.dictionary, frequent_keys.cast(pa.large_binary())
        ).take(keys.indices)
    ranks = np.append(flatten_list_column(answers["ranks"])[0], -1)[
        indices.fill_null(-1).to_numpy()
    ]
    can_extend = np.append((ranks[:-1] >= 0) & (ranks[1:] >= 0), False)
    starts = np.flatnonzero(can_extend)
    last_word_ranks = (
        tiling.right(keys.take(starts + 1).to_numpy()) if tiling else ranks[starts + 1]
    )
    run_starts = np.flatnonzero(run_start_mask(starts - np.arange(len(starts))))
    cells = np.insert(onward.cells(ranks[starts], last_word_ranks), run_starts, -1)
    return build_counted_block(_PAIR_KEY_KIND, pa.array(cells, mask=cells < 0))


def _decode_phrases(
    ranked: DataFrame, levels: list[DataFrame], tiling: Tiling | None
) -> DataFrame:
    """Decode each ``key`` into ``lang`` and ``words``, using the previous levels as lookups."""
    if not tiling:
        return ranked.selectExpr(
            "rank",
            "count",
            "substring_index(string(key), ' ', 1) AS word",
            "string(substring(key, octet_length(word) + 2)) AS lang",
        ).selectExpr("rank", "count", "lang", "array(word) AS words")
    prefixes = levels[-1].selectExpr("rank AS beginning", "lang", "words")
    last_words = levels[0].selectExpr("rank AS ending", "words AS last")
    cells = ranked.selectExpr("rank", "count", *tiling.ranks_sql("key"))
    with_prefix = look_up(
        cells.toDF("rank", "count", "beginning", "ending"), prefixes, ["beginning"]
    )
    with_last_word = look_up(
        materialize(with_prefix, as_table=True), last_words, ["ending"]
    )
    return with_last_word.selectExpr(
        "rank", "count", "lang", "concat(words, last) AS words"
    )


def _count_words(words: pa.DictionaryArray) -> KeyCounts:
    return words.dictionary, np.bincount(words.indices.to_numpy())


def _merge_words(words: pa.Array, counts: np.ndarray) -> KeyCounts:
    encoded = words.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), counts).astype(
        np.int64
    )


def _count_pairs(cells: pa.Array, counts: np.ndarray | None = None) -> KeyCounts:
    distinct_cells, totals = count_cells(cells.to_numpy(), counts)
    return pa.array(distinct_cells), totals


def _tile_hashes(cells: pa.Array) -> np.ndarray:
    return mix64(mix64((cells.to_numpy() // TILE_CELLS).view(np.uint64)))


_WORD_KEY_KIND = KeyTypeSpec("binary", _count_words, _merge_words, hashes_of)
_PAIR_KEY_KIND = KeyTypeSpec("bigint", _count_pairs, _count_pairs, _tile_hashes)
