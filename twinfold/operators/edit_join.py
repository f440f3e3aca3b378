"""Edit-distance similarity join within groups of records.

Two strings within k edits share a subsequence obtained by deleting at most k characters from each.
Small groups are compared directly. In larger groups, each string is indexed under every possible
prefix of such a subsequence, and only strings in the same block are compared. Oversized blocks are
split again on the next characters. Distances are always computed on the full strings, and no pairs
are missed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.comparison import edit_distance_lower_bound_sql, char_bitmask
from twinfold.operators.copies import (
    expand_to_record_pairs,
    group_exact_duplicates,
    profile_self_pairs,
    select_representatives,
)
from twinfold.operators.pairing import pairs_within_blocks
from twinfold.operators.skew import broadcast_if_small, estimate_key_counts
from twinfold.session import materialize, materialize_with_count, get_shuffle_partitions

MAX_DIRECT_BLOCK_ROWS = 1_000

# Prefix characters added per split. Blocks still oversized after the last are compared in tiles.
_STEP_SIZES = (5, 3, 3, 4, 5, 8, 12)


def edit_distance_pairs(
    records: DataFrame,
    group_col: str,
    field: str,
    max_edits: int,
    max_block_rows: int = MAX_DIRECT_BLOCK_ROWS,
) -> DataFrame:
    """Return pairs ``id_a < id_b`` with their ``group_col`` and ``edit_distance`` on ``field``."""
    texts = records.select(
        "id", F.col(group_col).alias("scope"), F.col(field).alias("text")
    ).dropna()
    profiled = group_exact_duplicates(materialize(texts), ["scope", "text"])
    entries = _split_blocks(select_representatives(profiled), max_edits, max_block_rows)
    distance_sql = f"levenshtein(text_a, text_b, {max_edits})"
    bound_filter = (
        f"{edit_distance_lower_bound_sql('length', 'letters')} <= {max_edits}"
    )
    # Strings with the same prefix share all its blocks; only the one without deletions is needed.
    dedup_filter = "(beginning_a <> beginning_b OR beginning_a = 0)"
    join_condition = (
        f"id_a < id_b AND {dedup_filter} AND {bound_filter} AND {distance_sql} >= 0"
    )
    pair_cols = ["id_a", "id_b", "copies_a", "copies_b"]
    fuzzy_pairs = pairs_within_blocks(
        entries, ["block", "scope"], join_condition
    ).selectExpr(*pair_cols, "scope", f"{distance_sql} AS edit_distance")
    exact_pairs = profile_self_pairs(profiled).selectExpr(
        *pair_cols, "scope", "0 AS edit_distance"
    )
    pairs = expand_to_record_pairs(fuzzy_pairs.distinct().union(exact_pairs), profiled)
    return pairs.withColumnRenamed("scope", group_col)


def _split_blocks(texts: DataFrame, max_edits: int, max_block_rows: int) -> DataFrame:
    signatures = texts.withColumns(
        {"length": F.length("text"), "letters": char_bitmask("text")}
    )
    entries = materialize(signatures).selectExpr(
        "*", "xxhash64(scope) AS block", "0 AS skipped", "0L AS beginning"
    )
    columns = entries.columns
    small_blocks, prefix_len = [], 0
    for step in _STEP_SIZES:
        block_sizes = estimate_key_counts(entries, ["block"], max_block_rows)
        large_blocks, n_large = materialize_with_count(
            block_sizes.filter(f"count > {max_block_rows}")
        )
        if not n_large:
            break
        large_blocks = broadcast_if_small(large_blocks, n_large)
        small_blocks.append(
            entries.join(large_blocks, "block", "left_anti").select(*columns)
        )
        to_split = entries.join(large_blocks, "block", "left_semi")
        to_split = to_split.repartition(
            get_shuffle_partitions(texts.sparkSession), "id"
        )
        extended = _extend_subsequences(to_split, prefix_len, step, max_edits).select(
            *columns
        )
        entries = materialize(extended, as_table=True)
        prefix_len += step
    return reduce(DataFrame.union, small_blocks, entries)


def _extend_subsequences(
    entries: DataFrame, prefix_len: int, step: int, max_edits: int
) -> DataFrame:
    """Extend each subsequence by ``step`` characters, emitting every allowed deletion variant."""
    lookahead_sql = f"substring(text, {prefix_len} + skipped + 1, {step + max_edits})"
    entries = entries.selectExpr("*", f"{lookahead_sql} AS ahead", "0 AS cut")
    # Position ``step`` is past the characters being consumed, so it is a sentinel for no deletion.
    positions_sql = f"if(skipped < {max_edits}, sequence(cut, {step}), array({step}))"
    deletion_exprs = {
        "ahead": F.expr("concat(left(ahead, cut), substring(ahead, cut + 2))"),
        "skipped": F.expr(f"skipped + int(cut < {step})"),
    }
    for _ in range(max_edits):
        entries = (
            entries.withColumn("cut", F.expr(f"explode({positions_sql})"))
            .filter(f"cut = {step} OR cut < length(ahead)")
            .withColumns(deletion_exprs)
        )
    prefix_hash = F.expr(
        f"if(skipped = 0, 0, xxhash64(left(text, {prefix_len + step} + skipped)))"
    )
    block_key = F.expr(f"xxhash64(block, left(ahead, {step}))")
    return entries.withColumns({"block": block_key, "beginning": prefix_hash})
