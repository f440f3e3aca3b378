"""Word frequencies. Text is tokenized on single spaces, with no normalization."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.functions.text import split_at_spaces
from twinfold.operators.ordering import with_preceding_total
from twinfold.operators.skew import broadcast_if_small
from twinfold.session import materialize, materialize_with_count

SKETCH_MERGE_PARTITIONS = 512


def explode_words(documents: DataFrame, text_col: str) -> DataFrame:
    return documents.select(F.explode(split_at_spaces(text_col)).alias("word"))


def count_words(documents: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Supports batch and streaming DataFrames."""
    return (
        explode_words(documents, text_col)
        .groupBy("word")
        .agg(F.expr("count(*) AS occurrences"))
    )


def rank_words(counts: DataFrame) -> DataFrame:
    """Sort word counts by descending frequency and add ``count_rank``. Ties share a rank.

    Ranks are computed from a histogram of the counts, which has at most sqrt(2N) rows for N words.
    """
    counts = materialize(counts)
    histogram, n_rows = materialize_with_count(counts.groupBy("occurrences").count())
    ranks = with_preceding_total(
        histogram, [F.desc("occurrences")], "count", "more_frequent"
    )
    return (
        counts.join(broadcast_if_small(ranks, n_rows), "occurrences")
        .selectExpr("word", "occurrences", "more_frequent + 1 AS count_rank")
        .orderBy(F.desc("occurrences"), "word")
    )


def build_top_words_document(counts: DataFrame, limit: int) -> DataFrame:
    """Return one row with the top ``limit`` ``words``, their ``counts``, and both as JSON."""
    return (
        counts.orderBy(F.desc("occurrences"), "word")
        .limit(limit)
        .selectExpr(
            "sort_array(collect_list(struct(-occurrences, word, occurrences))) AS top"
        )
        .selectExpr(
            "top.word AS words",
            "top.occurrences AS counts",
            "to_json(map('word_counts', map_from_arrays(top.word, top.occurrences))) AS response",
        )
    )


def find_frequent_words(documents: DataFrame, text_col: str, share: float) -> DataFrame:
    """Return every word with a relative frequency of at least ``share``, and none below half that.

    Each task keeps a fixed-size frequent-items sketch, so the vocabulary is never held in memory
    or shuffled. ``approx_occurrences`` overestimates by at most ``share / 4`` of the total count.
    """
    # A sketch tracking k items has an error of at most 3.5 * 0.75 / k of its input size.
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        explode_words(documents, text_col)
        .groupBy((F.spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("merger"))
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS sketch"),
            F.expr("count(*) AS n_words"),
        )
        # Without a grouping key, Spark fails when combining the sketches of an empty partition.
        .groupBy(F.lit("all"))
        .agg(F.expr(f"{top_k_sql} AS top"), F.expr("sum(n_words) AS n"))
        .selectExpr("inline(top)", "n")
        .filter(F.col("count") >= F.col("n") * (0.75 * share))
        .selectExpr("item AS word", "count AS approx_occurrences")
    )
