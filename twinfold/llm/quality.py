"""Quality rules: reject texts whose statistics are outliers for their language and source.

Implemented entirely with SQL expressions. The texts are scanned once, and the estimates are then
refined on the materialized statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.llm.robust_covariance import chi_square_quantile, with_robust_distances
from twinfold.operators.skew import broadcast_if_small
from twinfold.session import materialize, materialize_with_count, shuffles_released

# Regex fragments for ASCII whitespace and for symbols common in markup and spam.
_SPACE = r"\x20\x09-\x0D"
_SYMBOL = "[#*$%&|<>]"

# Maps each variance-stabilized feature to its smallest meaningful spread. The last two are just
# wide enough to accept good texts, in which up to a third of the lines or words may repeat.
FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.16,
}


@dataclass(frozen=True)
class QualityRules:
    """Hard limits, grouping columns and outlier detection settings.

    ``support`` is the fraction of each group assumed to be inliers, and ``confidence`` is the
    fraction of a normally distributed group that would pass. Each group's estimate is shrunk toward
    the corpus-wide estimate with a weight of ``prior_texts`` texts. A single unusual text is
    therefore rejected, but a handful of similar ones establish their own baseline.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    by: Sequence[str] = ("lang", "source")
    support: float = 0.75
    confidence: float = 0.9999
    prior_texts: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, squared robust ``distance`` and ``kept`` flag.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated trigrams. A text that violates a hard limit is flagged ``base_failed``: it is rejected,
    has a null distance, and is excluded from the estimates.

    Null text is treated as empty, and a null language or source is a regular group value. Duplicate
    rows are each counted and get the same result, so a group of three or more identical texts is
    kept in full. Other columns are ignored, and empty input produces empty output. A very long text
    is processed as one row in the JVM, where sorting its trigrams needs a few hundred bytes of
    memory per word.
    """
    stats_df = _compute_text_statistics(
        docs.select(
            "doc_id",
            _content_hash(rules).alias("content_hash"),
            _population_hash(rules).alias("group"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
    )
    too_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features_df = materialize(stats_df, as_table=True).selectExpr(
        "*",
        f"n_words < {max(rules.min_words, 1)} OR {too_repetitive} AS base_failed",
        f"if(base_failed, NULL, array({', '.join(FEATURE_RESOLUTIONS)})) AS point",
    )
    with shuffles_released(docs.sparkSession):
        distances_df = with_robust_distances(
            features_df,
            list(FEATURE_RESOLUTIONS.values()),
            rules.support,
            rules.prior_texts,
        )
    is_inlier = F.col("distance") <= chi_square_quantile(
        rules.confidence, len(FEATURE_RESOLUTIONS)
    )
    return distances_df.drop("group", "point").withColumn(
        "kept", ~F.col("base_failed") & is_inlier
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected_df = (
        evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select("doc_id", "content_hash")
    )
    rejected_df = broadcast_if_small(*materialize_with_count(rejected_df.distinct()))
    keyed_df = docs.select(
        F.struct("*").alias("row"), _content_hash(rules).alias("own_hash")
    )
    join_condition = F.expr("own_hash = content_hash AND row.doc_id <=> doc_id")
    return keyed_df.join(rejected_df, join_condition, "left_anti").select("row.*")


def _population_hash(rules: QualityRules) -> Column:
    return F.xxhash64(F.to_json(F.struct(*rules.by)))


def _content_hash(rules: QualityRules) -> Column:
    return F.xxhash64("text", _population_hash(rules))


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its statistics. Trigrams are sorted to make duplicates adjacent."""

    def equals_trigram_at(index_expr: str) -> str:
        return " AND ".join(
            f"run.{field} = get(runs, {index_expr}).{field}" for field in "cba"
        )

    shifted_words = [
        f"slice(words, {start}, greatest(size(words) - 2, 0)) AS {name}"
        for start, name in enumerate("abc", 1)
    ]
    is_duplicate = f"{equals_trigram_at('i - 1')} OR {equals_trigram_at('i + 1')}"
    repeated_trigrams = f"filter(runs, (run, i) -> {is_duplicate})"
    repeated_positions = f"flatten(transform({repeated_trigrams}, run -> array(run.at, run.at + 1, run.at + 2)))"
    passthrough_cols = [name for name in docs.columns if name != "text"]
    return (
        docs.selectExpr(
            "*",
            f"split(text, r'[{_SPACE}]') AS parts",
            "array_remove(parts, '') AS words",
            f"filter(split(text, '\\n'), line -> line RLIKE r'[^{_SPACE}]') AS lines",
        )
        .selectExpr(
            "*", *shifted_words, "sequence(1, greatest(size(words) - 2, 1)) AS at"
        )
        .selectExpr("*", "sort_array(arrays_zip(a, b, c, at)) AS runs")
        .selectExpr(
            *passthrough_cols,
            "bigint(size(words)) AS n_words",
            "bigint(length(text) - size(parts) + 1) AS word_chars",
            f"bigint(regexp_count(text, r'{_SYMBOL}')) AS n_symbols",
            r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"bigint(size(array_distinct({repeated_positions}))) AS n_repeat_words",
        )
    )
