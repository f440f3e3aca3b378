"""Report queries that run each operator on a data directory, most returning one row per document.

Texts, spans and item lists are summarized as counts and SHA-256 digests, which are cheap to store
and easy to compare across runs. Call the operators directly to get the full texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.llm.collocations import top_collocations
from twinfold.llm.decontamination import decontaminate
from twinfold.llm.identifiers import IDENTIFIER_KINDS
from twinfold.llm.language_model import score_documents
from twinfold.llm.near_duplicates import near_duplicate_classes
from twinfold.llm.pieces import PieceModel, encode_texts
from twinfold.llm.quality import evaluate_quality
from twinfold.llm.quality_classifier import classify_quality
from twinfold.llm.repeated_bytes import remove_repeated_bytes
from twinfold.llm.repeated_words import remove_repeated_words
from twinfold.llm.sanitisation import sanitise
from twinfold.llm.secret_ledger import BASE_RULES, scan_secrets
from twinfold.llm.toxicity import score_toxicity, train_toxicity_model
from twinfold.llm.whitening import fit_whitening, identity_error, is_finite, whiten
from twinfold.session import materialize, scratch_dir, shuffles_released

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
# Embeddings are quantized to GRID_STEPS steps per unit and shifted far from zero by GRID_OFFSET.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the model from ``path``, defaulting to ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}."
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return PieceModel.load(path)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's statistics and whether it is an inlier for its language and source."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under models trained on 6/7 of the corpus."""
    scores_df = score_documents(_read_texts(spark, data_dir), _is_holdout(one_in=7))
    return scores_df.withColumnRenamed("unigram_score", "base_score")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return near_duplicate_classes(_read_texts(spark, data_dir))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate secrets in each text. Pass a persistent ``ledger_dir`` to scan incrementally."""
    findings_df = scan_secrets(
        _read_texts(spark, data_dir), ledger_dir or scratch_dir(spark, "ledger")
    )
    return _build_span_report(
        findings_df, "findings", [rule.kind for rule in BASE_RULES]
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal identifiers (PII) in each text, along with words that reveal them."""
    return _build_span_report(
        sanitise(_read_texts(spark, data_dir)), "spans", IDENTIFIER_KINDS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model trained on a 75% split of ``labels``."""
    docs = _read_texts(spark, data_dir)
    is_holdout = _is_holdout(one_in=4)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        "n_hits",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each text's token IDs and whether they decode back to the original text."""
    return encode_texts(
        _read_texts(spark, data_dir), load_piece_model(model_path)
    ).drop("text")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 50-word sequences that occur in an earlier document."""
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _removed_span_length(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's overlap with the ``benchmark`` table and the items it matches."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(_read_texts(spark, data_dir), benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 50-byte substrings that occur in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _removed_span_length(),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, ranked by association strength."""
    return top_collocations(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's quality with a classifier trained on a 75% split of ``labels``."""
    is_holdout = _is_holdout(one_in=4)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    return classify_quality(_read_texts(spark, data_dir), train_labels).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 16
) -> DataFrame:
    """Quantize each finite embedding and whiten it along the top principal components.

    The model is fitted on the distinct quantized vectors. ``deviation`` is a vector's squared
    distance from their mean, multiplied by n squared to make it an integer, or null on 64-bit
    overflow. ``identity_error`` is computed from the whitened vectors themselves.
    """
    quantize_expr = f"c -> try_add(floor({GRID_STEPS} * double(c)), {GRID_OFFSET})"
    vectors_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors_df = vectors_df.selectExpr(
        "vec_id", f"transform(embedding, {quantize_expr}) AS x"
    )
    with shuffles_released(spark):
        distinct_df = materialize(vectors_df.select("x").distinct(), as_table=True)
    model = fit_whitening(distinct_df, "x", n_components)
    valid_df = distinct_df.filter(is_finite("x") & (F.size("x") == len(model.mean)))
    dimension_totals = sorted(
        valid_df.select(F.posexplode("x"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in dimension_totals]).cast("array<bigint>")
    centered_expr = f"zip_with(x, sums, (x, total) -> try_subtract(try_multiply({model.n}L, x), total))"
    deviation_expr = f"aggregate({centered_expr}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    deviations_df = vectors_df.withColumn("sums", sums).selectExpr(
        "vec_id", "x", f"{deviation_expr} AS deviation"
    )
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        whiten(deviations_df, model, "x")
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            explained_variance[F.col("place")].alias("explained"),
            F.lit(identity_error(valid_df, model, "x")).alias("identity_error"),
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout(one_in: int) -> Column:
    return F.expr(f"crc32(string(doc_id)) % {one_in} <=> 2")


def _removed_span_length() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )


def _build_span_report(
    df: DataFrame, spans_col: str, base_kinds: Iterable[str]
) -> DataFrame:
    """Return a count per base kind, a digest of those spans and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
