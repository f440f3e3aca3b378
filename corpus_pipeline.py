"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, sanitise, tokenize.

Each stage reads the previous stage's output, and all but the last preserve the input columns.
The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in other
columns, very long texts and extra columns pass through, except that the last stage overwrites
``token_ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip``. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.llm.decontamination import decontaminate
from twinfold.llm.near_duplicates import drop_near_duplicates
from twinfold.llm.pieces import encode_texts
from twinfold.llm.quality import filter_by_quality
from twinfold.llm.queries import load_piece_model, read_corpus_table
from twinfold.llm.sanitisation import sanitise
from twinfold.llm.secret_ledger import mask_secrets
from twinfold.session import (
    IntermediateTables,
    shuffles_released,
    new_intermediate_path,
    steps_released,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or outliers for their language and source."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and all rows with no words."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the ``benchmark`` table, and drop texts that lose all their words."""
    decontaminated = decontaminate(
        _stash_document(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_with_text(
        decontaminated.filter("n_hit = 0 OR n_hit < n_words"), "cleaned"
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers, quasi-identifiers and secrets without dropping any rows."""
    sanitised = sanitise(_stash_document(docs))
    return _restore_with_text(
        sanitised.withColumn("masked", mask_secrets(F.col("sanitised"))), "masked"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and token counts for each text, overwriting columns with the same names."""
    return encode_texts(docs, load_piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet.

    Each intermediate table is deleted once the next is written. Fails fast if the tokenizer is missing.
    """
    load_piece_model()
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_tables = IntermediateTables(spark)
    for _, stage in STAGES:
        with IntermediateTables(spark) as current_tables:
            output_path = new_intermediate_path(spark)
        with steps_released(spark), shuffles_released(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        previous_tables.release()
        docs = spark.read.parquet(output_path)
        previous_tables = current_tables
    return docs


def _stash_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct to avoid column name collisions."""
    return docs.select(F.struct("*").alias("document"), "text")


def _restore_with_text(df: DataFrame, text_column: str) -> DataFrame:
    """Unpack ``document``, replacing ``text`` and recomputing ``n_chars`` where the text changed."""
    n_chars = F.expr(
        f"if({text_column} <=> document.text, document.n_chars, length({text_column}))"
    )
    overrides = {"text": F.col(text_column), "n_chars": n_chars}
    column_names = df.schema["document"].dataType.names
    return df.select(
        [
            overrides.get(name, F.col("document")[name]).alias(name)
            for name in column_names
        ]
    )
