"""Compute word frequencies over the documents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfold.operators.keyed import map_reduce
from twinfold.operators.words import (
    count_words,
    find_frequent_words,
    rank_words,
    build_top_words_document,
)
from twinfold.sources.store import TableStore
from twinfold.sources.tables import read_table, repartition_small_scan


def count_stored_words(
    spark: SparkSession,
    table: str,
    text: str = "document",
    store_dir: str | None = None,
) -> DataFrame:
    """Count and rank the words in column ``text`` of a store table, or of any table or view."""
    documents = (
        TableStore(spark, store_dir).read(table) if store_dir else spark.table(table)
    )
    return rank_words(count_words(documents, text))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every word in the documents with its count and rank, most frequent first."""
    return rank_words(count_words(_load_documents(spark, data_dir), "text"))


def top_words_json(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Return the most frequent words as a single JSON document, ordered by count."""
    return build_top_words_document(
        count_words(_load_documents(spark, data_dir), "text"), limit
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find words whose relative frequency reaches ``share``, without storing the full vocabulary."""
    return find_frequent_words(_load_documents(spark, data_dir), "text", share)


def map_reduce_word_count(
    spark: SparkSession, data_dir: str, num_reducers: int | None = None
) -> DataFrame:
    """Compute each word's count and document frequency with plain map and reduce functions."""
    return map_reduce(
        _load_documents(spark, data_dir),
        _map_words,
        "word string, doc_id bigint",
        _reduce_word_counts,
        "word string, occurrences bigint, n_documents bigint",
        num_reducers,
        merge={"occurrences": F.sum, "n_documents": F.sum},
        whole_values=True,
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def _map_words(doc_id: int, text: str | None) -> list[tuple[str, int]]:
    return [] if text is None else [(word, doc_id) for word in text.split(" ")]


def _reduce_word_counts(
    word: str, doc_ids: Iterator[int]
) -> Iterator[tuple[str, int, int]]:
    occurrences = 0
    n_documents = 0
    previous_doc_id = None
    for doc_id in doc_ids:
        occurrences += 1
        n_documents += doc_id != previous_doc_id
        previous_doc_id = doc_id
    yield word, occurrences, n_documents
