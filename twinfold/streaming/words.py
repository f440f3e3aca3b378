"""Streaming word counts over documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twinfold.operators.words import count_words
from twinfold.sources.store import Change, TableStore, Upsert
from twinfold.streaming.batches import start_store_stream

WORD_COUNTS = "word_counts"


def maintain_word_counts(
    documents: DataFrame,
    store: TableStore,
    text_col: str = "text",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``word_counts`` table, upserting only the words present in each micro-batch."""

    def build_changes(updated_counts: DataFrame) -> dict[str, Change]:
        return {WORD_COUNTS: Upsert(updated_counts, ["word"])}

    counts = count_words(documents, text_col)
    return start_store_stream(
        counts, store, WORD_COUNTS, build_changes, "update", interval
    )
