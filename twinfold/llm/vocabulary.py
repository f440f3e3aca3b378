"""Exact term counts over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.texts import arrow_schema, slice_batches, build_record_batch

_COUNTS_SCHEMA = "term string, count bigint"
_MAX_TERMS_IN_MEMORY = 1_000_000


def count_terms(
    docs: DataFrame, count_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
) -> DataFrame:
    """Return the total ``count`` per ``term``, applying ``count_fn`` to each batch of ``text``."""
    schema = arrow_schema(_COUNTS_SCHEMA)

    def merge_counts(batch_counts: list[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
        terms, counts = zip(*batch_counts, strict=True)
        encoded = pa.concat_arrays(terms).dictionary_encode()
        totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
        return build_record_batch(
            {"term": encoded.dictionary, "count": totals.astype(np.int64)}, schema
        )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = []
        for batch in slice_batches(batches):
            batch_counts.append(count_fn(batch["text"]))
            if sum(len(terms) for terms, _ in batch_counts) > _MAX_TERMS_IN_MEMORY:
                yield merge_counts(batch_counts)
                batch_counts = []
        if batch_counts:
            yield merge_counts(batch_counts)

    partial_counts = docs.select("text").mapInArrow(count_partition, _COUNTS_SCHEMA)
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
