"""Pack texts of any length into blocks of bounded size.

A long text is split on whitespace into sections, and each section is padded with a margin of the
adjacent words. Every window that covers a word therefore fits entirely within that word's section.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.llm.blocks import PACKED_SCHEMA, Blocks, serialize_block
from twinfold.llm.texts import (
    arrow_schema,
    slice_batches,
    build_record_batch,
    texts_to_bytes,
)
from twinfold.session import materialize_with_metrics, shuffles_released

# Sections get odd block ids, so this predicate can filter any table with a ``block`` column.
IS_SECTION = "block % 2 = 1"

_SPACE = re.compile(rb"\s|\Z")
_WORD = re.compile(rb"\S+")


def build_sectioned_blocks(
    docs: DataFrame, margin: int, block_bytes: int
) -> tuple[Blocks, int]:
    """Return blocks of ``doc_id``, ``text`` and a unique ``row`` id, and the number of sections.

    A section is the only row in its block. It also has its ``section`` index and the number of
    words in each margin: ``n_before`` and ``n_after``.
    """
    schema = f"{PACKED_SCHEMA}, is_section boolean"
    batch_schema = arrow_schema(schema)

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches(batches, limit=block_bytes):
            is_long = len(texts_to_bytes(rows["text"])[0]) > block_bytes
            for block in (
                _split_into_sections(rows, margin, block_bytes) if is_long else [rows]
            ):
                columns = serialize_block(block, block["text"].nbytes)
                yield build_record_batch(
                    {**columns, "is_section": [is_long]}, batch_schema
                )

    texts = docs.selectExpr(
        "bigint(doc_id)", "string(text)", "monotonically_increasing_id()"
    )
    blocks = texts.toDF("doc_id", "text", "row").mapInArrow(pack_blocks, schema)
    block_id = F.expr("2 * monotonically_increasing_id() + int(is_section)")
    with shuffles_released(docs.sparkSession):
        table, metrics = materialize_with_metrics(
            blocks.withColumn("block", block_id),
            weight=F.sum("weight"),
            n_sections=F.count_if("is_section"),
        )
    return (
        Blocks(table.select("block", "payload"), metrics["weight"] or 0),
        metrics["n_sections"],
    )


def non_margin_slice(block: pa.RecordBatch, n_words: int) -> slice:
    """Return the slice of a block's ``n_words`` words that excludes its margins."""
    if "section" not in block.column_names:
        return slice(0, n_words)
    return slice(block["n_before"][0].as_py(), n_words - block["n_after"][0].as_py())


def _split_into_sections(
    row: pa.RecordBatch, margin: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    text = texts_to_bytes(row["text"])[0].tobytes()
    start, section, left_margin = 0, 0, []
    while start < len(text):
        end = _SPACE.search(text, start + block_bytes).start()
        right_margin = [word[0] for word in islice(_WORD.finditer(text, end), margin)]
        left_padded = b" ".join([*left_margin, text[start:end]])
        yield pa.record_batch(
            {
                "doc_id": row["doc_id"],
                "text": [b" ".join([left_padded, *right_margin])],
                "row": row["row"],
                "section": [section],
                "n_before": [len(left_margin)],
                "n_after": [len(right_margin)],
            }
        )
        start = end
        section = section + 1
        left_margin = left_padded.rsplit(None, margin)[-margin:]
