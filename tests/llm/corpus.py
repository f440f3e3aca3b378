"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

from pyspark.sql import functions as F

from twinfold.operators.frames import create_local_df

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
SYLLABLES = ("ba", "ko", "mi", "tur", "sen", "é", "la", "pri", "do", "nu")

# Column and field names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row block start end spans score kept group point distance computed n_words removed "
    "content_hash document token_ids findings blob_id size elements row.text"
).split()


def generate_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    vocabulary = [
        "".join(parts) for n in (1, 2, 3) for parts in product(syllables, repeat=n)
    ]
    weights = [1 / (rank + 10) for rank in range(len(vocabulary))]
    return " ".join(rng.choices(vocabulary, weights, k=n_words))


def make_near_duplicate(text, seed, n_edits):
    """Return a copy of ``text`` with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(50)}"
    return " ".join(words)


def edge_case_rows():
    """Return nulls, blanks, duplicate rows and ids, and non-ASCII, repetitive and very long texts."""
    duplicate_text = generate_text("twice", 80)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (None, duplicate_text),
        (None, None),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, generate_text("same id", 70)),
        (901, "Ünï CÖDE ΣΑΣ 😀 語 x \x00 ▁ " * 12),
        (902, "again " * 300),
        (903, "again " * 120),
        (904, "z" * 3000),
        (905, "z" * 2000 + "\x00" * 100),
        (2**63 - 2, generate_text("long", 30_000) + "\n" + duplicate_text),
    ]


@cache
def huge_text():
    """Return a text of over 2 MB, which exceeds a task's batch size."""
    return generate_text("huge", 400_000)


def create_df(spark, rows, schema=TEXT_SCHEMA):
    return create_local_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
