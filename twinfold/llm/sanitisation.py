"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if it can be inferred from the surrounding words. Every
identifier in the corpus is treated as a protected entity c, and the disclosure risk of a term t is
PMI(c; t) / IC(c): their pointwise mutual information divided by the entity's information content.
The risk is 1 if the term only occurs together with the entity. Both quantities are estimated from
document frequencies (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", JASIST 2016).

An entity set (the ``circle`` column) is the set of texts that mention an entity. Hub texts, such as
directories and digests, belong to many entity sets, so each set is split into two subsets (the
``part`` column): hubs and non-hubs. Terms are counted once per distinct subset, which avoids
recounting a hub's terms for every entity it mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import to_list_array
from twinfold.llm.identifiers import PREFILTER_PATTERN, Span, find_identifiers
from twinfold.llm.texts import (
    NON_ALPHANUMERIC,
    Columns,
    add_columns,
    distinct_per_text,
    split_words,
)
from twinfold.llm.vocabulary import count_terms
from twinfold.operators.skew import look_up
from twinfold.session import (
    materialize,
    materialize_with_count,
    shuffles_released,
    steps_released,
)

GENERALISED_PREFIX_LENGTH = 3
GENERALISED, REMOVED = "generalised", "removed"

# A text in more entity sets than this is a hub. Affects performance only, not results.
HUB_MIN_ENTITY_SETS = 8

_PRIOR_DOCUMENTS = 0.5
_WORD_PATTERN = re.compile(f"[^{re.escape(NON_ALPHANUMERIC.decode())}]+")
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    near_words: int = 10,
) -> DataFrame:
    """Add a ``spans`` column locating personal data and a ``sanitised`` column with it redacted.

    Identifiers are replaced with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. In a text that
    contains one, any word with a disclosure risk of at least ``max_disclosure`` is generalised to
    its prefix plus ``*``, or removed if the prefix also reaches the threshold. This includes
    entities that appear in only one text. Because any rare word co-occurs with some entity by
    chance, stricter rules apply when fewer than ``min_support`` distinct texts contain both: the
    estimate is smoothed with a prior of half a document in which the word is uninformative, and the
    word must occur within ``near_words`` words of an identifier at least once in the text.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted
    by kind, then start. Overlapping spans are masked together using the first span's replacement.
    Null texts have no spans and stay null. Invalid UTF-8 bytes are replaced with U+FFFD. Duplicate
    rows count towards document frequency but not towards support. Other columns are preserved
    unless their names clash with the added ones, and empty input produces empty output. Each text
    is loaded in full by a single task, which needs tens of bytes of memory per input byte.
    """
    spark = docs.sparkSession
    wrapped = docs.drop("spans", "sanitised").select(F.struct("*").alias("row"))
    wrapped = wrapped.withColumn("text", _valid_utf8_text())
    is_candidate = F.col("text").rlike(PREFILTER_PATTERN)
    with shuffles_released(spark):
        mention_schema = f"{_SPANS_SCHEMA}, entities array<string>"
        mentions = add_columns(
            wrapped.filter(is_candidate), _extract_identifiers, mention_schema, "text"
        ).selectExpr(
            "row",
            "spans",
            "xxhash64(text) AS text_key",
            "transform(entities, entity -> xxhash64(entity)) AS entities",
        )
        mentions = materialize(mentions, as_table=True)
        with steps_released(spark):
            risky_terms = materialize(
                _find_risky_terms(wrapped, mentions, max_disclosure, min_support)
            )
    redacted = add_columns(
        look_up(mentions, risky_terms, ["text_key"]).withColumn(
            "text", _valid_utf8_text()
        ),
        partial(_redact_batch, near_words),
        f"{_SPANS_SCHEMA}, sanitised string",
        "text",
        "spans",
        "risky",
        "risky_if_near",
    )
    unchanged = wrapped.filter(~is_candidate.eqNullSafe(True)).select(
        "row.*", F.array(), "text"
    )
    return redacted.select("row.*", "spans", "sanitised").union(unchanged)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8("row.text")


def _find_risky_terms(
    docs: DataFrame, mentions: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return, per ``text_key``, the terms that reach ``max_disclosure`` for any of its entities.

    Terms supported by at least ``min_support`` texts go in ``risky``, others in ``risky_if_near``.
    """
    n_docs = docs.count()
    inverse_frequency = f"({n_docs}D / n_with_entity)"

    def disclosure_predicate(prior: float, n_with_both: str = "n_with_both") -> str:
        lift = f"({inverse_frequency} * {n_with_both} + {prior}D) / (count + {prior}D)"
        return f"try_divide(ln({lift}), ln({inverse_frequency})) >= {max_disclosure}D"

    entity_sets, members = _build_entity_sets(mentions, n_docs)
    # Prune with an upper bound: a term's risk is highest if it occurs in every text of the most
    # frequent entity. Most terms stay below the threshold even then.
    text_stats = members.groupBy("text_key", "n_copies").agg(
        F.max("n_with_entity").alias("n_with_entity"),
        F.collect_set("part").alias("parts"),
    )
    texts = mentions.select(
        "text_key", _valid_utf8_text().alias("text")
    ).dropDuplicates(["text_key"])
    terms = add_columns(
        texts.join(text_stats, "text_key"),
        _build_term_lists,
        "terms array<string>",
        "text",
    )
    terms = materialize(terms.drop("text"), as_table=True)
    candidates = terms.selectExpr("* EXCEPT (terms, parts)", "explode(terms) AS term")
    candidates = look_up(
        candidates, count_terms(docs, _document_frequencies), ["term"], "inner"
    )
    candidates = candidates.filter(
        f"count <= {n_docs}D / pow({inverse_frequency}, {max_disclosure}D) * (1 + 1e-9)"
    )
    candidates = materialize(
        candidates.join(terms.select("text_key", "parts"), "text_key").selectExpr(
            "text_key", "n_copies", "term", "count", "explode(parts) AS part"
        ),
        as_table=True,
    )
    counts = candidates.groupBy("part", "term", "count").agg(
        F.expr("count(*) AS n_texts"), F.expr("sum(n_copies) AS n_with_both")
    )
    risk_flags = (
        _count_terms_per_entity_set(materialize(counts, as_table=True), entity_sets)
        .filter(disclosure_predicate(0))
        .groupBy("part", "term")
        .agg(
            F.expr(f"any(n_texts >= {min_support}) AS supported"),
            F.expr(f"any({disclosure_predicate(_PRIOR_DOCUMENTS)}) AS if_near"),
        )
        .filter("supported OR if_near")
    )
    flagged_terms = look_up(
        candidates, materialize(risk_flags, as_table=True), ["part", "term"], "inner"
    )
    return flagged_terms.groupBy("text_key").agg(
        F.expr("collect_set(term) FILTER (WHERE supported) AS risky"),
        F.expr("collect_set(term) FILTER (WHERE NOT supported) AS risky_if_near"),
    )


def _build_entity_sets(mentions: DataFrame, n_docs: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct entity sets and the member texts of each subset (``part``).

    Each entity set has a ``hubs`` and an ``others`` subset. A set of texts is identified by the XOR
    of its text keys. Entities that occur in every document carry no information and are excluded.
    """
    text_entities = materialize(
        mentions.selectExpr("text_key", "explode(entities) AS entity")
        .groupBy("text_key", "entity")
        .agg(F.expr("count(*) AS n_copies"))
    )
    entity_stats = text_entities.groupBy("entity").agg(
        F.expr("bit_xor(text_key) AS circle"), F.expr("sum(n_copies) AS n_with_entity")
    )
    members = look_up(
        text_entities,
        entity_stats.filter(f"n_with_entity < {n_docs}"),
        ["entity"],
        "inner",
    )
    members, n_members = materialize_with_count(members.drop("entity").distinct())
    hub_flags = members.groupBy("text_key").agg(
        F.expr(f"count(*) > {HUB_MIN_ENTITY_SETS} AS is_hub")
    )
    members = materialize(look_up(members, hub_flags, ["text_key"], counted=n_members))
    entity_sets = materialize(
        members.groupBy("circle", "n_with_entity").agg(
            F.expr("bit_xor(text_key) FILTER (WHERE is_hub) AS hubs"),
            F.expr("bit_xor(text_key) FILTER (WHERE NOT is_hub) AS others"),
        )
    )
    subset_members = look_up(
        members, entity_sets.drop("n_with_entity"), ["circle"], counted=n_members
    )
    return entity_sets, subset_members.withColumn(
        "part", F.expr("if(is_hub, hubs, others)")
    )


def _count_terms_per_entity_set(counts: DataFrame, entity_sets: DataFrame) -> DataFrame:
    """Roll up per-``part`` term counts to the entity sets where a term's risk can be highest.

    If a term occurs in both subsets of an entity set, its counts are summed. The count from one
    subset is a lower bound, and a hub subset has the same count in every set that contains it. The
    highest frequency at which a term is still risky is convex in the log of the entity's inverse
    frequency, so only a hub subset's least and most frequent entities need to be checked.
    """
    non_hub_counts = counts.join(
        entity_sets.withColumnRenamed("others", "part"), "part"
    )
    frequency_bounds = entity_sets.groupBy(F.col("hubs").alias("part")).agg(
        F.expr("array(min(n_with_entity), max(n_with_entity)) AS extremes")
    )
    hub_counts = counts.join(frequency_bounds, "part")
    hub_lookup = hub_counts.selectExpr(
        "part AS hubs", "term", "struct(n_texts, n_with_both) AS more"
    )
    combined_counts = look_up(
        non_hub_counts.filter("hubs IS NOT NULL"), hub_lookup, ["hubs", "term"], "inner"
    )
    combined_counts = combined_counts.withColumns(
        {name: F.expr(f"{name} + more.{name}") for name in ("n_texts", "n_with_both")}
    )
    count_dfs = (
        non_hub_counts,
        combined_counts.withColumn("part", F.expr("explode(array(part, hubs))")),
        hub_counts.withColumn("n_with_entity", F.explode("extremes")),
    )
    columns = [*counts.columns, "n_with_entity"]
    return reduce(DataFrame.union, (df.select(*columns) for df in count_dfs))


def _extract_identifiers(rows: pa.RecordBatch) -> Columns:
    matches_per_text = [
        list(find_identifiers(text)) for text in rows["text"].to_pylist()
    ]
    return {
        "spans": [[span for span, _ in matches] for matches in matches_per_text],
        "entities": [
            sorted({entity for _, entity in matches}) for matches in matches_per_text
        ],
    }


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode each text's distinct words and their generalised forms.

    Return the term ids, the per-text offsets into them, and the vocabulary.
    """
    words = split_words(texts, NON_ALPHANUMERIC, lower=True)
    word_ids, vocabulary = words.numbered()
    vocabulary = vocabulary.cast(pa.string())
    prefixes = pc.utf8_slice_codeunits(
        vocabulary, 0, GENERALISED_PREFIX_LENGTH
    ).dictionary_encode()
    prefix_ids = len(vocabulary) + prefixes.indices.to_numpy()[word_ids]
    term_ids, offsets = distinct_per_text(
        np.column_stack([word_ids, prefix_ids]).ravel(), 2 * words.bounds
    )
    generalised_terms = pc.binary_join_element_wise(prefixes.dictionary, "*", "")
    return term_ids, offsets, pa.concat_arrays([vocabulary, generalised_terms])


def _document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    term_ids, _, vocabulary = _extract_terms(texts)
    return vocabulary, np.bincount(term_ids)


def _build_term_lists(rows: pa.RecordBatch) -> Columns:
    term_ids, offsets, vocabulary = _extract_terms(rows["text"])
    return {"terms": to_list_array(offsets, vocabulary.take(term_ids))}


def _redact_batch(near_words: int, rows: pa.RecordBatch) -> Columns:
    all_spans, texts = [], []
    for row in rows.to_pylist():
        spans = [Span(**span) for span in row["spans"]]
        if row["risky"] or row["risky_if_near"]:
            term_sets = set(row["risky"]), set(row["risky_if_near"])
            spans += sorted(
                _find_risky_spans(row["text"], spans, *term_sets, near_words)
            )
        all_spans.append(spans)
        texts.append("".join(_mask_spans(row["text"], spans)))
    return {"spans": all_spans, "sanitised": texts}


def _generalise_word(word: str) -> str:
    return word[:GENERALISED_PREFIX_LENGTH] + "*"


def _find_risky_spans(
    text: str,
    identifiers: Sequence[Span],
    risky: set[str],
    risky_if_near: set[str],
    near_words: int,
) -> Iterator[Span]:
    identifier_mask = np.zeros(len(text), bool)
    for span in identifiers:
        identifier_mask[span.start : span.end] = True
    matches = _WORD_PATTERN.finditer(text.encode().lower().decode())
    words = [
        match
        for match in matches
        if not identifier_mask[match.start() : match.end()].any()
    ]
    positions = np.searchsorted(
        [word.start() for word in words], [span.start for span in identifiers]
    )
    nearby_terms = {
        word[0]
        for pos in positions
        for word in words[max(pos - near_words, 0) : pos + near_words]
    }
    to_redact = risky | (risky_if_near & nearby_terms)
    all_risky = risky | risky_if_near
    for match in words:
        word = match[0]
        if word in to_redact:
            can_generalise = (
                len(word) > GENERALISED_PREFIX_LENGTH
                and _generalise_word(word) not in all_risky
            )
            yield Span(GENERALISED if can_generalise else REMOVED, *match.span())


def _mask_spans(text: str, spans: Iterable[Span]) -> Iterator[str]:
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            yield text[cursor:start]
            yield (
                _generalise_word(text[start:end])
                if kind == GENERALISED
                else f"[{kind.upper()}]"
            )
        cursor = max(cursor, end)
    yield text[cursor:]
