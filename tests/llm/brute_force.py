"""Pure-Python reference implementations of the corpus operators, on (doc_id, text) rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from functools import cache
from itertools import combinations

from tests.helpers import components
from twinfold.llm.identifiers import find_identifiers


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(tokens, length):
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def sha256(value):
    return hashlib.sha256(
        value if isinstance(value, bytes) else value.encode()
    ).hexdigest()


def text_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def unigram_scores(rows, is_held_out):
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, add-one log10 probability) per row."""
    tokenized = [[*words(ascii_lower(text)), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if not is_held_out(doc_id)
        for token in tokens
    )
    n_train_tokens = counts.total()
    denominator = n_train_tokens + len(counts) + 1
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            n_train_tokens,
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]


def near_duplicates(rows, shingle_words=5, threshold_percent=75):
    """Return (doc_id, n_shingles, component_id, n_links) per row, using all-pairs Jaccard similarity."""
    tokenized = [tuple(words(ascii_lower(text))) for _, text in rows]
    shingles = [
        (
            set(sliding_windows(tokens, min(shingle_words, len(tokens))))
            if tokens
            else set()
        )
        for tokens in tokenized
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingles), 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]
    component = components(range(len(rows)), edges)
    min_doc_ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            min_doc_ids[component[i]] = min(
                doc_id, min_doc_ids.get(component[i], doc_id)
            )
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[i]), min_doc_ids.get(component[i]), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def find_repeats(rows, tokenize, length):
    """Remove n-grams that also occur in a document with a smaller id.

    Returns (doc_id, token count, removed spans, remaining tokens) per row.
    """
    ranked = [
        (math.inf if doc_id is None else doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, tokens in sorted(ranked, key=lambda row: -row[0]):
        min_rank.update(dict.fromkeys(sliding_windows(tokens, length), rank))
    results = []
    for (doc_id, _), (rank, tokens) in zip(rows, ranked):
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(tokens, length))
            if min_rank[ngram] < rank
        ]
        removed = {pos for start in starts for pos in range(start, start + length)}
        remaining = [token for pos, token in enumerate(tokens) if pos not in removed]
        results.append((doc_id, len(tokens), positions_to_spans(removed), remaining))
    return results


def repeated_words(rows, length=50):
    results = find_repeats(rows, lambda text: tuple(words(text)), length)
    return [(*row[:3], " ".join(row[3])) for row in results]


def repeated_bytes(rows, length=50):
    results = find_repeats(rows, lambda text: (text or "").encode(), length)
    return [(*row[:3], bytes(row[3])) for row in results]


def positions_to_spans(positions):
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def contamination(rows, benchmark_items, length=10):
    """Return (doc_id, n_words, n_hit, removed word spans, matched item ids) per row."""
    ngram_index = {}
    for item_id, text in benchmark_items:
        tokens = tuple(split_words(text))
        for ngram in (
            sliding_windows(tokens, min(length, len(tokens))) if tokens else []
        ):
            ngram_index.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    sizes, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        tokens = tuple(split_words(text))
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                positions_to_spans(hit_positions),
                sorted(item_ids),
            )
        )
    return results


def secrets(text):
    assignment = (
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def identifiers(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card(value):
        reversed_digits = extract_digits(value)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            16 <= len(reversed_digits) <= 19
            and sum(reversed_digits[::2] + doubled) % 10 == 0
        )

    def is_ip(value):
        return all(float(octet) <= 255 for octet in value.split("."))

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collocations(rows, min_count=30, limit=2000):
    """Return the top collocations in (lang, text) rows as (lang, rank, phrase, a, l, r, n, score)."""
    counts, token_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            token_totals[lang] += len(tokens)
            counts.update(
                (lang, ngram)
                for length in (1, 2, 3, 4)
                for ngram in sliding_windows(tokens, length)
            )
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    subsumed = {
        (lang, subphrase)
        for (lang, phrase), count in candidates.items()
        for length in range(2, len(phrase))
        for subphrase in sliding_windows(phrase, length)
        if 100 * count >= 80 * counts[lang, subphrase]
    }
    scored = {lang: [] for lang in token_totals}
    for lang, phrase in candidates.keys() - subsumed:
        count = counts[lang, phrase]
        splits = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        weakest_split = min(splits, key=lambda split: 2_000_000 * count // sum(split))
        scored[lang].append(
            (
                " ".join(phrase),
                count,
                *weakest_split,
                token_totals[lang],
                2_000_000 * count // sum(weakest_split),
            )
        )
    for lang_rows in scored.values():
        lang_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [
        (lang, rank, *row)
        for lang in scored
        for rank, row in enumerate(scored[lang][:limit], 1)
    ]


def find_pii_spans(rows, threshold):
    """Return (doc_id, PII spans) per row, scoring the disclosure risk of every entity-term pair."""
    docs = []
    for _, text in rows:
        tokens = split_words(text)
        terms = {*tokens, *(f"{word[:3]}*" for word in tokens)}
        docs.append((text, terms, {entity for _, entity in find_identifiers(text)}))
    doc_freq = Counter(term for _, terms, _ in docs for term in terms)
    n_docs = len(rows)
    results = []
    for (doc_id, text), (_, terms, entities) in zip(rows, docs):
        mask_always, mask_if_nearby, spans = set(), set(), identifiers(text)
        for entity in entities:
            entity_docs = [doc for doc in docs if entity in doc[2]]
            for term in terms if len(entity_docs) < n_docs else ():
                cooccurrences = [doc[0] for doc in entity_docs if term in doc[1]]
                prior = 0 if len(set(cooccurrences)) > 1 else 0.5
                lift = (n_docs / len(entity_docs) * len(cooccurrences) + prior) / (
                    doc_freq[term] + prior
                )
                if math.log(lift) / math.log(n_docs / len(entity_docs)) >= threshold:
                    (mask_if_nearby if prior else mask_always).add(term)
        matches = re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        candidates = [
            m
            for m in matches
            if not any(m.start() < end and start < m.end() for _, start, end in spans)
        ]
        span_positions = [
            sum(match.start() < start for match in candidates) for _, start, _ in spans
        ]
        nearby_words = {
            match[0]
            for pos in span_positions
            for match in candidates[max(pos - 10, 0) : pos + 10]
        }
        masked_terms, disclosing_terms = (
            mask_always | mask_if_nearby & nearby_words,
            mask_always | mask_if_nearby,
        )
        term_spans = [
            (
                (
                    "removed"
                    if len(m[0]) <= 3 or f"{m[0][:3]}*" in disclosing_terms
                    else "generalised"
                ),
                *m.span(),
            )
            for m in candidates
            if m[0] in masked_terms
        ]
        results.append((doc_id, spans + sorted(term_spans)))
    return results


def viterbi_encode(texts, model):
    """Encode each text as token ids with the Viterbi algorithm, breaking ties by longest last piece."""
    indexed_pieces = enumerate(model.surfaces.to_pylist())
    byte_ids = model.byte_ids.tolist()
    vocab = {
        piece.decode(): piece_id
        for piece_id, piece in indexed_pieces
        if piece_id > max(byte_ids)
    }

    @cache
    def find_best_path(word):
        if not word:
            return 0.0, []
        candidates = [
            (
                find_best_path(word[:split])[0] + model.scores[vocab[word[split:]]],
                split,
                [vocab[word[split:]]],
            )
            for split in range(len(word))
            if word[split:] in vocab
        ]
        if word[-1] not in vocab:
            fallback_ids = [byte_ids[byte] for byte in word[-1].encode()]
            candidates.append(
                (
                    find_best_path(word[:-1])[0] + model.unknown_score,
                    len(word) - 1,
                    fallback_ids,
                )
            )
        score, split, suffix_ids = max(
            candidates, key=lambda candidate: (round(candidate[0], 9), -candidate[1])
        )
        return score, find_best_path(word[:split])[1] + suffix_ids

    pretokenized = (re.findall(" +[^ ]*", f" {text}") if text else [] for text in texts)
    return [
        [piece_id for word in text_words for piece_id in find_best_path(word)[1]]
        for text_words in pretokenized
    ]
