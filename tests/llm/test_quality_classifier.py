from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import bag, f1_score
from tests.llm.corpus import (
    create_df,
    huge_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm.network import Network, fit_temperature, sigmoid, train_network
from twinfold.llm.quality_classifier import classify_quality
from twinfold.llm.random_indexing import (
    PRIOR_WORDS,
    VECTOR_NORM,
    IndexingConfig,
    train_word_vectors,
    pool_documents,
)
from twinfold.llm.texts import hashes_of

LABEL_SCHEMA = "doc_id bigint, quality int"
TOKEN_PATTERN = (
    r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+|[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x7F]+"
)


def reference_pooling(train_rows, rows, config):
    n_dims, window = config.dimensions, config.window

    def tokenize(text):
        tokens = (token.encode() for token in re.findall(TOKEN_PATTERN, text or ""))
        return [token[:1].lower() + token[1:] for token in tokens]

    contexts = defaultdict(lambda: np.zeros(n_dims))
    for tokens in (tokenize(text) for _, text in train_rows):
        index_vectors = np.zeros((len(tokens), n_dims))
        slots = config.index_slots(hashes_of(pa.array(tokens, pa.binary())))
        for index_vector, token_slots in zip(index_vectors, slots):
            for slot in token_slots:
                index_vector[slot % n_dims] += 1 if slot < n_dims else -1
        for i, token in enumerate(tokens):
            contexts[token] += index_vectors[max(i - window, 0) : i + window + 1].sum(
                axis=0
            )

    def sum_vectors(tokens):
        scaled = (
            VECTOR_NORM * contexts[t] / max(np.linalg.norm(contexts[t]), 1)
            for t in tokens
        )
        return sum(map(np.rint, scaled), np.zeros(n_dims))

    for doc_id, text in rows:
        tokens = tokenize(text)
        sums = np.append(sum_vectors(tokens), sum_vectors(set(tokens)))
        yield doc_id, len(tokens), (
            sums / (VECTOR_NORM * (len(tokens) + PRIOR_WORDS))
        ).tolist()


@pytest.mark.parametrize(
    "indexing",
    [
        IndexingConfig(),
        IndexingConfig(16, 1, max_common=50, block_bytes=40_000),
        IndexingConfig(max_common=1),
    ],
    ids=["all broadcast", "small blocks", "none broadcast"],
)
def test_pooled_vectors_match_reference(spark, indexing):
    corpus = [
        *((n, f"{generate_text(n, 40)}!! It's A|B") for n in range(30)),
        *edge_case_rows(),
    ]
    rows = [*corpus, (7, "unseen words, ba ko")]
    word_vectors = train_word_vectors(create_df(spark, corpus), indexing)
    pooled_df = pool_documents(
        with_conflicting_columns(create_df(spark, rows)), word_vectors
    )
    assert bag(pooled_df) == bag(reference_pooling(corpus, rows, indexing))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(rng.normal(size=shape) for shape in [(3, 4), 4, 4, 1]))
    inputs = rng.normal(size=(9, 3))
    targets = rng.random(9)

    def compute_loss():
        logits = network.logits(inputs)
        penalty = 0.05 * (np.sum(network.hidden**2) + np.sum(network.output**2))
        return np.mean(np.logaddexp(0, logits) - targets * logits) + penalty

    for param, grad in zip(network, network.gradient(inputs, targets, decay=0.1)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_hidden_layer_learns_xor():
    inputs = np.random.default_rng(0).normal(50, 3, (2000, 2))
    labels = (inputs[:, 0] > 50) ^ (inputs[:, 1] > 50)
    network = train_network(
        inputs[:1500], labels[:1500], n_hidden=16, n_steps=500, decay=1e-4
    )
    assert np.mean((network.logits(inputs[1500:]) > 0) == labels[1500:]) > 0.95


@pytest.mark.parametrize("temperature", [0.4, 3.0])
def test_temperature_scaling_corrects_over_and_underconfidence(temperature):
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 50_000)
    labels = rng.random(50_000) < sigmoid(true_logits)
    actual = fit_temperature(temperature * true_logits, labels)
    assert actual == pytest.approx(temperature, rel=0.03)


def test_detects_unseen_low_quality_documents(spark):
    def make_text(n):
        # Synthetic low-quality text: prose that is symbol-heavy, uppercased or repetitive.
        prose = generate_text(n, 60 + n % 90)
        low_quality = (
            prose.replace(" ", " ### "),
            prose.upper(),
            " ".join([generate_text(n, 6)] * 20),
        )
        return prose if n % 4 else low_quality[n % 3]

    rows = [
        *((n, make_text(n)) for n in range(1000, 1800)),
        *edge_case_rows(),
        (1, huge_text()),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(1000, 1600)]
    labels += [(None, 1), (1001, None), (1000, 1), (5, 0), (900, 1)]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = classify_quality(docs_df, create_df(spark, labels, LABEL_SCHEMA)).collect()
    assert bag(row[:1] for row in actual) == bag(row[:1] for row in rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if not row.n_words}) == 1
    unseen_rows = [row for row in actual if row.doc_id in range(1600, 1800)]
    assert (
        f1_score((row.doc_id % 4 == 0, row.score < 0.7) for row in unseen_rows) > 0.95
    )


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = create_df(spark, [], LABEL_SCHEMA)
    scores_df = classify_quality(
        create_df(spark, [(1, "a b"), (2, None)]), empty_labels_df
    )
    assert bag(scores_df) == bag([(1, 2, 0.5), (2, 0, 0.5)])
    assert classify_quality(create_df(spark, []), empty_labels_df).collect() == []
