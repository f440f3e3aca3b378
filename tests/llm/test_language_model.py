from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import (
    create_df,
    huge_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm import language_model
from twinfold.llm.arrays import lengths_to_offsets
from twinfold.llm.blocks import deserialize_block
from twinfold.llm.hidden_markov import HiddenMarkovModel
from twinfold.llm.language_model import TrainingConfig, score_documents

SEQUENCES = [[0, 3, 1, 1, 2], [2], [3, 3, 0], [1, 0, 2, 3, 3]]
SMALL_CONFIG = TrainingConfig(n_states=4, n_iterations=3, segment_tokens=64)


@pytest.fixture(scope="module")
def model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3)
    )


def enumerate_state_paths(model, sequence):
    """Yield every hidden state path and its joint probability with ``sequence``."""
    for path in product(range(3), repeat=len(sequence)):
        transition_probs = [
            model.transition[state_pair] for state_pair in pairwise(path)
        ]
        yield path, model.initial[path[0]] * np.prod(transition_probs) * model.emission[
            path, sequence
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths(model):
    offsets = lengths_to_offsets(np.array([len(sequence) for sequence in SEQUENCES]))
    expected = [
        np.log10(sum(p for _, p in enumerate_state_paths(model, sequence)))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(np.concatenate(SEQUENCES), offsets) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("segment_tokens", [1, 7, 512])
def test_segmented_counts_match_unsegmented_forward_backward(model, segment_tokens):
    sequences = [
        np.random.default_rng(n).integers(4, size=n) for n in (1, 1300, 7, 512, 14, 513)
    ]
    expected = HiddenMarkovModel(*map(np.zeros_like, model))
    log_likelihoods = []
    for sequence in sequences:
        alphas, scales = [], []
        for symbol in sequence:
            alpha = alphas[-1] @ model.transition if alphas else model.initial
            scales.append(alpha @ model.emission[:, symbol])
            alphas.append(alpha * model.emission[:, symbol] / scales[-1])
        beta = np.ones(3)
        for t in reversed(range(len(sequence))):
            expected.emission[:, sequence[t]] += alphas[t] * beta
            expected.initial[:] += alphas[t] * beta * (t == 0)
            weighted_beta = model.emission[:, sequence[t]] * beta / scales[t]
            expected.transition[:] += (
                np.outer(alphas[t - 1], weighted_beta) * model.transition * (t > 0)
            )
            beta = model.transition @ weighted_beta
        log_likelihoods.append(np.log10(scales).sum())
    args = (
        np.concatenate(sequences),
        lengths_to_offsets(list(map(len, sequences))),
        segment_tokens,
    )
    assert model.log10_likelihoods(*args) == pytest.approx(log_likelihoods, rel=1e-10)
    for actual_counts, expected_counts in zip(model.expected_counts(*args), expected):
        assert actual_counts == pytest.approx(expected_counts, rel=1e-10)


def test_counts_aggregated_across_partitions_match_path_enumeration(
    spark, model, capsys
):
    end_probs = np.array([[0.1], [0.2], [0.3]])
    model = model._replace(
        emission=np.hstack([model.emission * (1 - end_probs), end_probs])
    )
    expected = HiddenMarkovModel(*map(np.zeros_like, model))
    for sequence in ([*words, 4] for words in SEQUENCES):
        likelihood = sum(p for _, p in enumerate_state_paths(model, sequence))
        for path, probability in enumerate_state_paths(model, sequence):
            expected.initial[path[0]] += probability / likelihood
            np.add.at(expected.emission, (path, sequence), probability / likelihood)
            for state_pair in pairwise(path):
                expected.transition[state_pair] += probability / likelihood
    rows = [(False, " ".join(map(str, sequence))) for sequence in SEQUENCES] + [
        (True, "0 1 2")
    ]
    corpus = language_model.encode(
        create_df(spark, rows, "held_out boolean, text string")
    )
    tokens = [b"0", b"1", b"2", b"3", language_model.END_TOKEN]
    emissions = [
        (tokens[symbol], state, p)
        for (state, symbol), p in np.ndenumerate(model.emission)
    ]
    emissions = create_df(spark, emissions, "term binary, state int, weight double")
    token_weights = language_model.init_token_weights(corpus, emissions, 3)
    initial_model = language_model.Model(
        model.initial, model.transition, token_weights, np.ones(3), np.zeros(3)
    )
    block_counts = language_model.compute_block_counts(
        corpus, initial_model, segment_tokens=2
    )
    block_counts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(block") == 1
    aggregated = language_model.aggregate_counts(corpus, block_counts, 3)
    actual = language_model.state_totals(aggregated, 3)._replace(
        emission=np.zeros((3, 5))
    )
    buckets = aggregated.join(
        corpus.buckets.select("bucket", "terms"), "bucket"
    ).toArrow()
    for terms, weights in zip(buckets["terms"], buckets["weights"].to_pylist()):
        symbols = list(map(tokens.index, deserialize_block(terms)["term"].to_pylist()))
        actual.emission.T[symbols] = np.frombuffer(weights, np.float32).reshape(-1, 3)
    for actual_counts, expected_counts in zip(actual, expected):
        assert actual_counts == pytest.approx(expected_counts, rel=1e-4)


def test_counts_are_exact_regardless_of_block_size(spark):
    rows = [*((n, generate_text(n, 5 * n)) for n in range(40)), *edge_case_rows()]
    docs = with_conflicting_columns(create_df(spark, rows))
    held_out = F.expr("doc_id BETWEEN 30 AND 901")
    expected = brute_force.unigram_scores(
        rows, lambda doc_id: 30 <= (doc_id or 0) <= 901
    )
    scores = []
    for block_bytes in (100_000, 300):
        result = score_documents(docs, held_out, SMALL_CONFIG, block_bytes).collect()
        assert bag(row[:5] for row in result) == bag(row[:5] for row in expected)
        assert sorted(row[5] for row in result) == pytest.approx(
            sorted(row[5] for row in expected)
        )
        scores.append(sorted(row.score for row in result))
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_single_state_hmm_matches_unigram_model(spark):
    docs = create_df(
        spark, [*((n, generate_text(n, 300)) for n in range(40)), (40, huge_text())]
    )
    config = TrainingConfig(n_states=1, n_iterations=1, prior_tokens=1e12)
    for row in score_documents(docs, F.expr("doc_id < 5"), config).collect():
        assert row.score == pytest.approx(row.unigram_score)


def test_hmm_learns_languages_and_outperforms_unigram_on_held_out_texts(spark):
    languages = [("ba", "ko", "mi"), ("zu", "ix", "ve")]
    rows = [(n, generate_text(n, 220, languages[n % 2])) for n in range(120)]
    mixed_text = " ".join(
        f"{a} {b}" for a, b in zip(rows[0][1].split(), rows[1][1].split())
    )
    result = score_documents(
        create_df(spark, [*rows, (-1, mixed_text)]), F.expr("doc_id < 20")
    ).collect()
    gains = {
        row.doc_id: (row.score - row.unigram_score) / row.n_tokens for row in result
    }
    assert min(gains[n] for n in range(20)) > 0.2 > 0 > gains[-1]


def test_hmm_learns_rare_words_in_large_vocabulary(spark):
    def make_text(language, word_ids):
        return " ".join(f"{language} {n:05d}{language}" for n in word_ids)

    rows = [(0, make_text("a", range(40_000))), (1, make_text("b", range(40_000)))]
    tail_ids = range(39_900, 40_000)
    rows += [
        (2, make_text("a", tail_ids)),
        (3, " ".join(f"a {n:05d}b" for n in tail_ids)),
    ]
    result = score_documents(
        create_df(spark, rows), F.expr("doc_id > 1"), TrainingConfig(2, n_iterations=2)
    )
    same_language, mixed_language = (
        result.filter("held_out").orderBy("doc_id").collect()
    )
    assert same_language.unigram_score == pytest.approx(mixed_language.unigram_score)
    assert same_language.score > mixed_language.score + len(tail_ids)


def test_handles_empty_training_set(spark):
    assert (
        score_documents(create_df(spark, []), F.lit(False), SMALL_CONFIG).collect()
        == []
    )
    [row] = score_documents(
        create_df(spark, [(1, "a b")]), F.lit(True), SMALL_CONFIG
    ).collect()
    assert tuple(row) == pytest.approx((1, True, 3, 0, 0, 0.0, 0.0))
