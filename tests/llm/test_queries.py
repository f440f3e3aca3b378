"""Integration tests for the report queries and the corpus pipeline on Parquet tables."""

from __future__ import annotations

import zlib
from uuid import uuid4

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import bag, f1_score
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_near_duplicate,
    create_df,
    huge_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold import session
from twinfold.llm import queries
from twinfold.session import materialize

REPORTS = [
    queries.quality_outliers,
    queries.language_model_scores,
    queries.jaccard_classes,
    queries.secret_findings,
    queries.personal_data,
    queries.toxicity_scores,
    queries.piece_tokens,
    queries.repeated_words,
    queries.benchmark_overlap,
    queries.repeated_bytes,
    queries.quality_scores,
]


def read(dataset, table, *columns):
    rows = pq.read_table(
        f"{dataset.path}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def rows(small):
    return read(small, "documents", "doc_id", "text")


def total_span_length(spans):
    return sum(end - start for start, end in spans)


def test_quality_outliers_match_low_quality_labels(spark, medium):
    actual = {
        row.doc_id: row
        for row in queries.quality_outliers(spark, medium.path).collect()
    }
    for doc_id, text in read(medium, "documents", "doc_id", "text"):
        assert actual[doc_id][1:6] == brute_force.text_statistics(text)
    labels = read(medium, "labels", "doc_id", "quality")
    labeled_rows = [(not quality, actual[doc_id]) for doc_id, quality in labels]
    assert (
        f1_score(
            (low_quality, not row.kept)
            for low_quality, row in labeled_rows
            if not row.base_failed
        )
        > 0.95
    )


def test_language_model_scores(spark, small, rows):
    actual = sorted(queries.language_model_scores(spark, small.path).collect())
    expected = brute_force.unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    for row, expected_row in zip(actual, sorted(expected), strict=True):
        assert row[:6] == pytest.approx(expected_row)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_jaccard_classes(spark, small, rows):
    expected = [row[:3] for row in brute_force.near_duplicates(rows)]
    assert bag(queries.jaccard_classes(spark, small.path)) == bag(expected)


@pytest.mark.parametrize(
    "query, find, kinds",
    [
        (queries.secret_findings, brute_force.secrets, ["assign", "access", "hex"]),
        (
            queries.personal_data,
            brute_force.identifiers,
            ["email", "ip", "card", "phone"],
        ),
    ],
)
def test_span_reports(spark, small, rows, query, find, kinds):
    actual = {row.doc_id: row for row in query(spark, small.path).collect()}
    for doc_id, text in rows:
        spans = find(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert actual[doc_id][:-1] == (doc_id, *counts, sha256(serialized_spans))
        assert actual[doc_id].spans.startswith(serialized_spans)


def test_toxicity_scores_on_held_out_labels(spark, medium):
    actual = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium.path).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in actual.items()
    )
    labeled_rows = [
        (toxic, actual[doc_id])
        for doc_id, toxic in read(medium, "labels", "doc_id", "toxic")
    ]
    assert (
        f1_score((toxic, row.predicted) for toxic, row in labeled_rows if row.held_out)
        > 0.75
    )


def test_piece_tokens(spark, small, rows):
    model = queries.load_piece_model()
    tokens_df = queries.piece_tokens(spark, small.path).select(
        "doc_id", "round_trip", "token_ids"
    )
    encodings = brute_force.viterbi_encode([text for _, text in rows], model)
    assert bag(tokens_df) == bag(
        (doc_id, True, token_ids) for (doc_id, _), token_ids in zip(rows, encodings)
    )


def test_repeated_words(spark, small, rows):
    assert bag(queries.repeated_words(spark, small.path)) == bag(
        (doc_id, n_words, total_span_length(spans), sha256(deduped_text))
        for doc_id, n_words, spans, deduped_text in brute_force.repeated_words(rows)
    )


def test_repeated_bytes(spark, small, rows):
    assert bag(queries.repeated_bytes(spark, small.path)) == bag(
        (doc_id, n_bytes, total_span_length(spans), len(spans), sha256(deduped_bytes))
        for doc_id, n_bytes, spans, deduped_bytes in brute_force.repeated_bytes(rows)
    )


def test_benchmark_overlap(spark, small, rows):
    expected = brute_force.contamination(
        rows, read(small, "benchmark", "item_id", "text")
    )
    assert bag(queries.benchmark_overlap(spark, small.path)) == bag(
        (doc_id, n_words, n_hit, len(items), sha256(",".join(items)), n_hit > 0)
        for doc_id, n_words, n_hit, _, items in expected
    )


def test_phrase_collocations(spark, medium):
    expected = brute_force.collocations(read(medium, "documents", "lang", "text"))
    assert expected and bag(queries.phrase_collocations(spark, medium.path)) == bag(
        expected
    )


def test_quality_scores_on_held_out_labels(spark, medium):
    actual = {
        row.doc_id: row for row in queries.quality_scores(spark, medium.path).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in actual.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in actual.values())
    labeled_rows = [
        (quality, actual[doc_id])
        for doc_id, quality in read(medium, "labels", "doc_id", "quality")
    ]
    assert (
        f1_score(
            (not quality, not row.predicted)
            for quality, row in labeled_rows
            if row.held_out
        )
        > 0.9
    )


def test_whitened_embeddings(spark, small, tmp_path):
    valid_rows = read(small, "embeddings", "vec_id", "embedding")
    valid_rows += [(-1, valid_rows[0][1]), (-2, [x + 1e-7 for x in valid_rows[0][1]])]
    invalid_rows = [
        (-3, None),
        (-4, [None] * 64),
        (-5, [np.nan] * 64),
        (-6, [np.inf] * 64),
    ]
    df = create_df(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())

    ids, vectors = zip(*sorted(valid_rows))
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(quantized, axis=0)
    deviations = np.sum((len(distinct) * quantized - distinct.sum(axis=0)) ** 2, axis=1)
    assert [row[:4] for row in actual] == [
        (vec_id, component, len(distinct), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for component in range(1, 17)
    ]
    eigvals, eigvecs = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    expected = ((quantized - distinct.mean(axis=0)) @ eigvecs / np.sqrt(eigvals))[
        :, :16
    ]
    whitened = np.array([row.whitened for row in actual]).reshape(-1, 16)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-8
    )
    assert [row.explained for row in actual[:16]] == pytest.approx(
        eigvals[:16] / eigvals.sum()
    )
    assert all(row.identity_error < 1e-12 for row in actual)


def test_whitened_embeddings_handles_empty_input(spark, tmp_path):
    df = create_df(spark, [], "vec_id bigint, embedding array<float>")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def garbled_dir(spark, tmp_path_factory):
    """Write two duplicate documents with deliberately invalid UTF-8 and a fake email address."""
    data_dir = tmp_path_factory.mktemp("garbled")
    text = generate_text(0, 60).encode() + b" \xff\xfe ann@example.org cut\xc3"
    docs_df = create_df(spark, [(1, text), (2, text)], "doc_id bigint, text binary")
    docs_df = docs_df.selectExpr(
        "doc_id", "string(text) AS text", "'en' AS lang", "'a' AS source"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.selectExpr("doc_id", "1 AS toxic", "1 AS quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    docs_df.selectExpr("1 AS item_id", "'ann' AS text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_reports_handle_invalid_utf8(spark, garbled_dir, query):
    assert sorted(row.doc_id for row in query(spark, garbled_dir).collect()) == [1, 2]


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_text("item", 60)
    clean_rows = [(n, generate_text(n, 100)) for n in range(30)]
    # The email address and password are fake test data.
    dirty_rows = [
        (40, generate_text(40, 100).replace(" ", "$$$ ")),
        (41, make_near_duplicate(clean_rows[0][1], 0, 1)),
        (42, f"{generate_text(42, 100)}. {benchmark_text}"),
        (43, benchmark_text),
        (44, f"{generate_text(44, 100)} ann@example.org"),
        (45, f"{generate_text(45, 100)} token=abc password: notreal42 end"),
    ]
    input_rows = [
        (*row, None, None, len(row[1] or ""))
        for row in clean_rows + dirty_rows + edge_case_rows()
    ]
    create_df(spark, [(1, benchmark_text)], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = with_conflicting_columns(create_df(spark, input_rows, DOCUMENT_SCHEMA))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), as_table=True)
        assert docs_df.dtypes == input_dtypes

    expected = [
        *clean_rows,
        (42, f"{generate_text(42, 100)}. "),
        (44, f"{generate_text(44, 100)} [EMAIL]"),
    ]
    expected.append((45, f"{generate_text(45, 100)} token=abc [SECRET] end"))
    expected += {row for row in edge_case_rows() if row[0] in (900, 2**63 - 2)}
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    assert bag(
        tokens_df.select("doc_id", "text", "n_chars", "spans", "round_trip")
    ) == bag((doc_id, text, len(text), "spans", True) for doc_id, text in expected)


@pytest.mark.parametrize(
    "name", ["near_duplicates", "decontamination", "personal_data", "tokens"]
)
def test_downstream_stages_preserve_null_and_empty_texts(spark, small, name):
    input_rows = [(None, None, None, None, None), (1, "", "en", "a", 0)]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_df(spark, input_rows, DOCUMENT_SCHEMA), small.path
    )
    assert bag(row[:5] for row in result_df.collect()) == bag(input_rows)


def test_pipeline_cleans_up_intermediate_tables_on_empty_input(
    spark, tmp_path, monkeypatch
):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], "item_id int, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    monkeypatch.setattr(
        session, "scratch_dir", lambda _, name: f"{tmp_path}/{name}-{uuid4().hex}"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list(tmp_path.glob("step-*"))) == 1


def test_pipeline_fails_fast_without_tokenizer(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(None, "unread")


def test_reports_handle_duplicate_texts_exceeding_slice_size(spark, tmp_path):
    # The email address and password are fake test data.
    text = f"{huge_text()}{' 0' * 30_000} ann@example.org password=notreal42"
    n_words = len(text.split())
    data_dir = str(tmp_path)
    create_df(spark, [(1, text), (2, text)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_df(spark, [(1, "0 ann example")], "item_id int, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    expected = {
        queries.jaccard_classes: ("component_id", [1, 1]),
        queries.secret_findings: ("n_assign", [1, 1]),
        queries.piece_tokens: ("round_trip", [True, True]),
        queries.repeated_words: ("n_removed", [0, n_words]),
        queries.benchmark_overlap: ("n_hit", [3, 3]),
        queries.repeated_bytes: ("n_removed", [0, len(text.encode())]),
    }
    for query, (column, values) in expected.items():
        assert bag(query(spark, data_dir).select("doc_id", column)) == bag(
            enumerate(values, 1)
        )
