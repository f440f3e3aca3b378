from __future__ import annotations

import random

import numpy as np
import pytest

from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    create_df,
    huge_text,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from twinfold.llm import robust_covariance
from twinfold.llm.quality import evaluate_quality, filter_by_quality
from twinfold.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_cdf,
    with_robust_distances,
)


def reference_mcd_fit(points, resolution, support=0.75):
    """Fit the MCD mean and covariance with C-steps, starting from the points nearest the median."""
    distances = np.abs(points - np.median(points, axis=0)).sum(axis=1)
    for _ in range(50):
        inliers = points[np.argsort(distances)[: int(np.ceil(support * len(points)))]]
        covariance = np.cov(inliers.T, bias=True) + resolution**2 * np.eye(2)
        centered = points - inliers.mean(axis=0)
        distances = np.sum(centered @ np.linalg.inv(covariance) * centered, axis=1)
    return inliers.mean(axis=0), covariance


def reference_distances(
    points, resolution, pooled_fit=None, prior_points=0, support=0.75
):
    mean, covariance = reference_mcd_fit(points, resolution)
    if prior_points:
        weight, (pooled_mean, pooled_cov) = (
            len(points) / (len(points) + prior_points),
            pooled_fit,
        )
        between_cov = weight * np.outer(mean - pooled_mean, mean - pooled_mean)
        covariance = weight * covariance + (1 - weight) * (pooled_cov + between_cov)
        mean = weight * mean + (1 - weight) * pooled_mean
    distances = np.sum(
        (points - mean) @ np.linalg.inv(covariance) * (points - mean), axis=1
    )
    return distances * chi_square_cdf(chi_square_quantile(support, 2), 4) / support


def test_chi_square_matches_known_values():
    assert chi_square_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_square_cdf(2 * np.log(2), 2) == pytest.approx(0.5)


@pytest.mark.parametrize("max_broadcast", [100_000, 0])
def test_detects_outliers_at_20_percent_contamination(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_FITS", max_broadcast)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 400)
    contaminated = np.vstack([inliers, rng.normal([4, -4], 0.3, (100, 2))])
    groups = {1: contaminated, 2: contaminated[:, ::-1] * [3, -1] + 50}
    rows = [(n, g, point) for g in groups for n, point in enumerate(groups[g].tolist())]
    points_df = create_df(
        spark, [*rows, (0, 3, None)], "n int, group bigint, point array<double>"
    )
    actual = with_robust_distances(points_df, [0.01, 0.01], prior_points=0)
    actual = actual.orderBy("group", "n").collect()
    assert actual.pop().distance is None
    for group, points in groups.items():
        distances = np.array([row.distance for row in actual if row.group == group])
        assert distances == pytest.approx(
            reference_distances(points, 0.01), rel=0.1, abs=0.1
        )
        assert (
            distances[400:].min()
            > chi_square_quantile(0.9999, 2)
            > distances[:400].max()
        )


def test_small_groups_shrink_toward_pooled_estimate(spark):
    normal = np.random.default_rng(1).normal
    groups = {
        1: normal(0, 1, (2000, 2)),
        2: np.full((20, 2), 9.0),
        3: np.array([[9.0, 9.0]]),
    }
    rows = [(n, g, point) for g in groups for n, point in enumerate(groups[g].tolist())]
    points_df = create_df(spark, rows, "n int, group bigint, point array<double>")
    actual = (
        with_robust_distances(points_df, [0.1, 0.1]).orderBy("group", "n").collect()
    )
    pooled_fit = reference_mcd_fit(np.vstack(list(groups.values())), 0.1)
    expected = np.concatenate(
        [
            reference_distances(points, 0.1, pooled_fit, 100)
            for points in groups.values()
        ]
    )
    assert [row.distance for row in actual] == pytest.approx(expected, rel=0.1, abs=0.1)


def test_keeps_typical_documents_for_any_source_size(spark):
    # Synthetic markup is an outlier in the prose source and in a single-document source.
    rows = [(n, generate_text(n, 60 + n % 90), "en", "prose", 0) for n in range(1200)]
    for source, size in {"a": 99, "b": 100, "few": 5, "lone": 1, "prose": 2}.items():
        markup = (
            generate_text(f"{source} {n}", 70).replace(" ", "</b> <b>")
            for n in range(size)
        )
        rows += [(-1, text, "en", source, 0) for text in markup]
    rows += [(-2, rows[-1][1], "en", "equal", 0)] * 3 + [
        (-3, huge_text(), "en", "books", 0)
    ]
    counts_df = (
        filter_by_quality(create_df(spark, rows, DOCUMENT_SCHEMA))
        .groupBy("source")
        .count()
    )
    assert dict(counts_df.collect()) == dict(
        prose=1200, a=99, b=100, few=5, equal=3, books=1
    )


def test_text_statistics_match_brute_force(spark):
    known_row = (1, "a b c a b c d\n\n#1 <é>\n \n#1 <é>")
    rows = [known_row, (2, "a"), (3, "a b"), (4, "a a a a"), *edge_case_rows()]
    docs_df = create_df(
        spark, [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = evaluate_quality(with_conflicting_columns(docs_df))
    assert brute_force.text_statistics(known_row[1]) == (11, 17, 6, 1, 6)
    assert bag(quality_df.select("doc_id", *count_columns)) == bag(
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in rows
    )
    for row in quality_df.collect():
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed)
    assert "Python" not in quality_df._jdf.queryExecution().executedPlan().toString()


def test_outliers_are_detected_per_source(spark):
    def make_table_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    inliers = [(n, generate_text(n, 60 + n), "en", "blogs", 0) for n in range(40)]
    inliers += [(100 + n, make_table_text(n), "en", "tables", 0) for n in range(10)]
    inliers += [(None, generate_text("lone", 80), None, None, None)] * 2
    outliers = [
        (0, make_table_text(99), "en", "blogs", 0),
        (None, generate_text(7, 80).upper(), "xx", None, 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, inliers + outliers, DOCUMENT_SCHEMA)
    )
    filtered_df = filter_by_quality(docs_df)
    assert bag(filtered_df) == bag((*row, *CONFLICTING_COLUMNS) for row in inliers)


def test_rejects_text_with_mostly_duplicate_short_lines(spark):
    def make_text(seed, n_lines, n_repeats):
        lines = [generate_text(f"{seed} {n}", 2) for n in range(n_lines)]
        return "\n".join(
            [
                generate_text(seed, 40),
                *lines,
                *random.Random(0).choices(lines, k=n_repeats),
            ]
        )

    texts = [
        *(generate_text(n, 100 + n) for n in range(40)),
        make_text("good", 3, 2),
        make_text("menu", 14, 45),
    ]
    docs_df = create_df(
        spark,
        [(n, text, "en", "blogs", 0) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    rejected_df = (
        evaluate_quality(docs_df).filter("NOT kept").select("doc_id", "base_failed")
    )
    assert bag(rejected_df) == bag([(41, False)])


def test_handles_empty_input(spark):
    assert evaluate_quality(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
