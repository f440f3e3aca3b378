from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df, with_conflicting_columns
from twinfold.llm.eigen_refinement import eigenpairs, refine
from twinfold.llm.whitening import fit_whitening, identity_error, whiten

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "apart": np.arange(1.0, 41),
    "clusters": np.concatenate(
        [1 + 1e-9 * np.arange(10), 2 + 1e-12 * np.arange(10), [3, 7]]
    ),
    "nested clusters": 5 + np.cumsum(10.0 ** -(np.arange(30) % 14)),
    "equal": np.repeat([0.0, 1, 4], 8),
    "nearly the identity": 1 + 1e-10 * np.arange(20),
    "graded": np.logspace(-14, 0, 200),
    "zero": np.zeros(3),
    "single": np.ones(1),
}


def make_symmetric_matrix(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spectrum),) * 2))
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    matrix = make_symmetric_matrix(spectrum)
    eigvals, eigvecs = eigenpairs(matrix)
    tolerance = 1e-14 * spectrum.max()
    assert np.abs(eigvals - np.sort(spectrum)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigvecs - eigvecs * eigvals).max() <= tolerance
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(spectrum))).max() < 1e-14


def test_refinement_separates_eigenvectors_unresolved_in_float32():
    matrix = make_symmetric_matrix(np.array([1, 1 + 1e-9, 1 + 2e-9, 2, 3]))
    exact, approx = (
        np.linalg.eigh(matrix.astype(dtype))[1] for dtype in (np.float64, np.float32)
    )
    errors = [
        np.abs(np.abs(x.T @ exact) - np.eye(5)).max()
        for x in (approx, refine(matrix, approx))
    ]
    assert errors[0] > 0.1 and errors[1] < 1e-5


def test_whitening_matches_numpy_with_large_mean_offset(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e7
    points[1] = points[0]
    invalid_vectors = [None, [], [1.0], [None] * 6, [np.nan] * 6, [0.0] * 5 + [-np.inf]]
    rows = [
        *enumerate(points.tolist()),
        *((None, vector) for vector in invalid_vectors),
    ]
    df = with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA))
    df = df.withColumns({"checked": F.lit("own"), "whitened": F.lit(0)})
    model = fit_whitening(df, n_components=4)
    actual = whiten(df, model).orderBy("vec_id").collect()
    assert [(row.whitened, row.checked) for row in actual[: len(invalid_vectors)]] == [
        (None, "own")
    ] * len(invalid_vectors)

    eigvals, eigvecs = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ eigvecs / np.sqrt(eigvals))[:, :-5:-1]
    whitened = np.array([row.whitened for row in actual[len(invalid_vectors) :]])
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-7
    )
    assert model.explained == pytest.approx(eigvals[:-5:-1] / eigvals.sum(), rel=1e-12)
    assert model.n == 300 and identity_error(df, model) < 1e-12
    scaled_df = create_df(spark, list(enumerate((2 * points).tolist())), VECTOR_SCHEMA)
    assert identity_error(scaled_df, model) == pytest.approx(3)


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.2, 0.3]] * 3, [[]] * 3),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 7.0]], [[-1], [1]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = create_df(spark, list(enumerate(vectors)), VECTOR_SCHEMA)
    model = fit_whitening(df)
    actual = [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]
    assert actual == [pytest.approx(vector) for vector in expected]
    assert identity_error(df, model) < 1e-12
