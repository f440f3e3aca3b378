"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Each task computes the Gram matrix of its centred rows, and Spark sums the partial results. Only the
eigendecomposition of the covariance matrix, whose size is independent of the row count, runs on the
driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfold.llm.arrays import flatten_list_column, to_list_array
from twinfold.llm.eigen_refinement import eigenpairs
from twinfold.llm.texts import Columns, add_columns, unique_column_name, slice_batches


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean``, principal ``components`` (as columns) and ``variances`` of ``n`` vectors."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int | None = None
) -> WhiteningModel:
    """Fit PCA on ``column``, keeping the top ``n_components`` by variance (all by default).

    Uses the population covariance (divisor n). Null, empty and non-finite vectors are ignored, as
    are vectors whose dimension differs from the most common one (ties go to the larger dimension).
    Duplicate rows are all counted. Zero-variance components cannot be scaled to unit variance and
    are dropped, so fewer than two rows yield no components. ``df`` is scanned three times.
    """
    vectors = df.select(F.col(column).cast("array<double>").alias("vector"))
    vectors = vectors.filter(is_finite("vector") & (F.size("vector") > 0))
    dim_counts = vectors.groupBy(F.size("vector").alias("size")).count()
    dim, n = dim_counts.orderBy(F.desc("count"), F.desc("size")).first() or (0, 0)
    mean, covariance = compute_moments(vectors.filter(F.size("vector") == dim), dim)
    variances, components = eigenpairs(covariance)
    noise_floor = dim * np.finfo(np.float64).eps * variances.max(initial=0)
    selected = np.flatnonzero(variances > 16 * noise_floor)[:n_components]
    return WhiteningModel(
        n,
        mean,
        components[:, selected],
        variances[selected],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector's projection on each component, in standard deviations.

    The result is null for vectors that the fit would ignore. Rows are transformed independently.
    Other columns are preserved, but an existing ``whitened`` column is overwritten.
    """
    mean = model.mean
    whitening_matrix = model.components / np.sqrt(model.variances)
    vector = F.col(column).cast("array<double>")
    is_valid = is_finite(vector) & (F.size(vector) == len(mean)) & F.lit(model.n > 0)
    validated_col = unique_column_name(df, "checked")

    def project(batch: pa.RecordBatch) -> Columns:
        is_null = batch[validated_col].is_null().to_numpy(zero_copy_only=False)
        n_valid = len(batch) - batch[validated_col].null_count
        whitened = (
            flatten_list_column(batch[validated_col])[0].reshape(n_valid, len(mean))
            - mean
        ) @ whitening_matrix
        whitened_array = to_list_array(
            np.arange(n_valid + 1) * whitening_matrix.shape[1], whitened.ravel()
        )
        return {
            "whitened": whitened_array.take(
                pa.array(np.cumsum(~is_null) - 1, mask=is_null)
            )
        }

    prepared = df.withColumn(validated_col, F.when(is_valid, vector))
    return add_columns(prepared, project, "whitened array<double>", validated_col).drop(
        validated_col
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    whitened = (
        whiten(df.select(column), model, column)
        .selectExpr("whitened AS vector")
        .dropna()
    )
    dim = len(model.variances)
    return float(np.abs(compute_moments(whitened, dim)[1] - np.eye(dim)).max(initial=0))


def compute_moments(vectors: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of the ``vector`` column, centring before multiplying.

    Each centred row is augmented with a trailing 1, so the same Gram matrix also gives the row
    count and the residual mean caused by rounding error.
    """
    means_by_position = (
        vectors.select(F.posexplode("vector")).groupBy("pos").avg("col").toArrow()
    )
    initial_mean = np.zeros(dim)
    initial_mean[means_by_position[0].to_numpy()] = means_by_position[1].to_numpy()

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim + 1, dim + 1))
        for batch in slice_batches(batches, "vector"):
            centred = np.ones((len(batch), dim + 1))
            centred[:, :dim] = (
                flatten_list_column(batch["vector"])[0].reshape(len(batch), dim)
                - initial_mean
            )
            gram += centred.T @ centred
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.flat[flat_indices]}
        )

    gram_entries = vectors.mapInArrow(
        compute_partial_gram, "cell bigint, product double"
    ).groupBy("cell")
    gram_entries = gram_entries.sum("product").toArrow()
    gram = np.zeros((dim + 1, dim + 1))
    gram.flat[gram_entries[0].to_numpy()] = gram_entries[1].to_numpy()
    gram = (gram + np.triu(gram, 1).T) / max(gram[-1, -1], 1)
    residual_mean = gram[-1, :dim]
    return initial_mean + residual_mean, gram[:dim, :dim] - np.outer(
        residual_mean, residual_mean
    )
