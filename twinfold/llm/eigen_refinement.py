"""Symmetric eigendecomposition, solved in single precision and refined with matrix products.

See Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", parts I and II
(clustered eigenvalues), Japan Journal of Industrial and Applied Mathematics 2018 and 2019.
"""

from __future__ import annotations

import numpy as np

from twinfold.operators.components import NotConvergedError

MAX_STEPS = 30
# Eigenvalues are clustered if their gap is below this multiple of the initial solution's error.
CLUSTER_WIDTH = 100
_EPSILON = np.finfo(np.float64).eps


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and their unit eigenvectors (columns) in double precision.

    The largest-magnitude entry of each vector is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    vectors = _eigenvectors(matrix)
    values = np.sum(vectors * (matrix @ vectors), axis=0)
    order = np.argsort(-values, stable=True)
    signs = [np.sign(max(vector, key=abs)) for vector in vectors.T]
    return values[order], (vectors * signs)[:, order]


def refine(matrix: np.ndarray, initial_vectors: np.ndarray) -> np.ndarray:
    """Refine approximate eigenvectors, in ascending eigenvalue order, to machine precision.

    Convergence is quadratic for well-separated eigenvalues. Within a cluster, the iteration only
    restores orthogonality, so each cluster's projected matrix is then rescaled and solved by itself.
    """
    vectors = initial_vectors.astype(np.float64)
    size = len(matrix)
    cluster_ids = None
    for _ in range(MAX_STEPS):
        ortho_error = np.eye(size) - vectors.T @ vectors
        projected = vectors.T @ matrix @ vectors
        projected = (projected + projected.T) / 2
        values = np.diag(projected) / (1 - np.diag(ortho_error))
        norm = np.abs(values).max()
        if cluster_ids is None:
            error = 2 * (
                np.abs(projected - np.diag(values)).max()
                + norm * np.abs(ortho_error).max()
            )
            cluster_ids = _cluster_eigenvalues(values, CLUSTER_WIDTH * error)
        separated = cluster_ids[:, None] != cluster_ids
        coupling = np.where(separated, projected + values * ortho_error, 0)
        correction = np.divide(
            coupling, values - values[:, None], out=ortho_error / 2, where=separated
        )
        vectors += vectors @ correction
        if (
            max(np.abs(coupling).max() / norm, np.abs(ortho_error).max())
            <= 4 * size * _EPSILON
        ):
            break
    else:
        raise NotConvergedError(f"The eigenvectors still move after {MAX_STEPS} steps.")
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        in_cluster = cluster_ids == cluster_id
        basis = vectors[:, in_cluster]
        shifted = basis.T @ (matrix @ basis - values[in_cluster].mean() * basis)
        vectors[:, in_cluster] = basis @ _eigenvectors((shifted + shifted.T) / 2)
    return vectors


def _eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Shift and scale the spectrum so float32 can resolve its gaps, then solve and refine."""
    identity = np.eye(len(matrix))
    shifted = matrix - np.diag(matrix)[:1] * identity
    if not shifted.any():
        return identity
    shifted /= np.abs(shifted).max()
    return refine(shifted, np.linalg.eigh(shifted.astype(np.float32)).eigenvectors)


def _cluster_eigenvalues(values: np.ndarray, width: float) -> np.ndarray:
    """Assign cluster IDs to ascending values. The widest gap always splits, so subproblems shrink."""
    gaps = np.diff(values)
    return np.cumulative_sum(gaps >= min(width, gaps.max()), include_initial=True)
