"""Per-group minimum covariance determinant (MCD) estimation using only SQL expressions.

A concentration step refits the mean and covariance to the points nearest under the current fit,
which never increases the determinant (Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator", Technometrics 1999). Here each step aggregates points
into narrow distance bins, so a group's points are never sorted or collected. Iteration runs from
two initial fits, based on the mean and the median, and keeps the one with the smaller determinant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfold.operators.components import NotConvergedError
from twinfold.operators.skew import look_up
from twinfold.session import materialize_with_count, materialize_with_metrics

MAX_STEPS = 100
MAX_BROADCAST_FITS = 100_000
_POOLED_SCOPE = "0L"
_BINS_PER_DOUBLING = 32
_LOG_DETERMINANT_TOLERANCE = 0.01
_NORMAL_INTERQUARTILE_RANGE = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    total = 0.0
    term = math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
    for k in count(1):
        total += term
        term *= half_value / (shape + k)
        if term <= 1e-16 * total:
            return total


def chi_square_quantile(share: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 200
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def with_robust_distances(
    points: DataFrame,
    resolutions: Sequence[float],
    support: float = 0.75,
    prior_points: int = 100,
) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each ``point`` under its ``group``'s MCD fit.

    ``group`` is a hash and ``point`` is an array of doubles; a null point gets a null distance.
    ``points`` is scanned once per step. The fit uses the ``support`` fraction of the group with the
    smallest covariance determinant. Every group is fitted, then shrunk toward the pooled fit of all
    points with a weight of ``prior_points``. A single-point group is therefore scored mostly by the
    pooled fit, while larger groups rely increasingly on their own.

    ``resolutions`` are the smallest meaningful standard deviations. Their squares are added to the
    variances, which keeps the covariance nonsingular when most points agree in a coordinate.
    """
    size = len(resolutions)
    coordinate_exprs = [f"point[{i}] AS x{i}" for i in range(size)]
    members_df = points.filter("point IS NOT NULL").selectExpr(
        f"explode(array(group, {_POOLED_SCOPE})) AS scope", *coordinate_exprs
    )
    fits_df, n_fits = materialize_with_count(
        _compute_initial_fits(members_df, resolutions), as_table=True
    )

    def join_fits(rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
        if n_fits <= MAX_BROADCAST_FITS:
            return rows.join(F.broadcast(lookup_df), "scope", how)
        return look_up(rows, lookup_df, ["scope"], how)

    for _ in range(MAX_STEPS):
        refitted_df = _run_concentration_step(
            _with_mahalanobis_distance(join_fits(members_df, fits_df, "inner"), size),
            size,
            support,
        )
        fits_df, metrics = materialize_with_metrics(
            _with_cholesky_factor(refitted_df, resolutions),
            as_table=True,
            change=F.expr("max(if(before IS NULL, 1, before - log_determinant))"),
        )
        if (metrics["change"] or 0) < _LOG_DETERMINANT_TOLERANCE:
            break
        fits_df = fits_df.withColumn("before", F.col("log_determinant"))
    else:
        raise NotConvergedError(f"The determinants still fall after {MAX_STEPS} steps.")

    best_fits_df = (
        fits_df.groupBy("scope")
        .agg(
            F.min_by(
                F.struct(*fits_df.columns), F.struct("log_determinant", "start")
            ).alias("fit")
        )
        .select("fit.*")
    )
    shrunk_fits_df = _with_cholesky_factor(
        _shrink_to_pooled_fit(best_fits_df, size, prior_points), [0.0] * size
    )
    scoped_df = points.selectExpr("*", "group AS scope", *coordinate_exprs)
    # For normal data, the support subset's covariance is the full covariance times this factor.
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(support, size), size + 2) / support
    )
    distances_df = _with_mahalanobis_distance(
        join_fits(scoped_df, shrunk_fits_df, "left"), size
    )
    return distances_df.select(
        *points.columns, (F.col("distance") * consistency_factor).alias("distance")
    )


def _lower_triangle_indices(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _compute_initial_fits(
    members_df: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Compute each scope's classical fit and a diagonal fit from medians and interquartile ranges."""
    axes = range(len(resolutions))
    pairs = _lower_triangle_indices(len(resolutions))
    stats_df = members_df.groupBy("scope").agg(
        *(F.expr(f"avg(x{i}) AS average{i}") for i in axes),
        *(
            F.expr(f"percentile_approx(x{i}, array(0.25, 0.5, 0.75), 1000) AS q{i}")
            for i in axes
        ),
        *(F.expr(f"covar_pop(x{i}, x{j}) AS classical{i}_{j}") for i, j in pairs),
    )
    stddevs = {i: f"(q{i}[2] - q{i}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D" for i in axes}
    variances = {(i, i): f"pow({stddev}, 2)" for i, stddev in stddevs.items()}
    initial_fits_df = stats_df.withColumn(
        "start", F.expr("explode(array(0, 1))")
    ).selectExpr(
        "scope",
        "start",
        "double(NULL) AS before",
        *(f"if(start = 0, average{i}, q{i}[1]) AS mean{i}" for i in axes),
        *(
            f"if(start = 0, classical{i}_{j}, {variances.get((i, j), 0)}) AS cov{i}_{j}"
            for i, j in pairs
        ),
    )
    return _with_cholesky_factor(initial_fits_df, resolutions)


def _shrink_to_pooled_fit(
    fits_df: DataFrame, size: int, prior_points: int
) -> DataFrame:
    """Shrink each scope's mean and covariance toward the pooled fit, weighted by ``prior_points``."""
    pooled_fit = (
        fits_df.filter(f"scope = {_POOLED_SCOPE}").select(F.struct("*")).scalar()
    )

    def build_covariance_expr(i: int, j: int) -> str:
        scope_cov, pooled_cov = (
            " + ".join(f"{prefix}l{i}_{k} * {prefix}l{j}_{k}" for k in range(j + 1))
            for prefix in ("", "pool.")
        )
        between_cov = f"(mean{i} - pool.mean{i}) * (mean{j} - pool.mean{j})"
        return f"share * ({scope_cov}) + (1 - share) * ({pooled_cov} + share * {between_cov}) AS cov{i}_{j}"

    scope_weight = F.expr(f"n_points / (n_points + {prior_points})")
    return fits_df.withColumns({"pool": pooled_fit, "share": scope_weight}).selectExpr(
        "scope",
        *(build_covariance_expr(i, j) for i, j in _lower_triangle_indices(size)),
        *(
            f"share * mean{i} + (1 - share) * pool.mean{i} AS mean{i}"
            for i in range(size)
        ),
    )


def _with_cholesky_factor(
    fits_df: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Replace the covariance columns with their Cholesky factor and add the log-determinant."""
    pairs = _lower_triangle_indices(len(resolutions))
    factor_exprs = []
    for i, j in pairs:
        residual = " - ".join(
            [f"cov{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))]
        )
        entry = (
            f"sqrt({residual} + {resolutions[i] ** 2}D)"
            if i == j
            else f"({residual}) / l{j}_{j}"
        )
        factor_exprs.append(f"{entry} AS l{i}_{j}")
    log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in range(len(resolutions)))
    factored_df = fits_df.selectExpr(
        "*", *factor_exprs, f"{log_determinant} AS log_determinant"
    )
    return factored_df.drop(*(f"cov{i}_{j}" for i, j in pairs))


def _with_mahalanobis_distance(rows: DataFrame, size: int) -> DataFrame:
    """Add each point's squared ``distance`` under its joined fit, using forward substitution."""
    whitened_exprs = [
        " - ".join([f"(x{i} - mean{i}", *(f"l{i}_{j} * z{j}" for j in range(i))])
        + f") / l{i}_{i} AS z{i}"
        for i in range(size)
    ]
    distance_expr = " + ".join(f"z{i} * z{i}" for i in range(size))
    return rows.selectExpr("*", *whitened_exprs, f"{distance_expr} AS distance")


def _run_concentration_step(
    distances_df: DataFrame, size: int, support: float
) -> DataFrame:
    """Refit to the nearest ``support`` fraction of points, giving the boundary bin partial weight."""
    moments = {f"sum{i}": f"x{i}" for i in range(size)}
    moments |= {f"sum{i}_{j}": f"x{i} * x{j}" for i, j in _lower_triangle_indices(size)}
    distance_bin = F.expr(
        f"floor({_BINS_PER_DOUBLING} * log2(distance + 1e-3)) AS shell"
    )
    bins_df = distances_df.groupBy("scope", "start", distance_bin).agg(
        F.expr("count(*) AS n"),
        F.expr("max(before) AS before"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items()),
    )
    window_spec = "PARTITION BY scope, start"
    remaining_support = f"ceil({support}D * sum(n) OVER ({window_spec})) - sum(n) OVER ({window_spec} ORDER BY shell) + n"
    moments_df = (
        bins_df.withColumn(
            "part", F.expr(f"greatest(least(({remaining_support}) / n, 1), 0)")
        )
        .groupBy("scope", "start")
        .agg(
            F.expr("max(before) AS before"),
            F.expr("sum(n) AS n_points"),
            *(
                F.expr(f"sum(part * {name}) / sum(part * n) AS {name}")
                for name in moments
            ),
        )
    )
    return moments_df.selectExpr(
        "scope",
        "start",
        "before",
        "n_points",
        *(f"sum{i} AS mean{i}" for i in range(size)),
        *(
            f"sum{i}_{j} - sum{i} * sum{j} AS cov{i}_{j}"
            for i, j in _lower_triangle_indices(size)
        ),
    )
