"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The concentration step (C-step) of Rousseeuw and Van Driessen (1999) refits the mean and covariance
on the points nearest to the current estimate. Here the points are bucketed into narrow Mahalanobis
distance bins (shells), so a single aggregation yields both the support subset and its moments and
reduces each group to a few hundred rows.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.operators.joins import materialize_for_join

_SHELLS_PER_E_FOLD = 8
_LOG_DETERMINANT_TOLERANCE = 0.05
_REWEIGHTING_LEVEL = 0.975
_IQR_IN_SIGMAS = 1.349

_ESTIMATES_SCHEMA = (
    "group long, model struct<points: long, centre: array<double>, whitening: array<double>>,"
    " log_determinant double, progress double"
)


def fit_mcd(
    points: DataFrame,
    tolerances: Sequence[float],
    *,
    support: float = 0.6,
    max_steps: int = 30,
) -> DataFrame:
    """Fit a ``model`` to the vectors ``x`` of each ``group``, without sampling.

    Initialise from the medians and run C-steps on the nearest ``support`` fraction of points until
    every group's determinant converges, then reweight using all points within the 97.5% ellipsoid.
    The squared ``tolerances`` are added to each covariance diagonal, as in the regularised
    estimator of Boudt et al. (2020), because a mostly constant feature would make it singular.
    """
    estimates = materialize_for_join(_initialize_from_medians(points, tolerances))
    for _ in range(max_steps):
        estimates = _refit(points, estimates, tolerances, support)
        if estimates.filter(F.abs("progress") > _LOG_DETERMINANT_TOLERANCE).isEmpty():
            break
    return _refit(points, estimates, tolerances, None).select("group", "model")


def squared_mahalanobis_distance(n_dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``x`` under its ``model``."""
    whitened_exprs = [
        " + ".join(
            f"model.whitening[{i * n_dimensions + j}] * (x[{j}] - model.centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dimensions)
    ]
    return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the probability that a chi-square variable is at most ``value``."""
    half_value, shape = value / 2, dof / 2
    if half_value <= 0:
        return 0.0
    relative_terms = np.cumprod(
        half_value / (shape + np.arange(1, 50 + 3 * math.ceil(half_value)))
    )
    first_term = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    return first_term * (1 + relative_terms.sum())


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def _initialize_from_medians(
    points: DataFrame, tolerances: Sequence[float]
) -> DataFrame:
    dimensions = range(len(tolerances))
    # Quantise to a quarter of the tolerance so the exact percentile tracks few distinct values.
    quartiles = [
        F.expr(
            f"percentile(rint(x[{i}] * {4 / t}D) * {t / 4}D, array(0.25, 0.5, 0.75)) AS q{i}"
        )
        for i, t in enumerate(tolerances)
    ]
    scales = [
        f"hypot((q{i}[2] - q{i}[0]) / {_IQR_IN_SIGMAS}D, {t}D)"
        for i, t in enumerate(tolerances)
    ]
    medians = ", ".join(f"q{i}[1]" for i in dimensions)
    whitening = ", ".join(
        f"1 / {scales[i]}" if i == j else "0D" for i in dimensions for j in dimensions
    )
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("points"), *quartiles)
        .selectExpr(
            "group",
            f"struct(points, array({medians}) AS centre, array({whitening}) AS whitening) AS model",
            "double('infinity') AS log_determinant",
        )
    )


def _refit(
    points: DataFrame,
    estimates: DataFrame,
    tolerances: Sequence[float],
    support: float | None,
) -> DataFrame:
    """Refit on each group's nearest ``support`` fraction, or on all inliers if it is ``None``."""
    n_dimensions = len(tolerances)
    cutoff = chi_square_quantile(_REWEIGHTING_LEVEL, n_dimensions)
    shell = F.ceil(
        _SHELLS_PER_E_FOLD
        * F.log(squared_mahalanobis_distance(n_dimensions) / cutoff + 1e-6)
    )
    terms = [f"x[{i}]" for i in range(n_dimensions)]
    terms += [f"{a} * {b}" for a, b in combinations_with_replacement(terms, 2)]
    sums = F.expr(
        f"array(double(count(*)), {', '.join(f'sum({term})' for term in terms)})"
    )
    shell_stats = (
        points.join(estimates, "group")
        .groupBy("group", shell.alias("shell"))
        .agg(sums.alias("sums"), F.max("log_determinant").alias("before"))
    )

    def fit_group(group: pa.Table) -> pa.Table:
        return _estimate_model(group.sort_by("shell"), np.array(tolerances), support)

    return materialize_for_join(
        shell_stats.groupBy("group").applyInArrow(fit_group, _ESTIMATES_SCHEMA)
    )


def _estimate_model(
    shell_stats: pa.Table, tolerances: np.ndarray, support: float | None
) -> pa.Table:
    n_dimensions = len(tolerances)
    sums = np.vstack(shell_stats["sums"].to_numpy())
    counts = sums[:, 0]
    if support is None:
        weights = (
            shell_stats["shell"].to_numpy() <= max(0, shell_stats["shell"][0].as_py())
        ).astype(float)
    else:
        weights = np.clip(
            (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
        )
    support_size, *moments = weights @ sums
    mean = np.array(moments[:n_dimensions]) / support_size
    cross_products = np.zeros((n_dimensions, n_dimensions))
    cross_products[np.triu_indices(n_dimensions)] = moments[n_dimensions:]
    covariance = (
        cross_products + np.triu(cross_products, 1).T
    ) / support_size - np.outer(mean, mean)

    # Truncating a normal distribution shrinks its covariance, so apply a consistency correction.
    fraction = support or _REWEIGHTING_LEVEL
    consistency_factor = fraction / chi_square_cdf(
        chi_square_quantile(fraction, n_dimensions), n_dimensions + 2
    )
    cholesky_factor = np.linalg.cholesky(
        consistency_factor * covariance + np.diag(tolerances**2)
    )
    log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()
    model = {
        "points": [int(counts.sum())],
        "centre": [mean],
        "whitening": [np.linalg.inv(cholesky_factor).ravel()],
    }
    return pa.table(
        {
            "group": shell_stats["group"][:1],
            "model": pa.record_batch(model).to_struct_array(),
            "log_determinant": [log_determinant],
            "progress": [shell_stats["before"][0].as_py() - log_determinant],
        }
    )
