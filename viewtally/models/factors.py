"""Multiplicative (Poisson log-linear) model of ad rates."""

import json
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.measures import ad_minutes, hours
from viewtally.functions.numbers import is_positive
from viewtally.sources import materialize, read_table

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500

# Effects are not identifiable across dimensions. A small ridge term makes the solution unique.
_RIDGE = 1e-13

# Maximum change to an effect per Newton step, on the log scale.
_MAX_STEP_SIZE = 10


class _PairSums(NamedTuple):
    """Sparse matrix of sums per pair of co-occurring levels. The diagonal holds marginal totals."""

    first: np.ndarray
    second: np.ndarray
    sums: np.ndarray

    def margins(self) -> np.ndarray:
        return np.bincount(self.first, self.sums * (self.first == self.second))


def ad_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected ad minutes by tier, device, content type and ad pod.

    A ``rate_index`` far from 1 indicates a combination that the four main effects do not explain.
    """
    dimensions = ("account_entitlement", "devices", "content_types", "ad_pod_name")
    cells = (
        read_table(spark, data_dir, "fact_history")
        .withColumn("content_types", F.lower("content_types"))
        .groupBy(*dimensions)
        .agg(hours(), ad_minutes())
        .filter(is_positive(F.col("hours")) & is_positive(F.col("ad_minutes")))
    )
    return (
        fit_factors(cells, dimensions, exposure="hours", observed="ad_minutes")
        .withColumnRenamed("expected", "expected_minutes")
        .withColumn("rate_index", F.col("ad_minutes") / F.col("expected_minutes"))
    )


def fit_factors(
    cells: DataFrame, dimensions: Sequence[str], exposure: str, observed: str
) -> DataFrame:
    """Add ``expected``: the exposure, which must be positive, times a fitted factor per dimension.

    The factors match expected and observed totals for every level, including null. This is the
    Poisson maximum likelihood estimate, which Newton's method reaches in a few iterations. Spark
    aggregates the cells by pair of co-occurring levels and the resulting sparse system is solved
    by conjugate gradients, so the same method works at any cardinality.
    """
    indexed = _with_level_indices(materialize(cells), dimensions)
    level_cols = [F.col("_levels")[i] for i in range(len(dimensions))]
    pairs = [
        F.struct(first.alias("_first"), second.alias("_second"))
        for first, second in product(level_cols, repeat=2)
    ]

    def predict(effects: np.ndarray) -> Column:
        effects_array = F.from_json(
            F.lit(json.dumps(effects.tolist())), "array<double>"
        )
        return F.col(exposure) * F.exp(
            sum(effects_array[level] for level in level_cols)
        )

    def sum_by_pair(value: Column) -> _PairSums:
        exploded = indexed.select(value.alias("_value"), F.inline(F.array(*pairs)))
        totals = exploded.groupBy("_first", "_second").agg(F.sum("_value")).toArrow()
        return _PairSums(*[column.to_numpy() for column in totals.columns])

    targets = sum_by_pair(F.col(observed)).margins()
    if not len(targets):
        return indexed.withColumn("expected", F.col(exposure)).drop("_levels")
    # Least squares on the log rates gives a good initial estimate, even for unbalanced cells.
    log_rates = sum_by_pair(F.log(F.col(observed) / F.col(exposure))).margins()
    effects = _solve_conjugate_gradient(sum_by_pair(F.lit(1.0)), log_rates)
    step, best_loss = np.zeros(len(targets)), np.inf
    for _ in range(_MAX_ITERATIONS):
        hessian = sum_by_pair(predict(effects + step))
        fitted = hessian.margins()
        loss = (
            fitted.sum() / len(dimensions) - targets @ (effects + step)
        ) / targets.sum()
        if not loss <= best_loss + _TOLERANCE:
            step /= 2
            continue
        effects, best_loss = effects + step, loss
        if np.abs(fitted / targets - 1).max() < _TOLERANCE:
            return indexed.withColumn("expected", predict(effects)).drop("_levels")
        step = _solve_conjugate_gradient(hessian, targets - fitted)
        step /= max(1, np.abs(step).max() / _MAX_STEP_SIZE)
    raise RuntimeError(f"the factors did not settle in {_MAX_ITERATIONS} passes")


def _with_level_indices(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add ``_levels``: the cell's level index for each dimension, unique across dimensions."""
    join_keys = [F.xxhash64(F.lit(name), F.isnull(name), name) for name in dimensions]
    levels = (
        cells.select(F.explode(F.array(*join_keys)).alias("_key")).distinct().toArrow()
    )
    levels = levels.append_column("_number", pa.array(range(len(levels)), pa.int32()))
    level_lookup = F.broadcast(cells.sparkSession.createDataFrame(levels))
    indexed = cells.withColumn("_levels", F.array().cast("array<int>"))
    for join_key in join_keys:
        joined = indexed.withColumn("_key", join_key).join(level_lookup, "_key")
        level_indices = F.array_append("_levels", F.col("_number")).alias("_levels")
        indexed = joined.select(*cells.columns, level_indices)
    return materialize(indexed)


def _solve_conjugate_gradient(matrix: _PairSums, rhs: np.ndarray) -> np.ndarray:
    """Solve by conjugate gradients, with Jacobi preconditioning to keep rare levels accurate."""
    scale = 1 / np.sqrt(matrix.margins())
    entries = matrix.sums * scale[matrix.first] * scale[matrix.second]
    residual = direction = scale * rhs
    solution = np.zeros(len(scale))
    tolerance_sq = 1e-20 * (residual @ residual)
    for _ in range(20 * len(scale)):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= tolerance_sq:
            break
        matvec = np.bincount(matrix.first, entries * direction[matrix.second])
        matvec += _RIDGE * direction
        step_size = residual_norm_sq / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + residual @ residual / residual_norm_sq * direction
    return scale * solution
