"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.labels import first_match

# The sketch's relative rank error is at most 1 / accuracy. Brackets allow four times that,
# which also covers interpolation in any group of at least ``_SKETCH_ACCURACY`` values.
_SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY

# Limits the broadcast to the N largest groups. Any other group has under 1 / N of the values and
# is fully sorted.
_BRACKETED_GROUPS = 10_000


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics of non-null ``value`` per group, including groups with null keys.

    Returns the keys, ``value_count``, ``mean_value``, ``min_value``, ``max_value`` and one column
    per entry of ``percentiles``, interpolated linearly between adjacent values.

    Spark's ``percentile`` holds a whole group in one task's memory. Here a sketch first brackets
    each percentile of the large groups. Values outside the brackets are clamped to a bracket bound,
    which preserves the percentiles but allows partial aggregation before the shuffle. Only the
    remaining values are sorted.
    """
    values = df.select(*keys, F.col(value).alias("_value")).filter(
        F.col("_value").isNotNull()
    )
    quantiles = sorted(percentiles.values())
    brackets = F.broadcast(_estimate_brackets(values, keys, quantiles))
    histogram = (
        values.join(brackets, F.struct(*keys) == F.col("_group"), "left")
        .groupBy(*keys, _clamp_to_bracket(len(quantiles)).alias("_step"))
        .agg(
            F.count("*").alias("_count"),
            F.sum("_value").alias("_sum"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_step")
    start = Window.unboundedPreceding
    cumulative = histogram.withColumns(
        {
            "_reached": F.sum("_count").over(
                window.rowsBetween(start, Window.currentRow)
            ),
            "_total": F.sum("_count").over(
                window.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("_count").alias("value_count"),
        (F.sum("_sum") / F.sum("_count")).alias("mean_value"),
        F.min("_min").alias("min_value"),
        F.max("_max").alias("max_value"),
        *[_interpolate_percentile(q).alias(name) for name, q in percentiles.items()],
    )


def _estimate_brackets(
    values: DataFrame, keys: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Return ``_edges`` per large group: a lower and an upper bound for each percentile."""
    bound_quantiles = [
        min(1.0, max(0.0, q + sign * _BRACKET_MARGIN))
        for q in quantiles
        for sign in (-1, 1)
    ]
    return (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("_size"),
            F.percentile_approx("_value", bound_quantiles, _SKETCH_ACCURACY).alias(
                "_edges"
            ),
        )
        .filter(F.col("_size") >= _SKETCH_ACCURACY)
        .orderBy(F.desc("_size"))
        .limit(_BRACKETED_GROUPS)
        .select(F.struct(*keys).alias("_group"), "_edges")
    )


def _clamp_to_bracket(bracket_count: int) -> Column:
    value, bounds = F.col("_value"), F.col("_edges")
    cases = []
    for i in range(bracket_count):
        lower, upper = bounds[2 * i], bounds[2 * i + 1]
        cases += [(value < lower, lower), (value <= upper, value)]
    return first_match(cases, F.least(value, bounds[2 * bracket_count - 1]))


def _interpolate_percentile(share: float) -> Column:
    position = share * (F.col("_total") - 1)
    lower = F.min(F.when(F.col("_reached") > F.floor(position), F.col("_step")))
    upper = F.min(F.when(F.col("_reached") > F.ceil(position), F.col("_step")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
