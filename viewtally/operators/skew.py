"""Partition sizing by row count, and hot key detection for skewed data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.viewtally.rowsPerTask"
_DEFAULT_TASK_ROWS = 250_000

_SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows cannot be estimated reliably, and are too small to overload a task.
_MIN_SAMPLED_ROWS = 5


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(df: DataFrame, row_count: int | None = None) -> int:
    """Return enough partitions to bound rows per task. Counts ``df`` unless given ``row_count``.

    Adaptive execution only coalesces shuffle partitions, and does so by compressed size, which is
    a poor predictor of the memory needed by a chain of aggregations and sorts.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    required_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / rows_per_task
    )
    return max(
        required_partitions,
        min(get_shuffle_partitions(df), spark.sparkContext.defaultParallelism),
    )


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    num_partitions: int = 0,
    row_count: int | None = None,
) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of salt buckets it needs.

    A key is hot if a sample suggests it would fill over half a partition, using the larger of
    ``num_partitions`` and the session's shuffle partition count. There are at most two such keys
    per partition, which bounds the result size. Callers use it only for load balancing, so a poor
    sample affects performance but not correctness.

    Pass ``row_count`` if it is known. Otherwise the sample must be counted, which makes Spark
    compute it a second time if ``df`` is cached.
    """
    num_half_partitions = 2 * max(num_partitions, get_shuffle_partitions(df))
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=1)
    key_counts = sample.groupBy("key").count()
    sample_size = (
        row_count * _SAMPLE_FRACTION
        if row_count
        else key_counts.select(F.sum("count")).scalar()
    )
    num_salts = F.ceil(num_half_partitions * F.col("count") / sample_size)
    hot_key_counts = key_counts.filter(
        (F.col("count") >= _MIN_SAMPLED_ROWS) & (num_salts > 1)
    )
    return dict(hot_key_counts.select("key", num_salts).collect())


def route_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    default_fn: Callable[[DataFrame], DataFrame],
    hot_key_fn: Callable[[DataFrame], DataFrame],
    num_partitions: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``hot_key_fn`` to hot keys and the cheaper ``default_fn`` to the rest, then union."""
    hot_hashes = sorted(hot_keys(df, keys, num_partitions, row_count))
    if not hot_hashes:
        return default_fn(df)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return default_fn(df.filter(~is_hot)).unionByName(hot_key_fn(df.filter(is_hot)))


def route_with_bounded_partitions(
    df: DataFrame,
    keys: Sequence[str],
    default_fn: Callable[[DataFrame], DataFrame],
    hot_key_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like ``route_hot_keys``, but repartition the non-hot keys to bound the rows per task."""
    num_partitions = compute_num_partitions(df)
    return route_hot_keys(
        df,
        keys,
        lambda subset: default_fn(subset.repartition(num_partitions, *keys)),
        hot_key_fn,
        num_partitions,
    )


def aggregate_within_keys(
    df: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run chained aggregations within ``keys`` in one shuffle; hot keys shuffle at each step."""
    return route_with_bounded_partitions(df, keys, aggregate_fn, aggregate_fn)
