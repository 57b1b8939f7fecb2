"""The task count scales with the input size, so rows per task stay bounded."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from viewtally.operators import timelines
from viewtally.operators.skew import hot_keys, aggregate_within_keys

TRANSFORMS = {
    "next time": lambda df: timelines.with_next_time(df, ["key"], "time"),
    "gaps": lambda df: timelines.gaps(df, ["key"], "time"),
    "sessions": lambda df: timelines.sessions(df, "key", "time", 60, ["n"], "id"),
    "crossings": lambda df: timelines.find_threshold_crossings(
        df, ["key"], "time", "n", 1
    ),
    "groupings": lambda df: aggregate_within_keys(
        df, ["key"], lambda subset_df: subset_df.distinct()
    ),
}


@pytest.mark.parametrize("step", TRANSFORMS)
def test_partition_size_stays_bounded_with_many_keys(spark, configure, step):
    configure("spark.viewtally.rowsPerTask", 100)
    time = F.lit(datetime(2023, 8, 1)) + F.col("id") * F.lit(timedelta(seconds=1))
    df = spark.range(2000).withColumns(
        {"key": F.col("id") % 1000, "time": time, "n": F.lit(1)}
    )
    partition_sizes = (
        TRANSFORMS[step](df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) == 20
    assert max(size for _, size in partition_sizes) < 200


def test_hot_key_threshold_depends_on_target_partition_size(spark):
    key = F.when(F.col("id") % 20 == 0, -1).otherwise(F.col("id"))
    df = spark.range(100_000).select(key.alias("key"))
    assert hot_keys(df, ["key"]) == {}
    assert len(hot_keys(df, ["key"], 40)) == 1
