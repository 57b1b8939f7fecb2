"""Test join operators and skew handling."""

import math

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, to_sorted_rows
from viewtally.operators.joins import (
    BROADCAST_SETTING,
    fits_broadcast,
    join_dimension,
    prefilter_by_keys,
    materialize_for_join,
    anti_join_by_fingerprint,
)
from viewtally.operators.skew import hot_keys
from viewtally.sources import materialize

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third share one key, a sixth have null keys, and the rest are spread out."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 7).when(row_id % 6 == 1, None).otherwise(row_id % 5000)
    )
    return spark.range(NUM_ROWS, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    """Return two rows for each of the first 2,000 keys, with a narrower key type than `skewed`."""
    return spark.range(4000).select((F.col("id") / 2).cast("int").alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.usefixtures("no_broadcast")
def test_salting_does_not_change_the_result(skewed, dimension, how):
    joined = join_dimension(skewed, dimension, ["key"], how)
    assert "_salt" in get_physical_plan(joined)
    assert_same_rows(joined, skewed.join(dimension, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_salting_spreads_duplicates_and_null_keys_across_partitions(
    configure, skewed, dimension
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.enabled", "false")
    joined = join_dimension(skewed, dimension.dropDuplicates(["key"]), ["key"], "left")
    partition_sizes = joined.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in partition_sizes.collect()) < NUM_ROWS / 8


def test_dimension_is_broadcast_only_within_threshold(configure, skewed, dimension):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "SortMergeJoin" not in get_physical_plan(
        join_dimension(skewed, dimension, ["key"])
    )
    configure(BROADCAST_SETTING, 1000)
    assert "SortMergeJoin" in get_physical_plan(
        join_dimension(skewed, dimension, ["key"])
    )


def test_highly_compressed_large_table_is_not_broadcast(spark, configure, skewed):
    compressed = materialize(
        spark.range(500_000).select((F.col("id") % 100).alias("key"))
    )
    configure(BROADCAST_SETTING, 10_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(compressed, "key", "left")
    )
    assert "SortMergeJoin" in get_physical_plan(
        join_dimension(skewed, compressed, ["key"], "left")
    )
    assert fits_broadcast(compressed.distinct())


def test_join_dimension_rejects_full_outer_join(skewed, dimension):
    with pytest.raises(ValueError, match="full join"):
        join_dimension(skewed, dimension, ["key"], "full")


def test_salt_bucket_count_is_proportional_to_hot_key_frequency(
    spark, configure, skewed
):
    configure("spark.sql.shuffle.partitions", 15)
    null_key_buckets, top_key_buckets = sorted(hot_keys(skewed, ["key"]).values())
    assert 4 <= null_key_buckets <= 7 and 9 <= top_key_buckets <= 12
    assert hot_keys(spark.range(NUM_ROWS), ["id"]) == {}


def test_explicit_row_count_yields_the_same_hot_keys(spark, configure, skewed):
    configure("spark.sql.shuffle.partitions", 15)
    expected = hot_keys(skewed, ["key"])
    actual = hot_keys(skewed, ["key"], row_count=skewed.count())
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - num_buckets) <= 1 for key, num_buckets in expected.items()
    )
    assert hot_keys(spark.range(0), ["id"], row_count=0) == {}


def test_prefilter_is_skipped_when_keys_cannot_be_broadcast(spark, configure):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    keys_df = spark.range(2).select(
        F.nullif(F.col("id").cast("int"), F.lit(0)).alias("key")
    )
    assert to_sorted_rows(prefilter_by_keys(df, keys_df, ["key"])) == [(1,), (None,)]
    configure(BROADCAST_SETTING, -1)
    assert prefilter_by_keys(df, keys_df, ["key"]) is df


def test_anti_join_matches_null_and_nan_keys(spark):
    schema = "name string, length double"
    left_df = spark.createDataFrame(
        [(None, 1.0), ("a", math.nan), ("a", None), ("", 1.0)], schema
    )
    right_df = spark.createDataFrame([(None, 1.0), ("a", math.nan)], schema)
    assert_same_rows(
        anti_join_by_fingerprint(left_df, right_df, left_df.columns),
        [("a", None), ("", 1.0)],
    )


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    keys = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc")]
    left_df = spark.createDataFrame(keys, "first string, second string")
    right_df = spark.createDataFrame(keys[::2], left_df.schema)
    assert_same_rows(
        anti_join_by_fingerprint(left_df, right_df, left_df.columns), keys[1::2]
    )


@pytest.mark.parametrize(
    ("size", "is_broadcast"), [(0, True), (100, True), (10_000, False)]
)
def test_materialized_table_is_broadcast_only_within_threshold(
    spark, configure, size, is_broadcast
):
    configure(BROADCAST_SETTING, 100_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    materialized = materialize_for_join(spark.range(size).select(F.lit(7).alias("id")))
    joined = spark.range(10).join(materialized, "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == size
