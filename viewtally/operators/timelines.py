"""Skew-aware operations on time-ordered events. Events with a null key or timestamp are dropped.

Regular keys need one shuffle and a window. That would send all events of a hot key to a single
task, so hot keys are pre-aggregated into time buckets. The window over a hot key then sees one row
per bucket, so its size is bounded by the time range regardless of event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import seconds_between, time_bucket
from viewtally.functions.measures import sums
from viewtally.functions.numbers import exceeds
from viewtally.operators.skew import (
    route_with_bounded_partitions,
    compute_num_partitions,
)

_SLOT_SECONDS = 60


def sessions(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap_seconds: int,
    sum_cols: Sequence[str],
    distinct_col: str,
) -> DataFrame:
    """Sessionize events by key, starting a new session after a gap over ``max_gap_seconds``.

    Returns the key, ``session_start``, ``session_end``, ``event_count``, the sums of ``sum_cols``
    and ``distinct_count``, the number of distinct non-null values in ``distinct_col``.
    """
    sum_exprs = sums("event_count", *sum_cols)

    def session_start(start_col: str, end_col: str) -> Column:
        window = Window.partitionBy(key).orderBy(start_col)
        gap = F.col(start_col) - F.lag(end_col).over(window)
        is_same_session = gap <= F.lit(timedelta(seconds=max_gap_seconds))
        return F.max(F.when(is_same_session, None).otherwise(F.col(start_col))).over(
            window
        )

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        distinct_count = F.count_distinct(distinct_col).alias("distinct_count")
        by_session = sessionized.groupBy(key, "session_start")
        return by_session.agg(
            F.max(time_col).alias("session_end"), *sum_exprs, distinct_count
        )

    def compute_direct(df: DataFrame) -> DataFrame:
        return aggregate_sessions(
            df.withColumn("session_start", session_start(time_col, time_col))
        )

    def compute_bucketed(df: DataFrame) -> DataFrame:
        # A bucket as wide as the maximum gap can never span two sessions.
        bucketed = df.withColumn("_slot", time_bucket(time_col, max_gap_seconds))
        session_starts = _get_slot_bounds(bucketed, [key], time_col).select(
            key, "_slot", session_start("_first", "_last").alias("session_start")
        )
        partial_aggs = bucketed.groupBy(key, "_slot", distinct_col).agg(
            F.max(time_col).alias(time_col), *sum_exprs
        )
        return aggregate_sessions(partial_aggs.join(session_starts, [key, "_slot"]))

    valid_events = _select_valid_events(
        events, [key], time_col, distinct_col, *sum_cols
    ).withColumn("event_count", F.lit(1))
    return route_with_bounded_partitions(
        valid_events, [key], compute_direct, compute_bucketed
    )


def gaps(events: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the keys and ``gap``, the seconds between consecutive distinct timestamps per key."""

    def compute_gaps(
        df: DataFrame, partition_cols: Sequence[str], start_col: str, end_col: str
    ) -> DataFrame:
        previous_end = F.lag(end_col).over(
            Window.partitionBy(*partition_cols).orderBy(start_col)
        )
        gap = seconds_between(previous_end, F.col(start_col)).alias("gap")
        return df.select(*keys, gap).filter(F.col("gap") > 0)

    def compute_direct(df: DataFrame) -> DataFrame:
        return compute_gaps(df, keys, time_col, time_col)

    def compute_bucketed(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("_slot", time_bucket(time_col, _SLOT_SECONDS))
        # One key's timestamps compress so well that AQE would otherwise coalesce the partitions.
        repartitioned = bucketed.distinct().repartition(
            compute_num_partitions(df), *keys, "_slot"
        )
        intra_bucket_gaps = compute_gaps(
            repartitioned, [*keys, "_slot"], time_col, time_col
        )
        return intra_bucket_gaps.union(
            compute_gaps(
                _get_slot_bounds(bucketed, keys, time_col), keys, "_first", "_last"
            )
        )

    return route_with_bounded_partitions(
        _select_valid_events(events, keys, time_col),
        keys,
        compute_direct,
        compute_bucketed,
    )


def with_next_time(events: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Deduplicate events and add ``next_time``, the key's next strictly later timestamp."""

    def next_timestamp(partition_cols: Sequence[str], order_col: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        next_value = F.lag(order_col).over(desc_window)
        return F.min(F.when(next_value > F.col(order_col), next_value)).over(
            desc_window
        )

    def compute_direct(df: DataFrame) -> DataFrame:
        return df.distinct().withColumn("next_time", next_timestamp(keys, time_col))

    def compute_bucketed(df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("_slot", time_bucket(time_col, _SLOT_SECONDS))
        bucket_keys = [*keys, "_slot"]
        bucket_bounds = _get_slot_bounds(bucketed, keys, time_col)
        next_bucket_times = bucket_bounds.select(
            *bucket_keys, next_timestamp(keys, "_first").alias("_next")
        )
        repartitioned = bucketed.distinct().repartition(
            compute_num_partitions(df), *bucket_keys
        )
        next_time = F.coalesce(next_timestamp(bucket_keys, time_col), "_next").alias(
            "next_time"
        )
        return repartitioned.join(next_bucket_times, bucket_keys).select(
            *df.columns, next_time
        )

    return route_with_bounded_partitions(
        events.dropna(subset=[*keys, time_col]), keys, compute_direct, compute_bucketed
    )


def find_threshold_crossings(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    amount_col: str,
    threshold: float,
) -> DataFrame:
    """Find the keys whose positive ``amount_col`` sums to more than ``threshold``.

    Returns the keys, the sum of ``amount_col``, ``event_count`` and ``crossed_at``: the first
    timestamp at which the running total, including all tied events, exceeds the threshold.
    """
    if threshold < 0:
        raise ValueError("the threshold must not be negative")
    sum_exprs = sums(amount_col, "event_count")

    def compute_direct(df: DataFrame) -> DataFrame:
        running_total = F.sum(amount_col).over(
            Window.partitionBy(*keys).orderBy(time_col)
        )
        return (
            df.withColumn(
                "_above_at", F.when(exceeds(running_total, threshold), F.col(time_col))
            )
            .groupBy(*keys)
            .agg(*sum_exprs, F.min("_above_at").alias("crossed_at"))
            .filter(F.col("crossed_at").isNotNull())
        )

    def compute_bucketed(df: DataFrame) -> DataFrame:
        # Find the bucket with the crossing, then rerun with only that bucket at full resolution.
        bucketed = df.withColumn("_slot", time_bucket(time_col, _SLOT_SECONDS))
        coarse_crossings = compute_direct(
            bucketed.groupBy(*keys, F.col("_slot").alias(time_col)).agg(*sum_exprs)
        )
        # Safe to broadcast: there is one row per hot key, and ``hot_keys`` bounds their number.
        joined = bucketed.join(
            F.broadcast(coarse_crossings.select(*keys, "crossed_at")), list(keys)
        )
        bucket = F.col("_slot")
        effective_time = F.when(
            bucket == F.col("crossed_at"), F.col(time_col)
        ).otherwise(bucket)
        return compute_direct(
            joined.groupBy(*keys, effective_time.alias(time_col)).agg(*sum_exprs)
        )

    valid_events = _select_valid_events(events, keys, time_col, amount_col).withColumn(
        "event_count", F.lit(1)
    )
    return route_with_bounded_partitions(
        valid_events, keys, compute_direct, compute_bucketed
    )


def _select_valid_events(
    events: DataFrame, keys: Sequence[str], time_col: str, *extra_cols: str
) -> DataFrame:
    return events.select(*keys, time_col, *extra_cols).dropna(subset=[*keys, time_col])


def _get_slot_bounds(
    bucketed: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    by_bucket = bucketed.groupBy(*keys, "_slot")
    return by_bucket.agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
