"""Ad rate reports: ads and ad minutes per viewing hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import month_start, week_start
from viewtally.functions.labels import DEVICE_CLASSES, PREMIUM, first_match
from viewtally.functions.measures import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    ad_minutes,
    ad_minutes_per_hour,
    hours,
    sums,
)
from viewtally.functions.numbers import DECIMAL_18_2, is_positive, ratio_or_null
from viewtally.operators.cells import with_hourly_rates
from viewtally.operators.columns import with_duration_ranges
from viewtally.operators.skew import compute_num_partitions
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE, WITH_ADS
from viewtally.sources import read_table


def dash_ad_rates_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Premium ads and ad minutes per hour by month, duration range and device class.

    The dashboard's displayed values are summed as exact decimals to match a user's manual totals.
    """
    measures = ("ad_unit", "ad_minutes_watched", "hours_watched")
    totals = (
        with_duration_ranges(read_table(spark, data_dir, "daily_dash"))
        .filter(F.col("account_entitlement") == PREMIUM)
        .groupBy(
            month_start(DAY).alias("month_start"),
            F.col("set_duration").alias("duration_range"),
            "devices",
        )
        .agg(*[F.sum(F.col(name).cast(DECIMAL_18_2)).alias(name) for name in measures])
    )
    double_casts = {name: F.col(name).cast("double") for name in measures}
    return with_hourly_rates(totals).withColumns(double_casts)


def ad_rate_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad rate and exact account count for every combination of the dashboard filters.

    ``total_level`` is a bitmask of the rolled-up dimensions: 8 for tier, 4 for device class, 2 for
    content type and 1 for ad break. It distinguishes subtotals from nulls in the data.
    """
    grouping_bits = {
        "account_entitlement": 8,
        "devices": 4,
        "content_types": 2,
        "ad_pod_name": 1,
    }
    agg_exprs = sums("ad_time_watched", WITH_ADS)
    masked_dimensions = {
        name: F.when(F.col("total_level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in grouping_bits.items()
    }
    facts = read_table(spark, data_dir, "fact_history")
    # ``cube`` would shuffle sixteen copies of the data to count distinct accounts. Repartitioning
    # the pre-aggregated rows by account keeps the explode and re-aggregation within a partition.
    # Each task holds all its subtotals in memory, so the partition count scales with the input.
    return (
        facts.withColumn("content_types", F.lower("content_types"))
        .groupBy(ACCOUNT, *grouping_bits)
        .agg(*agg_exprs)
        .repartition(compute_num_partitions(facts), ACCOUNT)
        .withColumn(
            "total_level", F.explode(F.lit(list(range(2 ** len(grouping_bits)))))
        )
        .withColumns(masked_dimensions)
        .groupBy(ACCOUNT, "total_level", *grouping_bits)
        .agg(*agg_exprs)
        .groupBy("total_level", *grouping_bits)
        .agg(F.count(ACCOUNT).alias("account_count"), ad_minutes(), hours())
        .select("*", ad_minutes_per_hour())
    )


def pod_minutes_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly Premium ad minutes by ad break, pivoted to one column per device class."""
    seconds = F.col("ad_time_watched")
    columns = {
        name.lower(): F.when(F.col("devices") == name, seconds)
        for name in DEVICE_CLASSES
    }
    columns["total"] = seconds
    return (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col("account_entitlement") == PREMIUM)
        .groupBy(week_start(DAY).alias("week_start"), "ad_pod_name")
        .agg(
            *[
                (F.zeroifnull(F.sum(value)) / SECONDS_PER_MINUTE).alias(
                    f"{name}_minutes"
                )
                for name, value in columns.items()
            ]
        )
    )


def ad_rate_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Premium ad rate week over week, by content type and device class."""
    keys = ("content_types", "devices")
    prev_week = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col("account_entitlement") == PREMIUM)
        .withColumn("content_types", F.lower("content_types"))
        .groupBy(week_start(DAY).alias("week_start"), *keys)
        .agg(ad_minutes(), hours())
        .select("*", ad_minutes_per_hour())
        .withColumn("previous_rate", F.max("ad_minutes_per_hour").over(prev_week))
        .withColumn("rate_ratio", ratio_or_null("ad_minutes_per_hour", "previous_rate"))
    )


def title_ad_rate_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rolling ad rate over the day and the six preceding calendar days."""
    window_7d = Window.partitionBy(TITLE).orderBy(F.unix_date(DAY)).rangeBetween(-6, 0)
    return (
        read_table(spark, data_dir, "fact_history")
        .filter(F.col(TITLE).isNotNull())
        .groupBy(TITLE, DAY)
        .agg(*sums("ad_time_watched", WITH_ADS))
        .select(
            TITLE,
            DAY,
            F.count("*").over(window_7d).cast("int").alias("active_days"),
            (F.sum("ad_time_watched").over(window_7d) / SECONDS_PER_MINUTE).alias(
                "ad_minutes"
            ),
            (F.sum(WITH_ADS).over(window_7d) / SECONDS_PER_HOUR).alias("hours"),
        )
        .select("*", ad_minutes_per_hour())
    )


def ad_completion_by_pod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ads watched with ads served by ad break, ad length and device class.

    Players sometimes report more ads watched than were served, so the rate can exceed 1.
    """
    served = F.col("ad_served")
    viewed = F.col("ad_viewed")
    return (
        read_table(spark, data_dir, "fact_history")
        .filter((served > 0) & viewed.isNotNull())
        .groupBy("ad_pod_name", "silver_ad_duration", "devices")
        .agg(
            F.count("*").alias("break_count"),
            F.sum(served).alias("ads_served"),
            F.sum(viewed).alias("ads_viewed"),
            (F.sum(viewed) / F.sum(served)).alias("completion_rate"),
            F.count_if(viewed < served).alias("cut_short_count"),
            F.count_if(viewed > served).alias("over_count"),
        )
    )


def ad_rate_anomaly_days(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    tolerance: float = 0.5,
) -> DataFrame:
    """Flag days when a device class's ads per hour deviate from the median of preceding days."""
    baseline_window = Window.partitionBy("devices").orderBy(F.unix_date(DAY))
    baseline_window = baseline_window.rangeBetween(-lookback_days, -1)
    rate = F.col("ads_per_hour")
    baseline = F.col("baseline")
    baseline_days = F.count("*").over(baseline_window).cast("int")
    median = F.percentile(rate, 0.5).over(baseline_window)
    flag = first_match(
        [
            (baseline.isNull(), "unknown"),
            (rate < (1 - tolerance) * baseline, "low"),
            (rate > (1 + tolerance) * baseline, "high"),
        ],
        "normal",
    )
    ads_per_hour = F.zeroifnull("ad_viewed") * SECONDS_PER_HOUR / F.col(WITH_ADS)
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(DAY, "devices")
        .agg(*sums("ad_viewed", WITH_ADS))
        .filter(is_positive(F.col(WITH_ADS)))
        .select(DAY, "devices", ads_per_hour.alias("ads_per_hour"))
        .withColumn("baseline_days", baseline_days)
        .withColumn(
            "baseline", F.when(F.col("baseline_days") >= min_baseline_days, median)
        )
        .withColumn("flag", flag)
    )
