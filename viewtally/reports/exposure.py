"""Account-level ad exposure reports: ad load, frequency, reach and ad break spacing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.dates import seconds_between, week_start
from viewtally.functions.labels import first_match
from viewtally.functions.measures import SECONDS_PER_MINUTE, ad_seconds, sums
from viewtally.functions.numbers import round_float_noise, exceeds, is_positive
from viewtally.operators.percentiles import exact_percentiles
from viewtally.operators.timelines import gaps, sessions, with_next_time
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, NO_ADS, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table

# Exclusive upper bounds of the weekly ad frequency bands.
FREQUENCY_LIMITS = (10, 30, 100)

# Rolling window lengths for reach, in days.
REACH_PERIODS = (1, 7, 28)


def weekly_ad_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by week and ad frequency band."""
    ad_units = F.col("ad_units")
    frequency_band = first_match(
        [
            (ad_units <= 0, "none"),
            *[(ad_units < n, f"under {n}") for n in FREQUENCY_LIMITS],
        ],
        f"{FREQUENCY_LIMITS[-1]} or more",
    )
    weekly_accounts = F.sum("account_count").over(Window.partitionBy("week_start"))
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(week_start(DAY).alias("week_start"), ACCOUNT)
        .agg(F.zeroifnull(round_float_noise(F.sum("ad_viewed"))).alias("ad_units"))
        .groupBy("week_start", frequency_band.alias("frequency_band"))
        .agg(F.count("*").alias("account_count"), *sums("ad_units"))
        .withColumn("account_share", F.col("account_count") / weekly_accounts)
    )


def account_ad_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of account-level ad minutes per hour, by tier and device class."""
    group_keys = ["account_entitlement", "devices"]
    rates_df = (
        read_table(spark, data_dir, "fact_history")
        .dropna(subset=[ACCOUNT, "ad_time_watched", WITH_ADS])
        .groupBy(ACCOUNT, *group_keys)
        .agg(*sums("ad_time_watched", WITH_ADS))
        .filter(is_positive(F.col(WITH_ADS)))
        .withColumn(
            "rate",
            F.try_divide(SECONDS_PER_MINUTE * F.col("ad_time_watched"), WITH_ADS),
        )
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return exact_percentiles(rates_df, group_keys, "rate", percentiles).select(
        *group_keys,
        F.col("value_count").alias("account_count"),
        *percentiles,
        F.col("max_value").alias("max_rate"),
    )


def rolling_ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of accounts that saw ads in rolling 1, 7 and 28-day windows.

    Each account is counted once per window, on its latest exposure date, which stays valid until
    its next exposure. Reach is then additive, so only aggregated counts are exploded across dates.
    """
    max_window_days = max(REACH_PERIODS)
    next_ad_date = F.lead(DAY).over(Window.partitionBy(ACCOUNT).orderBy(DAY))
    age = F.col("age")
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(F.col("ad_viewed") > 0)
        .select(ACCOUNT, DAY)
        .distinct()
        .withColumn(
            "stands_for", F.least(F.datediff(next_ad_date, DAY), F.lit(max_window_days))
        )
        .groupBy(DAY, "stands_for")
        .agg(F.count("*").alias("accounts"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
        .groupBy(F.date_add(DAY, age).alias(DAY))
        .agg(
            *[
                F.sum(F.when(age < days, F.col("accounts"))).alias(f"reach_{days}d")
                for days in REACH_PERIODS
            ]
        )
        .filter(F.col("reach_1d").isNotNull())
    )


def viewing_sessions(
    spark: SparkSession, data_dir: str, *, max_pause_seconds: int = 1800
) -> DataFrame:
    """Sessionize each account's viewing across titles and devices, with ad totals per session."""
    viewing_df = on_demand(read_table(spark, data_dir, "viewing_records")).withColumns(
        {
            "ad_units": F.col("ad_viewed"),
            "ad_seconds": ad_seconds(),
            "played_seconds": F.col(WITH_ADS),
        }
    )
    measures = ["ad_units", "ad_seconds", "played_seconds"]
    return sessions(
        viewing_df, ACCOUNT, "event_time", max_pause_seconds, measures, TITLE
    ).select(
        ACCOUNT,
        "session_start",
        "session_end",
        F.col("event_count").alias("record_count"),
        F.col("distinct_count").alias("title_count"),
        *measures,
    )


def ad_break_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per title, the seconds between an account's consecutive same-day ad breaks."""
    breaks_df = on_demand(read_table(spark, data_dir, "viewing_records")).filter(
        (F.col("ad_viewed") > 0) & F.col(TITLE).isNotNull()
    )
    gaps_df = materialize(
        gaps(breaks_df, [ACCOUNT, TITLE, DAY], "event_time").select(TITLE, "gap")
    )
    return exact_percentiles(gaps_df, [TITLE], "gap", {"median_gap": 0.5}).select(
        TITLE,
        F.col("value_count").alias("gap_count"),
        F.col("mean_value").alias("mean_gap"),
        "median_gap",
        F.col("min_value").alias("min_gap"),
    )


def ad_break_abandonment(
    spark: SparkSession,
    data_dir: str,
    *,
    band_seconds: int = 30,
    longest_band: int = 240,
    max_pause_seconds: int = 1800,
) -> DataFrame:
    """Compute the rate at which viewers abandon a title after an ad break, by position and length.

    A viewer continued if their next record for the title, on any date, starts at most
    ``max_pause_seconds`` after this one ends, or if content followed a preroll in the same record.
    Playback also ends naturally, so break lengths are comparable only within one ``ad_pod_name``.
    ``seconds_from`` is the lower bound of the length band. Duplicate records count once.
    """
    band = (
        F.floor(F.least(ad_seconds(), F.lit(longest_band)) / band_seconds)
        * band_seconds
    )
    is_preroll = F.lower(F.trim("promo_video_position")).rlike("^pre[ _-]?roll")
    viewing_df = on_demand(read_table(spark, data_dir, "viewing_records")).select(
        ACCOUNT,
        TITLE,
        "event_time",
        F.col("promo_video_position").alias("ad_pod_name"),
        F.when(ad_seconds() > 0, band.cast("int")).alias("seconds_from"),
        WITH_ADS,
        (is_preroll & (F.col(NO_ADS) > 0)).alias("reached_content"),
    )
    pause = seconds_between(F.col("event_time"), F.col("next_time")) - F.col(WITH_ADS)
    has_continued = (
        F.col("reached_content") | ~exceeds(pause, max_pause_seconds)
    ).eqNullSafe(True)
    return (
        with_next_time(viewing_df, [ACCOUNT, TITLE], "event_time")
        .filter(F.col("seconds_from").isNotNull())
        .groupBy(ACCOUNT, TITLE, "event_time", "ad_pod_name", "seconds_from")
        .agg(F.bool_and(~has_continued).alias("is_stop"))
        .groupBy("ad_pod_name", "seconds_from")
        .agg(
            F.count("*").alias("break_count"), F.count_if("is_stop").alias("stop_count")
        )
        .withColumn("stop_rate", F.col("stop_count") / F.col("break_count"))
    )


def daily_ad_cap_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    cap_minutes: Sequence[int] = (5, 10, 15, 20, 30),
) -> DataFrame:
    """Simulate each daily cap on ad minutes, reporting capped viewer days and lost time per week.

    A viewer day is an account-date pair with any ads; ``lost_minutes`` is ad time above the cap.
    """
    cap_seconds = SECONDS_PER_MINUTE * F.col("cap_minutes")
    daily_seconds = F.col("seconds")
    lost_seconds = F.sum(F.greatest(daily_seconds - cap_seconds, F.lit(0)))
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(ad_seconds() > 0)
        .groupBy(ACCOUNT, DAY)
        .agg(F.sum(ad_seconds()).alias("seconds"))
        .withColumn("cap_minutes", F.explode(F.lit(sorted(set(cap_minutes)))))
        .groupBy(week_start(DAY).alias("week_start"), "cap_minutes")
        .agg(
            F.count("*").alias("viewer_days"),
            F.count_if(exceeds(daily_seconds, cap_seconds)).alias("capped_days"),
            (F.sum(daily_seconds) / SECONDS_PER_MINUTE).alias("ad_minutes"),
            (lost_seconds / SECONDS_PER_MINUTE).alias("lost_minutes"),
            (lost_seconds / F.sum(daily_seconds)).alias("lost_share"),
        )
    )
