"""Linear regressions between ad time and viewing, computed in closed form from aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions import labels
from viewtally.functions.dates import week_start
from viewtally.functions.measures import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    ad_seconds,
    sums,
)
from viewtally.functions.numbers import round_float_noise, exceeds
from viewtally.operators.joins import join_dimension, materialize_for_size_estimate
from viewtally.operators.tiers import select_snapshots
from viewtally.operators.viewing import has_plausible_seconds, on_demand
from viewtally.schemas import ACCOUNT, DAY, NO_ADS, TITLE, WITH_ADS
from viewtally.sources import materialize, read_table

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def title_ad_time_regression(
    spark: SparkSession, data_dir: str, *, min_points: int = 10
) -> DataFrame:
    """Regress viewers' daily ad minutes on content hours, with an intercept and slope per title."""
    x = F.col(NO_ADS) / SECONDS_PER_HOUR
    y = F.col("ad_time_watched") / SECONDS_PER_MINUTE
    x_varies, y_varies = (
        round_float_noise(F.min(column)) < round_float_noise(F.max(column))
        for column in (NO_ADS, "ad_time_watched")
    )
    slope = F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    r_squared = F.try_divide(slope * F.covar_pop(x, y), F.var_pop(y))
    return (
        read_table(spark, data_dir, "fact_history")
        .dropna(subset=[ACCOUNT, TITLE, "ad_time_watched", NO_ADS])
        .groupBy(TITLE, ACCOUNT, DAY)
        .agg(*sums(NO_ADS, "ad_time_watched"))
        .groupBy(TITLE)
        .agg(
            F.count("*").alias("point_count"),
            F.when(x_varies, slope).alias("minutes_per_hour"),
            (F.avg(y) - slope * F.avg(x)).alias("base_minutes"),
            F.when(y_varies, r_squared).alias("r_squared"),
        )
        .filter(
            (F.col("point_count") >= min_points) & F.col("minutes_per_hour").isNotNull()
        )
    )


def ad_rate_effect_on_viewing(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_changes: Sequence[float] = (-2.0, -1.0, 1.0, 2.0)
) -> DataFrame:
    """Estimate the effect of ad rate changes on weekly viewing hours for each content type.

    An account's content hours are regressed on its ad rate from the previous week, because
    same-week hours are the rate's denominator. Content preferences expose heavy and light viewers
    to different rates, so the model removes account-by-tier and week fixed effects. Time-varying
    confounders remain, so use the result to plan an experiment, not to replace one.

    Returns one row per content type and change in ad minutes per hour. ``hours_per_ad_minute`` is
    the change in a viewer's weekly hours per additional ad minute per hour; ``standard_error`` is
    clustered by account. ``hours_change`` applies that slope to the ``weekly_hours`` of returning
    viewers, with a 95% confidence interval from ``hours_change_low`` to ``hours_change_high``.
    Estimates are null if no account's rate varied. Originals are not a separate category, because
    that label depends on the run date. Records of any duration are included, but those with
    missing, empty or swapped play times have no ad rate and are excluded.
    """
    panel = _build_weekly_panel(
        read_table(spark, data_dir, "viewing_records"),
        read_table(spark, data_dir, "account_days"),
    )
    change = (
        F.col("rate_change") * F.col("weekly_viewers") * F.col("hours_per_ad_minute")
    )
    change_stderr = (
        F.abs("rate_change") * F.col("weekly_viewers") * F.col("standard_error")
    )
    return (
        _estimate_effects(materialize(panel))
        .withColumn(
            "rate_change", F.explode(F.lit([float(delta) for delta in rate_changes]))
        )
        .select(
            "content_types",
            "rate_change",
            "account_count",
            "ad_minutes_per_hour",
            "weekly_hours",
            "hours_per_ad_minute",
            "standard_error",
            change.alias("hours_change"),
            (change - _Z_SCORE_95 * change_stderr).alias("hours_change_low"),
            (change + _Z_SCORE_95 * change_stderr).alias("hours_change_high"),
            F.try_divide(change, "weekly_hours").alias("change_share"),
        )
    )


def _build_weekly_panel(viewing: DataFrame, account_days: DataFrame) -> DataFrame:
    """Return one row per account, content type and week, where the following week is complete.

    ``x`` and ``y`` are ``rate`` and ``next_hours`` demeaned by account, content type and tier.
    """
    secondary_genre = labels.secondary_genre(
        F.col("display_secondary_genre"), F.lit(False)
    )
    content_type = labels.content_type(
        F.col("franchise"), F.col("display_primary_genre"), F.col("secondary_genre")
    )
    week = week_start(DAY).alias("week_start")
    # Hash the tier: it is only compared for equality, and integers aggregate faster than strings.
    tier = F.xxhash64("entitlement")
    weekly_tiers = (
        select_snapshots(account_days)
        .groupBy(ACCOUNT, week)
        .agg(
            F.struct(F.min(tier).alias("lowest"), F.max(tier).alias("highest")).alias(
                "tiers"
            )
        )
    )
    week_window = Window.partitionBy(ACCOUNT, "content_types").orderBy(
        F.unix_date("week_start")
    )
    by_account_tier = Window.partitionBy(ACCOUNT, "content_types", "tiers")
    next_week_seconds = F.zeroifnull(F.sum(NO_ADS).over(week_window.rangeBetween(7, 7)))
    return (
        on_demand(viewing)
        .filter(has_plausible_seconds())
        .withColumn("secondary_genre", secondary_genre)
        .groupBy(ACCOUNT, content_type.alias("content_types"), week)
        .agg(
            *sums(NO_ADS),
            (SECONDS_PER_MINUTE * F.sum(ad_seconds()) / F.sum(WITH_ADS)).alias("rate"),
        )
        .join(weekly_tiers, [ACCOUNT, "week_start"], "left")
        .withColumn("next_hours", next_week_seconds / SECONDS_PER_HOUR)
        .filter(F.date_add("week_start", 13) <= viewing.select(F.max(DAY)).scalar())
        .withColumns(
            {
                "x": F.col("rate") - F.avg("rate").over(by_account_tier),
                "y": F.col("next_hours") - F.avg("next_hours").over(by_account_tier),
            }
        )
        .select(ACCOUNT, "content_types", "week_start", "rate", "next_hours", "x", "y")
    )


def _estimate_effects(panel: DataFrame) -> DataFrame:
    """Regress ``y`` on ``x`` with week fixed effects and standard errors clustered by account."""
    weekly_stats = materialize_for_size_estimate(
        panel.groupBy("content_types", "week_start").agg(
            F.avg("x").alias("week_x"),
            F.avg("y").alias("week_y"),
            F.count("*").alias("viewers"),
            *sums("rate", "next_hours"),
        )
    )
    x = F.col("x") - F.col("week_x")
    y = F.col("y") - F.col("week_y")
    account_sums = (
        join_dimension(panel, weekly_stats, ["content_types", "week_start"])
        .groupBy("content_types", ACCOUNT)
        .agg(F.sum(x * y).alias("xy"), F.sum(x * x).alias("xx"))
    )
    xy, xx = F.col("xy"), F.col("xx")
    sum_xx = F.when(exceeds(F.sum(xx), 0), F.sum(xx))
    slope = F.sum(xy) / sum_xx
    sum_sq_scores = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    slopes = account_sums.groupBy("content_types").agg(
        F.count("*").alias("account_count"),
        slope.alias("hours_per_ad_minute"),
        (F.sqrt(F.greatest(sum_sq_scores, F.lit(0))) / sum_xx).alias("standard_error"),
    )
    baselines = weekly_stats.groupBy("content_types").agg(
        (F.sum("rate") / F.sum("viewers")).alias("ad_minutes_per_hour"),
        F.avg("viewers").alias("weekly_viewers"),
        F.avg("next_hours").alias("weekly_hours"),
    )
    return slopes.join(baselines, "content_types")
