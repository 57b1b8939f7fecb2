"""Reports on account tier history and Premium churn."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from viewtally.functions.dates import day_bitmask, month_start, bitmask_to_date_ranges
from viewtally.functions.labels import first_match
from viewtally.functions.measures import (
    SECONDS_PER_MINUTE,
    ad_seconds,
    hours,
    record_count,
    sums,
)
from viewtally.functions.numbers import is_positive
from viewtally.operators.skew import route_hot_keys, aggregate_within_keys
from viewtally.operators.tiers import (
    ACCOUNT_DAY,
    select_known_tier_snapshots,
    last_reported_tier,
    build_member_months,
    join_on_member_days,
    tier_precedence,
)
from viewtally.operators.viewing import on_demand
from viewtally.schemas import ACCOUNT, DAY, NO_ADS, WITH_ADS
from viewtally.sources import read_table

# Lower bound of the open-ended top band, in ad minutes per hour.
TOP_RATE_BAND = 10


def account_day_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the account snapshots. ``tier_count`` above 1 indicates conflicting tiers."""
    keys = [ACCOUNT, "report_date"]

    def count_tiers(df: DataFrame) -> DataFrame:
        tiers_df = df.groupBy(*keys, "entitlement").agg(
            F.count("*").alias("copy_count")
        )
        return tiers_df.withColumn(
            "tier_count", F.count("*").over(Window.partitionBy(*keys))
        )

    return aggregate_within_keys(
        read_table(spark, data_dir, "account_days"), keys, count_tiers
    )


def tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily snapshots into contiguous date ranges per account and tier."""
    # Gaps and islands: ranges adjacent across months have the same number of prior missing days.
    tier_window = Window.partitionBy(ACCOUNT, "entitlement").orderBy("first")
    island_id = F.unix_date("last") - F.sum("day_count").over(tier_window)
    return (
        select_known_tier_snapshots(read_table(spark, data_dir, "account_days"))
        .groupBy(ACCOUNT, "entitlement", month_start(DAY).alias("month_start"))
        .agg(day_bitmask(DAY).alias("held_days"))
        .select(
            ACCOUNT,
            "entitlement",
            F.inline(bitmask_to_date_ranges("month_start", F.col("held_days"))),
        )
        .withColumn("day_count", F.datediff("last", "first") + 1)
        .withColumn("spell", island_id)
        .groupBy(ACCOUNT, "entitlement", "spell")
        .agg(
            F.min("first").alias("valid_from"),
            F.max("last").alias("valid_to"),
            F.sum("day_count").cast("int").alias("day_count"),
        )
        .drop("spell")
    )


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts for each month-over-month tier transition.

    An account's monthly tier comes from its last snapshot that month. ``to_tier`` is null if it has
    no snapshot in the next month. The latest month is excluded because it has no next month yet.
    """
    tiers_df = select_known_tier_snapshots(read_table(spark, data_dir, "account_days"))
    latest_month = tiers_df.select(month_start(F.max(DAY))).scalar()
    next_tier = F.when(
        _has_next_month(), F.lead("from_tier").over(_account_month_window())
    )
    return (
        tiers_df.groupBy(ACCOUNT, month_start(DAY).alias("month_start"), "entitlement")
        .agg(F.max(DAY).alias("last_date"))
        .repartition(ACCOUNT)
        .groupBy(ACCOUNT, "month_start")
        .agg(last_reported_tier("last_date").alias("from_tier"))
        .withColumn("to_tier", next_tier)
        .filter(F.col("month_start") < latest_month)
        .groupBy("month_start", "from_tier", "to_tier")
        .agg(F.count("*").alias("account_count"))
    )


def viewing_by_last_known_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily viewing by each account's last known tier, with no lookback limit.

    The as-of join unions daily viewing totals with the snapshots and forward-fills the latest
    snapshot per account, which avoids joining viewing rows to every earlier snapshot.
    """
    viewing_df = (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(*ACCOUNT_DAY)
        .agg(record_count(), *sums(WITH_ADS))
    )
    tiers_df = select_known_tier_snapshots(read_table(spark, data_dir, "account_days"))
    # Duplicate snapshots do not affect the result, so only hot keys justify a deduplication shuffle.
    tiers_df = route_hot_keys(
        tiers_df, [ACCOUNT], lambda df: df, lambda df: df.distinct()
    )
    is_viewing = F.col("entitlement").isNull()
    fill_window = (
        Window.partitionBy(ACCOUNT)
        .orderBy(DAY, is_viewing, tier_precedence().desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    snapshot = F.when(~is_viewing, F.struct(F.col(DAY).alias("day"), "entitlement"))
    match_kind = first_match(
        [
            (F.col("known.day") == F.col(DAY), "same_day"),
            (F.col("known").isNotNull(), "carried"),
        ],
        "none",
    )
    return (
        viewing_df.unionByName(tiers_df, allowMissingColumns=True)
        .withColumn("known", F.last(snapshot, ignorenulls=True).over(fill_window))
        .filter(is_viewing)
        .select(
            DAY,
            "known.entitlement",
            match_kind.alias("match_kind"),
            "record_count",
            WITH_ADS,
        )
        .groupBy(DAY, "entitlement", "match_kind")
        .agg(*sums("record_count"), hours())
    )


def premium_exit_by_ad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Premium churn rate by band of ad minutes per hour.

    An account has churned if it has no Premium days in the next month. The month of the latest
    snapshot is excluded because it has no next month yet.
    """
    account_days_df = read_table(spark, data_dir, "account_days")
    latest_month = account_days_df.select(month_start(F.max("report_date"))).scalar()
    member_months_df = build_member_months(account_days_df).withColumn(
        "exits", ~_has_next_month()
    )
    daily_viewing_df = (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .dropna(subset=[WITH_ADS, NO_ADS])
        .groupBy(*ACCOUNT_DAY)
        .agg(F.sum(ad_seconds()).alias("ad_seconds"), *sums(WITH_ADS))
    )
    ad_rate = SECONDS_PER_MINUTE * F.col("ad_seconds") / F.col(WITH_ADS)
    rate_band = F.least(F.greatest(ad_rate, F.lit(0)), F.lit(TOP_RATE_BAND)).cast("int")
    return (
        join_on_member_days(daily_viewing_df, member_months_df)
        .groupBy(ACCOUNT, "month_start", "exits")
        .agg(*sums("ad_seconds", WITH_ADS))
        .filter(is_positive(F.col(WITH_ADS)) & (F.col("month_start") < latest_month))
        .groupBy("month_start", rate_band.alias("rate_band"))
        .agg(
            F.count("*").alias("account_count"), F.count_if("exits").alias("exit_count")
        )
        .withColumn("exit_rate", F.col("exit_count") / F.col("account_count"))
    )


def _account_month_window() -> WindowSpec:
    return Window.partitionBy(ACCOUNT).orderBy("month_start")


def _has_next_month() -> Column:
    next_month = F.lead("month_start").over(_account_month_window())
    return next_month.eqNullSafe(F.add_months("month_start", 1))
