"""Daily tier snapshots and their joins to viewing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.dates import day_bitmask, is_day_in_bitmask, month_start
from viewtally.functions.labels import PREMIUM
from viewtally.operators.joins import join_dimension, materialize_for_size_estimate
from viewtally.schemas import ACCOUNT, DAY

ACCOUNT_DAY = [ACCOUNT, DAY]
ACCOUNT_MONTH = [ACCOUNT, "month_start"]


def select_snapshots(account_days: DataFrame, tier: str | None = None) -> DataFrame:
    """Select snapshots with a non-null account, optionally filtered to one tier.

    The join keys are named to match the viewing records. Duplicates are preserved.
    """
    snapshots = account_days.filter(F.col(ACCOUNT).isNotNull())
    if tier is not None:
        snapshots = snapshots.filter(F.col("entitlement") == tier)
    return snapshots.select(ACCOUNT, F.col("report_date").alias(DAY), "entitlement")


def select_known_tier_snapshots(account_days: DataFrame) -> DataFrame:
    """Return the rows of ``select_snapshots`` with a non-null tier."""
    return select_snapshots(account_days).filter(F.col("entitlement").isNotNull())


def build_member_months(account_days: DataFrame, tier: str = PREMIUM) -> DataFrame:
    """Encode the days on which each account held the tier as one ``held_days`` bitmask per month.

    This gives joins up to 30 times fewer rows to transfer than the daily snapshots.
    """
    return (
        select_snapshots(account_days, tier)
        .groupBy(ACCOUNT, month_start(DAY).alias("month_start"))
        .agg(day_bitmask(DAY).alias("held_days"))
    )


def reported_days(account_days: DataFrame) -> DataFrame:
    """Return one row per account and snapshot date, with ``is_premium`` if any tier is Premium."""
    is_premium = F.bool_or(F.col("entitlement").eqNullSafe(PREMIUM))
    return (
        select_snapshots(account_days)
        .groupBy(*ACCOUNT_DAY)
        .agg(is_premium.alias("is_premium"))
    )


def filter_by_tier(
    viewing: DataFrame,
    account_days: DataFrame,
    tier: str = PREMIUM,
    *,
    store_members: bool = False
) -> DataFrame:
    """Filter viewing records to accounts that held the tier on the viewing date.

    Duplicate snapshots never cause fan-out. With ``store_members``, even a small snapshot table is
    scanned only once, at the cost of one write to scratch storage.
    """
    member_months = materialize_for_size_estimate(
        build_member_months(account_days, tier), always=store_members
    )
    return (
        join_dimension(
            viewing.withColumn("month_start", month_start(DAY)),
            member_months,
            ACCOUNT_MONTH,
        )
        .filter(is_day_in_bitmask(DAY, "held_days"))
        .select(*viewing.columns, F.lit(tier).alias("account_entitlement"))
    )


def join_on_member_days(totals: DataFrame, member_months: DataFrame) -> DataFrame:
    """Join totals per account and day, which cannot be skewed, to ``build_member_months`` output.

    Totals for days on which the account did not hold the tier are dropped.
    """
    joined = totals.withColumn("month_start", month_start(DAY)).join(
        member_months, ACCOUNT_MONTH
    )
    return joined.filter(is_day_in_bitmask(DAY, "held_days"))


def attach_all_tiers(viewing: DataFrame, account_days: DataFrame) -> DataFrame:
    """Left join tiers by account and day. Records fan out to one row per distinct tier."""
    tiers = select_snapshots(account_days).withColumnRenamed(
        "entitlement", "account_entitlement"
    )
    return join_dimension(viewing, tiers.distinct(), ACCOUNT_DAY, "left")


def weight_by_snapshots(
    viewing: DataFrame, account_days: DataFrame, tier: str = PREMIUM
) -> DataFrame:
    """Filter viewing records to the tier, adding the number of matching snapshots as ``copies``.

    Sums weighted by ``copies`` equal those over a join to the raw snapshots, without the fan-out.
    """
    snapshot_counts = (
        select_snapshots(account_days, tier)
        .groupBy(*ACCOUNT_DAY)
        .agg(F.count("*").alias("copies"))
    )
    matched = join_dimension(viewing, snapshot_counts, ACCOUNT_DAY)
    return matched.withColumn("account_entitlement", F.lit(tier))


def is_other_tier(tier: str) -> Column:
    """Return a predicate matching facts or cells whose tier is null or differs from ``tier``."""
    return ~F.col("account_entitlement").eqNullSafe(tier)


def tier_precedence() -> Column:
    """Return the sort key for tiers reported on one day: Premium first, then code point order."""
    return F.struct((F.col("entitlement") != PREMIUM).alias("is_other"), "entitlement")


def last_reported_tier(date_col: str) -> Column:
    """Return an aggregate selecting the latest tier, with ties broken by ``tier_precedence``."""
    return F.min_by("entitlement", F.struct(-F.unix_date(date_col), tier_precedence()))


def get_tier_date_ranges(account_days: DataFrame) -> DataFrame:
    """Return the first and last snapshot date for each account and non-null tier."""
    return (
        select_known_tier_snapshots(account_days)
        .groupBy(ACCOUNT, "entitlement")
        .agg(F.min(DAY).alias("first_date"), F.max(DAY).alias("last_date"))
    )


def get_latest_tiers(date_ranges: DataFrame) -> DataFrame:
    """Reduce ``get_tier_date_ranges`` output to one row per account, with its latest tier.

    The result has the same schema as the input and is unaffected by row order or duplicates, so
    stored results can be merged incrementally with new date ranges.
    """
    return date_ranges.groupBy(ACCOUNT).agg(
        last_reported_tier("last_date").alias("entitlement"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
