"""Data quality checks on the inputs, and reports that explain discrepancies between tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.labels import PREMIUM, first_match, is_wrestling
from viewtally.functions.measures import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    content_start,
    hours,
    record_count,
    sums,
)
from viewtally.functions.numbers import DECIMAL_18_2, round_float_noise, ratio_or_null
from viewtally.functions.text import trim_white_space
from viewtally.operators.cells import build_daily_sums, shown_hours, shown_minutes
from viewtally.operators.lookups import normalize_duration_lookup
from viewtally.operators.tiers import (
    ACCOUNT_DAY,
    build_member_months,
    join_on_member_days,
    select_snapshots,
)
from viewtally.operators.viewing import on_demand
from viewtally.schemas import DAY, NO_ADS, TITLE, WITH_ADS
from viewtally.sources import read_table


def viewing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of all raw viewing for nulls, blanks, padding and spelling drift.

    ``folded_count`` below ``distinct_count`` means that values differ only in case or padding.
    """
    viewing = read_table(spark, data_dir, "viewing_records")
    string_columns = [name for name, dtype in viewing.dtypes if dtype == "string"]
    value = F.col("value")
    trimmed = trim_white_space("value")
    quality_checks = {
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value != trimmed,
    }
    placeholder_rows = spark.range(1).select(
        F.explode(F.lit(string_columns)).alias("column_name"),
        F.lit(0).alias("record_count"),
    )
    return (
        viewing.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(record_count())
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name", F.lower(trimmed).alias("folded"))
        .agg(
            *[
                F.sum(F.when(has_issue, F.col("record_count")).otherwise(0)).alias(name)
                for name, has_issue in quality_checks.items()
            ],
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
        .groupBy("column_name")
        .agg(
            *sums(*quality_checks, "distinct_count"),
            F.count("folded").alias("folded_count"),
            F.max("max_length").alias("max_length"),
        )
    )


def title_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each watched title for missing, duplicate or conflicting duration lookup entries.

    ``extra_rows`` is the number of excess facts caused by join fan-out on duplicate lookup rows.
    """
    lookup_counts = (
        normalize_duration_lookup(read_table(spark, data_dir, "title_durations"))
        .groupBy(TITLE)
        .agg(
            F.count("*").alias("lookup_rows"),
            F.count_distinct("set_duration").alias("duration_count"),
        )
    )
    lookup_rows = F.col("lookup_rows")
    duration_count = F.col("duration_count")
    status = first_match(
        [
            (duration_count == 0, "missing"),
            (duration_count > 1, "conflicting"),
            (lookup_rows > 1, "repeated"),
        ],
        "ok",
    )
    extra_rows = F.col("record_count") * F.greatest(lookup_rows - 1, F.lit(0))
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(F.col(TITLE).isNotNull())
        .groupBy(TITLE)
        .agg(record_count())
        .join(lookup_counts, TITLE, "left")
        .fillna(0)
        .withColumns({"extra_rows": extra_rows, "status": status})
    )


def entitlement_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily rows each entitlement join would produce, without materializing them.

    The main build keeps ``premium_rows``, the legacy report counts ``legacy_rows`` and the
    all-tier extract holds ``all_tier_rows``. ``unmatched_rows`` have no matching snapshot.
    """
    snapshot_counts = (
        select_snapshots(read_table(spark, data_dir, "account_days"))
        .groupBy(*ACCOUNT_DAY, "entitlement")
        .agg(F.count_if(F.col("entitlement") == PREMIUM).alias("premium_copies"))
        .groupBy(*ACCOUNT_DAY)
        .agg(F.count("*").alias("tiers"), *sums("premium_copies"))
    )
    rows_per_record = {
        "record_count": F.lit(1),
        "unmatched_rows": (F.col("tiers") == 0).cast("int"),
        "premium_rows": F.least("premium_copies", F.lit(1)),
        "legacy_rows": F.col("premium_copies"),
        "all_tier_rows": F.greatest("tiers", F.lit(1)),
    }
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(*ACCOUNT_DAY)
        .agg(F.count("*").alias("records"))
        .join(snapshot_counts, ACCOUNT_DAY, "left")
        .fillna(0)
        .groupBy(DAY)
        .agg(
            *[
                F.sum(F.col("records") * n).alias(name)
                for name, n in rows_per_record.items()
            ]
        )
    )


def franchise_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wrestling franchise's daily Premium starts in raw viewing and the dashboard."""
    wrestling = (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .filter(is_wrestling(F.col("franchise")))
        .groupBy(*ACCOUNT_DAY)
        .agg(content_start())
    )
    raw = join_on_member_days(
        wrestling, build_member_months(read_table(spark, data_dir, "account_days"))
    )
    dash = read_table(spark, data_dir, "daily_dash").filter(
        (F.col("account_entitlement") == PREMIUM)
        & (F.lower("content_types") == "tv-wwe")
    )
    starts = F.zeroifnull(F.sum("content_start"))
    difference = F.zeroifnull("dash_starts") - F.zeroifnull("raw_starts")
    status = first_match(
        [
            (F.col("dash_starts").isNull(), "raw_only"),
            (F.col("raw_starts").isNull(), "dash_only"),
            (difference == 0, "equal"),
        ],
        "different",
    )
    return (
        raw.groupBy(DAY)
        .agg(starts.alias("raw_starts"))
        .join(dash.groupBy(DAY).agg(starts.alias("dash_starts")), DAY, "full")
        .withColumns({"difference": difference, "status": status})
    )


def hours_basis_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gap between backfill hours (excluding ads) and main build hours (including ads).

    ``one_sided_rows`` have only one of the two play times, so they widen the gap even without ads.
    """
    hours_with_ads = F.sum(WITH_ADS) / SECONDS_PER_HOUR
    gap_hours = (F.sum(WITH_ADS) - F.sum(NO_ADS)) / SECONDS_PER_HOUR
    return (
        read_table(spark, data_dir, "fact_history")
        .groupBy(DAY, F.lower("content_types").alias("content_types"))
        .agg(
            hours_with_ads.alias("hours_with_ads"),
            (F.sum(NO_ADS) / SECONDS_PER_HOUR).alias("hours_no_ads"),
            gap_hours.alias("gap_hours"),
            ratio_or_null(gap_hours, hours_with_ads).alias("gap_share"),
            F.count_if(F.isnull(WITH_ADS) != F.isnull(NO_ADS)).alias("one_sided_rows"),
        )
    )


def title_dash_dropped_viewing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily viewing by whether the title dashboard keeps or drops it, and why."""
    # Pre-aggregate to one row per title, label and day so popular titles do not skew the windows.
    daily_totals = (
        read_table(spark, data_dir, "fact_history")
        .groupBy(TITLE, F.lower("content_types").alias("label"), DAY)
        .agg(record_count(), *sums("num_views_started", WITH_ADS))
    )
    label_window = Window.partitionBy(TITLE).orderBy("label").rangeBetween(0, 0)
    max_label_hours = F.max("label_hours").over(Window.partitionBy(TITLE))
    outcome = first_match(
        [
            (F.col(TITLE).isNull(), "no_title"),
            (F.col("label").isNull(), "no_label"),
            (F.col("label_hours").eqNullSafe(max_label_hours), "kept"),
        ],
        "minor_label",
    )
    return (
        daily_totals.withColumn(
            "label_hours", shown_hours(F.sum(WITH_ADS).over(label_window))
        )
        .withColumn("outcome", outcome)
        .groupBy(DAY, "outcome")
        .agg(*sums("record_count"), content_start(), hours())
    )


def rollup_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's exact totals with the sums of its rounded cells.

    ``vanished_cells`` have non-zero ad time that rounds to 0 minutes.
    """
    cell_minutes = shown_minutes(F.col("ad_seconds"))
    cell_hours = shown_hours(F.col("played_seconds")).cast(DECIMAL_18_2)
    rounds_to_zero = (cell_minutes == 0) & (round_float_noise(F.col("ad_seconds")) != 0)
    return (
        build_daily_sums(read_table(spark, data_dir, "fact_history"))
        .groupBy(DAY)
        .agg(
            F.count("*").alias("cell_count"),
            (F.sum("ad_seconds") / SECONDS_PER_MINUTE).alias("exact_minutes"),
            F.sum(cell_minutes).alias("shown_minutes"),
            (F.sum("played_seconds") / SECONDS_PER_HOUR).alias("exact_hours"),
            F.sum(cell_hours).cast("double").alias("shown_hours"),
            F.count_if(rounds_to_zero).alias("vanished_cells"),
        )
    )
