"""Replays of the date-dependent jobs, pinned to fixed dates in 2023.

The underlying jobs default to today as their run day. Pinning the dates makes the results
deterministic and consistent with the jobs' SQL definitions.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.dates import DateRange
from viewtally.functions.labels import (
    DEVICE_NAMES,
    DURATION_RANGES,
    DURATION_CORRECTIONS,
)
from viewtally.functions.rules import Rules
from viewtally.models import exits, forecast
from viewtally.plans import backfills, builds, dashboards, history, privacy, refresh
from viewtally.reports import completeness, labelling
from viewtally.streaming import tables

LAST_RUN_DAY = date(2023, 8, 6)

_MAIN_BUILD_DAYS = DateRange(date(2023, 5, 13), date(2023, 6, 4))

_EDITED_RULES = Rules(
    device_names={
        **DEVICE_NAMES,
        "Mobile": (*DEVICE_NAMES["Mobile"], "Android Tablet"),
    },
    tv_genres=("tv", "sports", "news"),
    duration_corrections={**DURATION_CORRECTIONS, 150: 120},
    spellings={"TV-Wwe": "TV-Wrestling"},
    duration_ranges={**DURATION_RANGES, 180: "180-209"},
)


def fact_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build the facts for 13 May to 4 June as of late on 5 June, New York time."""
    run_at = datetime(2023, 6, 6, 2, tzinfo=UTC)
    return builds.fact_table_build(
        spark, data_dir, out_dir, days=_MAIN_BUILD_DAYS, run_at=run_at, **options
    )


def main_build_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run the main build for 13 May to 4 June as of 5 June."""
    return builds.main_build_run(
        spark,
        data_dir,
        out_dir,
        days=_MAIN_BUILD_DAYS,
        run_day=date(2023, 6, 5),
        **options
    )


def all_tier_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run the all-tier extract for 1 to 12 May as of 13 May."""
    return builds.all_tier_extract(
        spark, data_dir, out_dir, run_day=date(2023, 5, 13), **options
    )


def legacy_ad_rate_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build the legacy report for 1 to 10 April as of 11 April."""
    return builds.legacy_ad_rate_table(
        spark, data_dir, out_dir, run_day=date(2023, 4, 11), **options
    )


def dash_build_from_user_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Build the dashboard as of 6 August with overrides for all five rule types."""
    return builds.dash_build_from_user_rules(
        spark, data_dir, out_dir, rules=_EDITED_RULES, run_day=LAST_RUN_DAY, **options
    )


def dash_backfill_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Backfill 1 August as of 2 August."""
    return backfills.dash_backfill_day(
        spark, data_dir, out_dir, run_day=date(2023, 8, 2), **options
    )


def dash_backfill_missing_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Backfill all missing days as of 6 August."""
    return backfills.dash_backfill_missing_days(
        spark, data_dir, out_dir, run_day=LAST_RUN_DAY, **options
    )


def dash_replace_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Restate 30 July to 1 August as of 2 August."""
    return backfills.dash_replace_days(
        spark, data_dir, out_dir, run_day=date(2023, 8, 2), **options
    )


def dash_restate_late_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Restate the days with late-arriving records loaded on or after 6 August."""
    return backfills.dash_restate_late_days(
        spark,
        data_dir,
        out_dir,
        loaded_since=datetime(2023, 8, 6),
        run_day=LAST_RUN_DAY,
        **options
    )


def history_roll_forward(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Merge all viewing into the history as of 6 August."""
    return history.history_roll_forward(
        spark, data_dir, out_dir, run_day=LAST_RUN_DAY, **options
    )


def full_refresh_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run the full refresh as of 6 August."""
    return refresh.full_refresh_with_restart(
        spark, data_dir, out_dir, run_day=LAST_RUN_DAY, **options
    )


def title_dash_refresh_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Refresh the title dashboard for all days from 25 March onwards."""
    return dashboards.title_dash_refresh_days(
        spark, data_dir, out_dir, days=DateRange(date(2023, 3, 25), date.max), **options
    )


def fact_retention_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Archive facts older than 90 days as of 5 June."""
    return privacy.fact_retention_archive(
        spark, data_dir, out_dir, run_day=date(2023, 6, 5), **options
    )


def stream_fact_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run the streaming fact append as of 6 August."""
    return tables.stream_fact_append(
        spark, data_dir, out_dir, run_day=LAST_RUN_DAY, **options
    )


def stream_daily_dash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run the streaming daily dashboard job as of 6 August."""
    return tables.stream_daily_dash(
        spark, data_dir, out_dir, run_day=LAST_RUN_DAY, **options
    )


def dash_reconciliation(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Reconcile the dashboard as of 6 August."""
    return completeness.dash_reconciliation(
        spark, data_dir, run_day=LAST_RUN_DAY, **options
    )


def secondary_genre_by_title(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Report secondary genres by title as of late on 1 August, New York time."""
    return labelling.secondary_genre_by_title(
        spark, data_dir, run_at=datetime(2023, 8, 2, 2, tzinfo=UTC), **options
    )


def originals_label_drift(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Report the label drift caused by a rebuild on 6 August."""
    return labelling.originals_label_drift(
        spark, data_dir, rebuild_day=LAST_RUN_DAY, **options
    )


def premium_exit_model(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score churn risk for members as of 8 July, training on the 10 June cohort's outcomes."""
    return exits.premium_exit_model(
        spark, data_dir, score_cutoff=date(2023, 7, 8), **options
    )


def ad_units_forecast(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast ad units for the two weeks after 22 July."""
    return forecast.ad_units_forecast(
        spark, data_dir, cutoff=date(2023, 7, 22), **options
    )
