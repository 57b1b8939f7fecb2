"""Jobs that detect and backfill gaps in the daily dashboard caused by late-arriving data."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import (
    DateRange,
    timestamp_ntz_literal,
    date_filter,
    get_business_date,
)
from viewtally.functions.labels import PREMIUM
from viewtally.functions.measures import record_count, sums
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.cells import HoursBasis, build_daily_cells
from viewtally.operators.columns import align_duration_schema
from viewtally.operators.facts import FactInputs, build_facts
from viewtally.operators.tiers import (
    ACCOUNT_DAY,
    is_other_tier,
    build_member_months,
    join_on_member_days,
)
from viewtally.operators.viewing import is_late, on_demand
from viewtally.schemas import DAY
from viewtally.sources import Warehouse, days_in, read_table

_RESTATED_DAYS = 3


def dash_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days that have Premium on-demand viewing but no dashboard rows."""
    return _find_unreported_days(
        read_table(spark, data_dir, "viewing_records"),
        read_table(spark, data_dir, "account_days"),
        reported=days_in(read_table(spark, data_dir, "daily_dash")),
    )


def dash_backfill_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute one day from raw viewing and append it to ``daily_dash``. Hours exclude ads.

    Not idempotent: existing rows are retained, so a rerun duplicates the day. Use
    ``dash_replace_days`` to overwrite instead. Fails if the table's durations are already strings.
    ``day`` defaults to the day before ``run_day``.
    """
    run_day = run_day or get_business_date()
    days = [day] if day else DateRange.before(run_day, 1)
    facts = build_facts(FactInputs.read(spark, data_dir).on(days), run_day, rules=rules)
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    return dash.append(build_daily_cells(facts, HoursBasis.NO_ADS)).read()


def dash_backfill_missing_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    days_per_commit: int = 31,
) -> DataFrame:
    """Backfill all missing days in ``daily_dash``. Supports numeric and string-range durations.

    Each batch of days is committed atomically, and missing days are derived from the table itself,
    so rerunning an interrupted job resumes it. Backfilled hours exclude ads.
    """
    if days_per_commit < 1:
        raise ValueError(f"days_per_commit must be at least 1, not {days_per_commit}")
    inputs = FactInputs.read(spark, data_dir)
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    missing_days = days_in(
        _find_unreported_days(inputs.viewing_records, inputs.account_days, dash.days())
    )
    for start in range(0, len(missing_days), days_per_commit):
        batch_days = missing_days[start : start + days_per_commit]
        facts = build_facts(inputs.on(batch_days), run_day, rules=rules)
        dash.append(
            align_duration_schema(
                dash.schema, build_daily_cells(facts, HoursBasis.NO_ADS), rules
            )
        )
    return dash.read()


def dash_replace_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    hours_basis: HoursBasis = HoursBasis.WITH_ADS,
) -> DataFrame:
    """Recompute ``days`` from raw viewing and overwrite their partitions in ``daily_dash``.

    The job is idempotent and leaves other partitions untouched. ``days`` defaults to the three
    days before ``run_day``.
    """
    run_day = run_day or get_business_date()
    days = days or DateRange.before(run_day, _RESTATED_DAYS)
    facts = build_facts(FactInputs.read(spark, data_dir).on(days), run_day, rules=rules)
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    cells = align_duration_schema(
        dash.schema, build_daily_cells(facts, hours_basis), rules
    )
    return dash.replace_days(cells, days).read()


def dash_restate_late_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loaded_since: datetime | None = None,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute the Premium cells in ``daily_dash`` for each day with newly loaded records.

    Set ``loaded_since`` to the previous run's start time, in the time zone of ``loaded_at``, to
    pick up late-arriving data automatically. It defaults to the start of the day before
    ``run_day``. Rows for other tiers are preserved. If an already reported day has only new late
    records, its raw viewing has been purged, so it is skipped and listed in ``unrestated_days``.
    """
    run_day = run_day or get_business_date()
    loaded_since = loaded_since or datetime.combine(
        DateRange.before(run_day, 1).first, time()
    )
    warehouse = Warehouse(spark, out_dir)
    inputs = FactInputs.read(spark, data_dir)
    dash = warehouse.working_copy(data_dir, "daily_dash")

    is_new = F.col("loaded_at") >= timestamp_ntz_literal(loaded_since)
    affected_days = days_in(on_demand(inputs.viewing_records.filter(is_new)))
    reported_days = days_in(dash.read(affected_days).filter(~is_other_tier(PREMIUM)))
    purged_day_counts = (
        inputs.on(reported_days)
        .viewing_records.groupBy(DAY)
        .agg(record_count(), F.bool_and(is_new & is_late()).alias("is_purged"))
        .filter("is_purged")
        .drop("is_purged")
    )
    skipped_days = warehouse.table("unrestated_days").replace(purged_day_counts).days()

    days = [day for day in affected_days if day not in skipped_days]
    cells = build_daily_cells(build_facts(inputs.on(days), run_day, rules=rules))
    restated_cells = align_duration_schema(dash.schema, cells, rules)
    return dash.replace_days(restated_cells, days, keep=is_other_tier(PREMIUM)).read()


def _find_unreported_days(
    viewing: DataFrame, account_days: DataFrame, reported: list[date]
) -> DataFrame:
    account_day_counts = (
        on_demand(viewing.filter(~date_filter(DAY, reported)))
        .groupBy(*ACCOUNT_DAY)
        .agg(record_count(), F.max("loaded_at").alias("loaded_at"))
    )
    return (
        join_on_member_days(
            account_day_counts,
            build_member_months(
                account_days.filter(~date_filter("report_date", reported))
            ),
        )
        .groupBy(DAY)
        .agg(
            *sums("record_count"),
            F.count("*").alias("account_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
