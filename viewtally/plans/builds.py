"""Jobs that build the fact table and the dashboard tables aggregated from it."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, get_business_date
from viewtally.functions.labels import PREMIUM
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators import cells
from viewtally.operators.columns import with_duration_ranges, with_legacy_spellings
from viewtally.operators.dominant import build_title_cells
from viewtally.operators.facts import (
    FactInputs,
    build_facts,
    add_derived_columns,
    union_with_history,
)
from viewtally.operators.lookups import correct_durations
from viewtally.operators.tiers import weight_by_snapshots
from viewtally.operators.viewing import on_demand
from viewtally.plans.dashboards import read_dashboard_facts, with_archived_facts
from viewtally.schemas import DAY, RANGED_DAILY_DASH
from viewtally.sources import Warehouse, read_table

# Default lookback, in days before the run day, for the all-tier extract and legacy ad rate table.
_EXTRACT_DAYS, _FIRST_VERSION_DAYS = 12, 10


def fact_table_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    tier: str = PREMIUM,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite ``facts`` with one tier's on-demand viewing for ``days`` plus all historical facts.

    History is unioned as is, even where it overlaps the rebuilt days. ``days`` defaults to all.
    """
    facts = _build_facts_with_history(
        spark, data_dir, days, tier, get_business_date(run_at), rules
    )
    return Warehouse(spark, out_dir).table("facts").replace(facts).read()


def daily_dash_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "fact_history",
) -> DataFrame:
    """Overwrite ``daily_dash`` with the starts, ads, ad minutes and hours from a fact table."""
    dash = cells.build_daily_cells(read_dashboard_facts(source, spark, data_dir))
    return (
        Warehouse(spark, out_dir)
        .table("daily_dash")
        .replace(dash, origin=source)
        .read()
    )


def title_dash_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "fact_history",
) -> DataFrame:
    """Overwrite ``title_dash`` with cells by title, each under its most-watched content type."""
    dash = build_title_cells(read_dashboard_facts(source, spark, data_dir))
    return Warehouse(spark, out_dir).table("title_dash").replace(dash).read()


def main_build_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    tier: str = PREMIUM,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build ``facts`` from raw viewing, then aggregate it into ``daily_dash`` and return that."""
    warehouse = Warehouse(spark, out_dir)
    fact_table = warehouse.table("facts")
    fact_table.replace(
        _build_facts_with_history(spark, data_dir, days, tier, run_day, rules)
    )
    dash = cells.build_daily_cells(
        with_archived_facts(fact_table.read(), Warehouse(spark, data_dir))
    )
    return warehouse.table("daily_dash").replace(dash, origin="facts").read()


def dash_build_from_user_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite ``daily_dash`` with Premium cells from all raw viewing, using custom ``rules``.

    Slot durations are corrected and bucketed into string ranges before the facts are aggregated.
    """
    inputs = FactInputs.read(spark, data_dir)
    lookup = with_duration_ranges(
        correct_durations(inputs.title_durations, rules), rules
    )
    facts = build_facts(replace(inputs, title_durations=lookup), run_day, rules=rules)
    dash = cells.build_daily_cells(facts).select(*RANGED_DAILY_DASH.names)
    dash_table = Warehouse(spark, out_dir).table("daily_dash")
    return dash_table.replace(dash, origin="viewing_records").read()


def all_tier_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite ``all_tier_facts`` with a few days of facts across all tiers, for inspection.

    Viewers without a snapshot are retained with a null tier. Content types use legacy spellings.
    ``days`` defaults to the twelve days before ``run_day``.
    """
    run_day = run_day or get_business_date()
    inputs = FactInputs.read(spark, data_dir).on(
        days or DateRange.before(run_day, _EXTRACT_DAYS)
    )
    facts = build_facts(inputs, run_day, tier=None, rules=rules)
    extract_table = Warehouse(spark, out_dir).table("all_tier_facts")
    return extract_table.replace(with_legacy_spellings(facts)).read()


def legacy_ad_rate_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Overwrite ``ad_length_rates``, the legacy ads-per-hour report, and return it newest first.

    Preserves the published logic: cells are grouped by ad length, hours exclude ads, labels use
    legacy spellings, and viewing counts once per same-day Premium snapshot, including duplicates.
    ``days`` defaults to the ten days before ``run_day``.
    """
    run_day = run_day or get_business_date()
    days = days or DateRange.before(run_day, _FIRST_VERSION_DAYS)
    viewing = weight_by_snapshots(
        on_demand(read_table(spark, data_dir, "viewing_records", days)),
        read_table(spark, data_dir, "account_days", days),
    )
    facts = add_derived_columns(
        viewing, read_table(spark, data_dir, "original_programs"), run_day
    )
    keys = cells.AD_LENGTH_KEYS
    sums = cells.sum_cells(facts, keys, cells.HoursBasis.NO_ADS, weight=F.col("copies"))
    report = cells.with_hourly_rates(
        with_legacy_spellings(cells.round_cells(sums, keys))
    )
    report_table = Warehouse(spark, out_dir).table("ad_length_rates").replace(report)
    return report_table.read().orderBy(
        F.desc(DAY), *[key for key in keys if key != DAY]
    )


def _build_facts_with_history(
    spark: SparkSession,
    data_dir: str,
    days: DateRange | None,
    tier: str,
    run_day: date | None,
    rules: Rules,
) -> DataFrame:
    history = read_table(spark, data_dir, "fact_history")
    inputs = FactInputs.read(spark, data_dir)
    return union_with_history(
        build_facts(inputs.on(days), run_day, tier, rules), history
    )
