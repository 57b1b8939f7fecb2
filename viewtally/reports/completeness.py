"""Completeness reports on viewing that the dashboards omit due to late, missing or mistyped data."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtally.functions.labels import PREMIUM, first_match
from viewtally.functions.measures import record_count, sums
from viewtally.functions.numbers import DECIMAL_18_2
from viewtally.functions.text import trim_white_space
from viewtally.operators.cells import DAILY_KEYS, build_cells_with_both_hours_bases
from viewtally.operators.columns import align_duration_schema, with_current_spellings
from viewtally.operators.facts import FactInputs, build_facts
from viewtally.operators.lookups import normalize_duration_lookup, get_program_days
from viewtally.operators.tiers import ACCOUNT_DAY, reported_days
from viewtally.operators.viewing import load_delay_days, is_late, on_demand
from viewtally.schemas import ACCOUNT, DAY, TITLE
from viewtally.sources import read_table

_HOURS_LESS_ADS = "hours_less_ads"

# Maximum rounding error per cell for each measure.
_ROUNDING_TOLERANCES = {
    "content_start": Decimal(0),
    "ad_unit": Decimal("0.5"),
    "ad_minutes_watched": Decimal("0.5"),
    "hours_watched": Decimal("0.005"),
    _HOURS_LESS_ADS: Decimal("0.005"),
}

# The label for recent originals, followed by the labels they fall back to when not recent.
_DRIFT_PRONE_CONTENT_TYPES = ("TV-Originals", "TV-Others", "Movies")


def late_arrival_profile(
    spark: SparkSession, data_dir: str, *, complete_percent: int = 99
) -> DataFrame:
    """Profile each day's load delays to help schedule builds and restatements.

    ``days_to_complete`` is the delay by which ``complete_percent`` of the records had been loaded.
    """
    day_window = Window.partitionBy(DAY)
    running_count = F.sum("record_count").over(day_window.orderBy("delay"))
    is_complete = 100 * running_count >= complete_percent * F.sum("record_count").over(
        day_window
    )
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(DAY, load_delay_days().alias("delay"))
        .agg(record_count(), F.count_if(is_late()).alias("late_count"))
        .withColumn("complete_after", F.when(is_complete, F.col("delay")))
        .groupBy(DAY)
        .agg(
            *sums("record_count"),
            (F.sum("late_count") / F.sum("record_count")).alias("late_share"),
            F.min("complete_after").alias("days_to_complete"),
            F.max("delay").alias("longest_delay_days"),
        )
    )


def snapshot_gap_days(
    spark: SparkSession, data_dir: str, *, max_gap_days: int = 3
) -> DataFrame:
    """Count the accounts missing from each day's tier snapshot and the viewing lost as a result.

    An account is *skipped* if it is missing for at most ``max_gap_days`` between snapshots, and
    *absent* if the gap is longer (a cancellation or a long feed outage). ``lost_records`` and
    ``absent_records`` count the records of skipped and absent accounts that were Premium on both
    sides of the gap. The Premium builds drop these records because they have no matching snapshot.
    """
    viewing = on_demand(read_table(spark, data_dir, "viewing_records"))
    timeline = reported_days(read_table(spark, data_dir, "account_days")).join(
        viewing.groupBy(*ACCOUNT_DAY).agg(record_count()), ACCOUNT_DAY, "full"
    )
    snapshot = F.when(F.isnotnull("is_premium"), F.struct(DAY, "is_premium"))
    prev_snapshot, next_snapshot = (
        F.last(snapshot, ignorenulls=True).over(
            Window.partitionBy(ACCOUNT)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for order in (F.asc(DAY), F.desc(DAY))
    )
    is_lost = (
        snapshot.isNull() & prev_snapshot["is_premium"] & next_snapshot["is_premium"]
    )
    # Aggregate gaps by start date and length before exploding them into one row per day.
    gap_days = (
        timeline.select(
            DAY,
            snapshot.isNotNull().alias("is_report"),
            F.zeroifnull(
                F.datediff(next_snapshot[DAY], F.coalesce(snapshot, prev_snapshot)[DAY])
                - 1
            ).alias("gap"),
            F.when(is_lost, F.col("record_count")).alias("lost"),
        )
        .filter(F.col("is_report") | F.isnotnull("lost"))
        .groupBy(DAY, "is_report", "gap")
        .agg(F.count_if("is_report").alias("accounts"), *sums("lost"))
        .withColumn("spread", F.when(F.col("is_report"), F.col("gap")).otherwise(0))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "spread")))
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column))))

    is_short = F.col("gap") <= max_gap_days
    is_missing = F.col("later") > 0
    reported = sum_if("accounts", ~is_missing)
    skipped = sum_if("accounts", is_missing & is_short)
    return gap_days.groupBy(F.date_add(DAY, "later").alias("report_date")).agg(
        reported.alias("reported_accounts"),
        skipped.alias("skipped_accounts"),
        F.try_divide(skipped, reported + skipped).alias("skipped_share"),
        sum_if("lost", is_short).alias("lost_records"),
        sum_if("accounts", is_missing & ~is_short).alias("absent_accounts"),
        sum_if("lost", ~is_short).alias("absent_records"),
    )


def title_list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched titles that fail to match a manually maintained list only due to whitespace.

    Returns one row per list and title, with the first entry that matches after trimming.
    """
    durations = normalize_duration_lookup(
        read_table(spark, data_dir, "title_durations")
    )
    originals = get_program_days(read_table(spark, data_dir, "original_programs"))
    entries = (
        durations.select(F.lit("title_durations").alias("list_name"), TITLE)
        .union(originals.select(F.lit("original_programs"), TITLE))
        .distinct()
    )
    trimmed = trim_white_space(TITLE).alias("trimmed")
    candidates = entries.groupBy("list_name", trimmed).agg(
        F.min(TITLE).alias("listed_as")
    )
    return (
        on_demand(read_table(spark, data_dir, "viewing_records"))
        .groupBy(TITLE)
        .agg(record_count())
        .select("*", trimmed)
        .join(candidates, "trimmed")
        .join(entries, ["list_name", TITLE], "left_anti")
        .select("list_name", TITLE, "listed_as", "record_count")
    )


def dash_reconciliation(
    spark: SparkSession, data_dir: str, *, run_day: date | None = None
) -> DataFrame:
    """Compare the stored Premium cells with a rebuild from raw viewing, and count outcomes per day.

    Three outcomes are valid. A cell is *equal* if it matches, or *backfilled* if it matches using
    hours that exclude ads. It is *relabelled* if a different run day moved viewing between
    originals and other content, but the totals over its other keys match within rounding tolerance.

    The rest are errors: *doubled* (duplicate stored rows), *missing* (only in the rebuild),
    *surplus* (only in the stored table) or *differing* (a measure mismatch). Days with errors
    should be replaced, unless their raw viewing is no longer available. Label spelling differences
    are ignored.
    """
    dash = read_table(spark, data_dir, "daily_dash")
    stored = with_current_spellings(
        dash.filter(F.col("account_entitlement") == PREMIUM)
    )
    rebuilt = build_cells_with_both_hours_bases(
        build_facts(FactInputs.read(spark, data_dir), run_day)
    )
    stored = stored.withColumns(
        {_HOURS_LESS_ADS: F.col("hours_watched"), "side": F.lit("stored")}
    )
    combined = stored.unionByName(
        align_duration_schema(dash.schema, rebuilt).withColumn("side", F.lit("rebuilt"))
    )

    def aggregate_side(side: str) -> Column:
        is_side = F.col("side") == side
        measures = [
            F.sum(F.when(is_side, F.col(m).cast(DECIMAL_18_2))).alias(m)
            for m in _ROUNDING_TOLERANCES
        ]
        return F.struct(F.count_if(is_side).alias("copies"), *measures).alias(side)

    outcomes = _outcome_conditions(F.col("stored"), F.col("rebuilt"))
    return (
        combined.groupBy(*DAILY_KEYS)
        .agg(aggregate_side("stored"), aggregate_side("rebuilt"))
        .withColumn(
            "outcome", first_match((cond, name) for name, cond in outcomes.items())
        )
        .groupBy(DAY)
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(f"{name}_cells")
                for name in outcomes
            ],
            *[
                F.sum(f"{side}.hours_watched").cast("double").alias(f"{side}_hours")
                for side in ("stored", "rebuilt")
            ],
        )
    )


def _outcome_conditions(stored: Column, rebuilt: Column) -> dict[str, Column]:
    """Return the condition for each reconciliation outcome, in order of precedence."""
    label = F.col("content_types")
    other_keys = [key for key in DAILY_KEYS if key != "content_types"]
    label_group = F.when(
        label.isin(*_DRIFT_PRONE_CONTENT_TYPES), _DRIFT_PRONE_CONTENT_TYPES[0]
    ).otherwise(label)
    window = Window.partitionBy(*other_keys, label_group)

    def is_equal(measure: str) -> Column:
        return stored[measure].eqNullSafe(rebuilt[measure])

    def is_within_tolerance(measure: str) -> Column:
        diff = F.sum(
            F.zeroifnull(stored[measure]) - F.zeroifnull(rebuilt[measure])
        ).over(window)
        cell_count = F.sum(stored.copies + rebuilt.copies).over(window)
        return F.abs(diff) <= cell_count * _ROUNDING_TOLERANCES[measure]

    def all_except_hours(check: Callable[[str], Column]) -> Column:
        return check("content_start") & check("ad_unit") & check("ad_minutes_watched")

    has_originals = F.bool_or(label == _DRIFT_PRONE_CONTENT_TYPES[0]).over(window)
    hours_match = is_within_tolerance("hours_watched") | is_within_tolerance(
        _HOURS_LESS_ADS
    )
    is_on_both_sides = (
        F.least(*[F.sum(side.copies).over(window) for side in (stored, rebuilt)]) > 0
    )
    is_one_to_one = (stored.copies == 1) & (rebuilt.copies == 1)
    return {
        "equal": is_one_to_one & all_except_hours(is_equal) & is_equal("hours_watched"),
        "backfilled": is_one_to_one
        & all_except_hours(is_equal)
        & is_equal(_HOURS_LESS_ADS),
        "doubled": (stored.copies > 1) & (rebuilt.copies > 0),
        "relabelled": has_originals
        & is_on_both_sides
        & all_except_hours(is_within_tolerance)
        & hours_match,
        "missing": stored.copies == 0,
        "surplus": rebuilt.copies == 0,
        "differing": F.lit(True),
    }
