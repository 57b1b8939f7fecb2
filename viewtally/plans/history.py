"""Maintenance of historical facts, whose raw viewing records may have been purged."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, date_filter, sunday_week
from viewtally.functions.labels import PREMIUM, ad_length
from viewtally.functions.measures import ad_seconds, content_start, hours, record_count
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.functions.text import first_entry
from viewtally.operators.facts import FactInputs, build_facts
from viewtally.operators.joins import join_dimension
from viewtally.operators.lookups import conflicting_durations, get_unambiguous_durations
from viewtally.operators.tiers import is_other_tier
from viewtally.schemas import DAY, TITLE
from viewtally.sources import Mark, StoredTable, Warehouse, days_in, read_table

# Commit marker keys for the two jobs that load viewing into the history.
ROLL_FORWARD, NIGHTLY = "roll_forward", "nightly"


def require_single_writer(history: StoredTable, job: str) -> None:
    """Raise if the other job has written to the history, as neither tracks the other's loads."""
    for other_job in ({ROLL_FORWARD, NIGHTLY} - {job}) & history.marks.keys():
        raise ValueError(
            f"{history.path} is fed by the {other_job} job; {job} would double its facts"
        )


def history_roll_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    tier: str = PREMIUM,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge newly built facts into ``fact_history`` without double-counting any day.

    For each day with new facts, the tier's existing rows are overwritten; other tiers are
    preserved. ``days`` defaults to all days, and archived days are skipped. Returns the totals of
    the merged table by day, tier and content type.
    """
    warehouse = Warehouse(spark, out_dir)
    history = warehouse.working_copy(data_dir, "fact_history")
    require_single_writer(history, ROLL_FORWARD)
    facts = build_facts(FactInputs.read(spark, data_dir).on(days), run_day, tier, rules)
    facts = facts.filter(~date_filter(DAY, warehouse.table("fact_archive").days()))
    history.replace_days(
        facts, mark=Mark(ROLL_FORWARD, history.version), keep=is_other_tier(tier)
    )
    return (
        history.read()
        .groupBy(DAY, "account_entitlement", "content_types")
        .agg(record_count(), content_start(), hours())
    )


def history_duration_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge corrected title durations into ``fact_history``, rewriting only changed partitions.

    Titles with conflicting lookup entries keep their existing slot duration and are written to
    ``conflicting_durations`` for manual review.
    """
    warehouse = Warehouse(spark, out_dir)
    lookup = read_table(spark, data_dir, "title_durations")
    warehouse.table("conflicting_durations").replace(
        conflicting_durations(lookup, rules)
    )
    unambiguous_durations = get_unambiguous_durations(lookup, rules).withColumnRenamed(
        TITLE, "title"
    )

    def join_durations(facts: DataFrame) -> DataFrame:
        return join_dimension(
            facts.withColumn("title", F.lower(TITLE)),
            unambiguous_durations,
            ["title"],
            "left",
        )

    def apply_corrections(facts: DataFrame) -> DataFrame:
        return (
            join_durations(facts)
            .withColumn("set_duration", duration)
            .select(*facts.columns)
        )

    duration = F.coalesce("known_duration", "set_duration")
    history = warehouse.working_copy(data_dir, "fact_history")
    stale_facts = join_durations(history.read()).filter(
        ~duration.eqNullSafe(F.col("set_duration"))
    )
    return history.update_days(days_in(stale_facts), apply_corrections).read()


def fact_history_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the facts per day whose derived columns are inconsistent with their source columns.

    Failing rows are written to ``fact_audit_failures`` with the names of their failed checks.
    """
    history = read_table(spark, data_dir, "fact_history")
    checks = _audit_checks()
    failed_checks = F.array_compact(
        F.array(*[F.when(is_invalid, name) for name, is_invalid in checks.items()])
    )
    invalid_facts = history.filter(F.greatest(*checks.values())).withColumn(
        "failed_checks", failed_checks
    )
    failures_table = (
        Warehouse(spark, out_dir).table("fact_audit_failures").replace(invalid_facts)
    )

    failure_counts = (
        failures_table.read()
        .groupBy(DAY)
        .agg(
            *[
                F.count_if(F.array_contains("failed_checks", name)).alias(name)
                for name in checks
            ],
            F.count("*").alias("bad_rows"),
        )
    )
    return (
        history.groupBy(DAY)
        .agg(record_count())
        .join(failure_counts, DAY, "left")
        .fillna(0)
    )


def _audit_checks() -> dict[str, Column]:
    expectations = {
        "bad_week": ("week", sunday_week(DAY)),
        "bad_genre": ("primary_genre", first_entry("display_secondary_genre")),
        "bad_ad_length": ("silver_ad_duration", ad_length(F.col("promo_length"))),
        "bad_ad_time": ("ad_time_watched", ad_seconds()),
    }
    return {
        name: ~F.col(col_name).eqNullSafe(expected)
        for name, (col_name, expected) in expectations.items()
    }
