"""Streaming counterparts of the batch builds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.measures import (
    ad_units,
    content_start,
    hours,
    record_count,
    sums,
)
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.cells import (
    DAILY_KEYS,
    build_daily_sums,
    round_cells,
    shown_hours,
)
from viewtally.operators.dominant import dominant_labels
from viewtally.operators.facts import FactInputs, build_facts
from viewtally.operators.joins import prefilter_by_keys, materialize_for_join
from viewtally.operators.merges import merge_totals, insert_missing
from viewtally.operators.tiers import ACCOUNT_DAY, select_snapshots
from viewtally.operators.viewing import is_reportable
from viewtally.schemas import DAY, TITLE, VIEWING_RECORDS, WITH_ADS
from viewtally.sources import Mark, Warehouse, days_in, materialize, read_table
from viewtally.streaming.runner import StreamInputs, with_batch_cache, small_splits

_LEDGER_MEASURES = ("num_views_started", "ad_viewed", WITH_ADS)


def stream_fact_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append Premium facts for new viewing records to ``live_facts`` and return the table.

    The stream uses a separate table because the batch builds fully overwrite ``facts``.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    facts = warehouse.table("live_facts")

    def append_facts(batch_df: DataFrame, mark: Mark) -> None:
        facts.append(
            _build_batch_facts(batch_df, data_dir, days_in(batch_df), run_day, rules),
            mark,
        )

    stream_df = _select_fact_records(inputs.read("viewing_records"))
    inputs.drain(
        stream_df, warehouse.checkpoint("live_facts"), with_batch_cache(append_facts)
    )
    return facts.read()


def stream_daily_dash(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the Premium cells of ``live_daily_dash``, so late data needs no backfill.

    Each batch is merged into unrounded sums, from which the rounded cells for its days are rebuilt.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    cell_sums = warehouse.table("live_cell_sums")
    dashboard = warehouse.table("live_daily_dash")

    def update_dashboard(batch_df: DataFrame, mark: Mark) -> None:
        days = days_in(batch_df)
        new_sums_df = build_daily_sums(
            _build_batch_facts(batch_df, data_dir, days, run_day, rules)
        )
        merge_totals(cell_sums, new_sums_df, DAILY_KEYS, days, mark)
        dashboard.replace_days(round_cells(cell_sums.read(days), DAILY_KEYS), mark=mark)

    stream_df = _select_fact_records(inputs.read("viewing_records"))
    inputs.drain(
        stream_df,
        warehouse.checkpoint("live_daily_dash"),
        with_batch_cache(update_dashboard),
    )
    return dashboard.read()


def stream_viewing_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate viewing records into ``distinct_viewing``, no matter how late duplicates arrive.

    The deduplication key is every column except ``loaded_at``. It includes the day, so only the
    batch's days are scanned for duplicates. Returns daily totals of the deduplicated records.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    distinct_viewing = warehouse.table("distinct_viewing")
    dedup_keys = [name for name in VIEWING_RECORDS.names if name != "loaded_at"]

    def insert_batch(batch_df: DataFrame, mark: Mark) -> None:
        insert_missing(distinct_viewing, batch_df, dedup_keys, mark)

    stream_df = inputs.read("viewing_records")
    with small_splits(spark):
        inputs.drain(
            stream_df,
            warehouse.checkpoint("distinct_viewing"),
            with_batch_cache(insert_batch),
        )
    return (
        distinct_viewing.read()
        .groupBy(DAY)
        .agg(record_count(), content_start(), ad_units(), hours())
    )


def stream_entitlement_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``daily_tier_viewing`` by joining the viewing and tier snapshot streams.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, each batch appends to ``account_day_ledger``: per account and day, one row of viewing
    totals with a null tier, and one row per reported tier. Only the account-days in the batch are
    joined, and the new matches are merged into the daily totals.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    ledger = warehouse.table("account_day_ledger")
    totals = warehouse.table("daily_tier_viewing")

    def update_totals(batch_df: DataFrame, mark: Mark) -> None:
        grouped = batch_df.groupBy(*ACCOUNT_DAY, "entitlement")
        new_entries_df = materialize(
            grouped.agg(record_count(), *sums(*_LEDGER_MEASURES))
        )
        days = days_in(new_entries_df)
        entries_df = new_entries_df.withColumn("is_new", F.lit(True))
        if ledger.has_any_of(days):
            existing_df = prefilter_by_keys(
                ledger.read(days), new_entries_df, ACCOUNT_DAY
            )
            entries_df = entries_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        # Commit the totals first, so a replayed batch cannot count its own entries as existing ones.
        merge_totals(
            totals, _aggregate_new_matches(entries_df), [DAY, "entitlement"], days, mark
        )
        ledger.append(new_entries_df, mark)

    viewing_df = inputs.read("viewing_records")
    tiers_df = select_snapshots(inputs.read("account_days"))
    combined_df = (
        viewing_df.filter(is_reportable())
        .select(*ACCOUNT_DAY, *_LEDGER_MEASURES)
        .unionByName(
            tiers_df.filter(F.col("entitlement").isNotNull()), allowMissingColumns=True
        )
    )
    inputs.drain(combined_df, warehouse.checkpoint("daily_tier_viewing"), update_totals)
    return totals.read()


def stream_dominant_label(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update ``dominant_labels`` with each title's most watched content types as facts arrive.

    Each batch appends its totals to ``label_totals`` and re-ranks only the titles it contains,
    removing labels that no longer rank first. Fails if the ``fact_history`` input has been
    converted to a stored table.
    """
    warehouse = Warehouse(spark, out_dir)
    inputs = StreamInputs(spark, data_dir, files_per_batch)
    totals = warehouse.table("label_totals")
    top_labels = warehouse.table("dominant_labels")
    label_keys = [TITLE, "content_types"]

    def update_labels(batch_df: DataFrame, mark: Mark) -> None:
        new_totals_df = materialize(
            batch_df.groupBy(*label_keys).agg(record_count(), *sums(WITH_ADS))
        )
        titles_df = materialize_for_join(new_totals_df.select(TITLE))
        ranked_df = dominant_labels(
            totals.append(new_totals_df, mark)
            .read()
            .join(titles_df, TITLE, "left_semi")
            .groupBy(*label_keys)
            .agg(
                *sums("record_count"),
                shown_hours(F.sum(WITH_ADS)).alias("hours_watched"),
            )
        )
        if top_labels.exists():
            ranked_df = ranked_df.unionByName(
                top_labels.read().join(titles_df, TITLE, "left_anti")
            )
        top_labels.replace(ranked_df, mark)

    facts_df = inputs.read("fact_history").filter(F.col(TITLE).isNotNull())
    labels_df = facts_df.select(
        TITLE, F.lower("content_types").alias("content_types"), WITH_ADS
    )
    inputs.drain(labels_df, warehouse.checkpoint("label_totals"), update_labels)
    return top_labels.read()


def _select_fact_records(viewing_df: DataFrame) -> DataFrame:
    """Filter rows and prune columns on the stream; ``foreachBatch`` blocks pushdown to the scan."""
    return viewing_df.filter(is_reportable()).drop("event_time", "loaded_at")


def _build_batch_facts(
    viewing_df: DataFrame,
    data_dir: str,
    days: Sequence[date],
    run_day: date | None,
    rules: Rules,
) -> DataFrame:
    """Build a batch's facts against the current lookup tables, reading only the batch's days."""
    lookup_dfs = [
        read_table(viewing_df.sparkSession, data_dir, name)
        for name in ("account_days", "title_durations", "original_programs")
    ]
    return build_facts(
        FactInputs(viewing_df, *lookup_dfs).on(days),
        run_day,
        rules=rules,
        store_members=True,
    )


def _aggregate_new_matches(entries_df: DataFrame) -> DataFrame:
    """Join viewing entries to tiers and aggregate the matches where either side is new."""
    is_tier = F.col("entitlement").isNotNull()
    tiers_df = (
        entries_df.filter(is_tier)
        .groupBy(*ACCOUNT_DAY, "entitlement")
        .agg(F.bool_and("is_new").alias("is_new_tier"))
    )
    return (
        entries_df.filter(~is_tier)
        .drop("entitlement")
        .join(tiers_df, ACCOUNT_DAY)
        .filter(F.col("is_new") | F.col("is_new_tier"))
        .groupBy(DAY, "entitlement")
        .agg(*sums("record_count"), content_start(), ad_units(), hours())
    )
