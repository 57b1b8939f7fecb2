"""Jobs that ingest raw data into stored tables, handling late-arriving and redelivered batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, date_filter, get_business_date
from viewtally.functions.measures import (
    SECONDS_PER_HOUR,
    ad_units,
    content_start,
    hours,
    record_count,
)
from viewtally.operators.merges import merge_totals
from viewtally.operators.tiers import get_latest_tiers, get_tier_date_ranges
from viewtally.operators.viewing import (
    ACCEPTED,
    is_late,
    is_reportable,
    load_status,
    on_demand,
)
from viewtally.schemas import ACCOUNT, DAY, TITLE, WITH_ADS
from viewtally.sources import Mark, StoredTable, Warehouse, days_in, read_table
from viewtally.sources.intake import process_new_records

_SAMPLE_BUCKETS = 1_000_000


def viewing_load_validated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split raw viewing into ``accepted_viewing``, partitioned by day, and ``quarantined_viewing``.

    Quarantined records retain all columns, with the rejection reason in ``status``. Returns counts
    of the written records by day and status.
    """
    warehouse = Warehouse(spark, out_dir)
    validated = read_table(spark, data_dir, "viewing_records").withColumn(
        "status", load_status()
    )
    is_accepted = F.col("status") == ACCEPTED
    accepted = warehouse.table("accepted_viewing").replace(
        validated.filter(is_accepted).drop("status")
    )
    quarantined = warehouse.table("quarantined_viewing").replace(
        validated.filter(~is_accepted)
    )
    written = (
        accepted.read()
        .withColumn("status", F.lit(ACCEPTED))
        .unionByName(quarantined.read())
    )
    return written.groupBy(DAY, "status").agg(record_count(), content_start())


def late_rows_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new viewing into ``daily_title_totals`` and return totals affected by late records.

    On-time records are merged first, then late ones. Records processed by a previous run are
    skipped, even if they arrive in a different file or directory.
    """
    warehouse = Warehouse(spark, out_dir)
    totals_table = warehouse.table("daily_title_totals")

    def process_batch(
        batch: DataFrame, _days: list[date], _run_day: date, marker: Mark
    ) -> None:
        add_title_totals(
            totals_table, batch.filter(~is_late()), Mark("timely", marker.position)
        )
        add_title_totals(
            totals_table, batch.filter(is_late()), Mark("late", marker.position)
        )

    viewing = on_demand(read_table(spark, data_dir, "viewing_records"))
    viewing = viewing.select(ACCOUNT, DAY, TITLE, WITH_ADS, "event_time", "loaded_at")
    process_new_records(
        viewing, warehouse, "title_totals", get_business_date(), process_batch
    )
    is_new = F.col("late_count") == F.col("record_count")
    return (
        totals_table.read()
        .filter(F.col("late_count") > 0)
        .select(
            DAY,
            TITLE,
            F.when(is_new, "insert").otherwise("update").alias("action"),
            "record_count",
            "late_count",
            (F.col("timely_seconds") / SECONDS_PER_HOUR).alias("hours_before"),
            (F.col("seconds") / SECONDS_PER_HOUR).alias("hours_after"),
        )
    )


def add_title_totals(table: StoredTable, viewing: DataFrame, marker: Mark) -> None:
    """Merge ``on_demand`` viewing into the totals by day and title, once per commit marker."""
    totals = viewing.groupBy(DAY, TITLE).agg(
        record_count(),
        F.count_if(is_late()).alias("late_count"),
        F.sum(F.when(~is_late(), F.col(WITH_ADS))).alias("timely_seconds"),
        F.sum(WITH_ADS).alias("seconds"),
    )
    merge_totals(
        table, totals, [DAY, TITLE], days_in(viewing) if table.exists() else [], marker
    )


def account_tier_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries: int = 2,
) -> DataFrame:
    """Upsert each account's latest tier from the snapshots into ``account_tiers``.

    The snapshot dates are split into ``deliveries`` batches and committed one at a time, newest
    first, so that current tiers are available early in a long backfill.
    """
    tiers_table = Warehouse(spark, out_dir).table("account_tiers")
    account_days = read_table(spark, data_dir, "account_days")
    min_date, max_date = account_days.select(
        F.min("report_date"), F.max("report_date")
    ).first()
    if min_date is None:
        return upsert_tiers(tiers_table, account_days).read()
    for batch_days in reversed(DateRange(min_date, max_date).split(deliveries)):
        upsert_tiers(
            tiers_table, account_days.filter(date_filter("report_date", batch_days))
        )
    return tiers_table.read()


def upsert_tiers(table: StoredTable, account_days: DataFrame) -> StoredTable:
    """Upsert a batch of snapshots. Stale or duplicate snapshots never overwrite a newer tier."""
    tier_ranges = get_tier_date_ranges(account_days)
    if table.exists():
        tier_ranges = tier_ranges.unionByName(table.read())
    return table.replace(get_latest_tiers(tier_ranges))


def account_sample_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all on-demand records for a deterministic sample of accounts to ``sampled_viewing``.

    Accounts are sampled by a hash of the seed and account ID, so a larger ``share`` yields a
    superset of a smaller one. Returns the totals for each sampled account.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    bucket = F.pmod(F.xxhash64(F.lit(seed).cast("long"), ACCOUNT), _SAMPLE_BUCKETS)
    viewing = read_table(spark, data_dir, "viewing_records")
    sampled = viewing.filter(is_reportable() & (bucket < share * _SAMPLE_BUCKETS))
    extract_table = Warehouse(spark, out_dir).table("sampled_viewing").replace(sampled)
    return (
        extract_table.read().groupBy(ACCOUNT).agg(record_count(), ad_units(), hours())
    )
