"""Remove account data from the stored facts for erasure requests and data retention."""

import warnings
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import date_filter, get_business_date
from viewtally.operators.archive import ARCHIVE_KEYS, aggregate_for_archive
from viewtally.operators.joins import join_dimension
from viewtally.plans.dashboards import RETENTION, Dashboards
from viewtally.schemas import ACCOUNT, DAY
from viewtally.sources import Mark, Warehouse, days_in, materialize, read_table

_FACT_TABLES = ("fact_history", "facts", "live_facts", "all_tier_facts")


def account_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete stored facts for the accounts in ``erasure_requests`` and restate the affected days.

    Only the affected days are rewritten in each stored fact table; ``daily_dash`` is restated from
    its source table. Stale files written by this run are deleted. Stale files from earlier runs are
    not owned by this run, so they are listed in ``erasure_leftovers`` and a warning is issued.
    Erasure is complete only once they are deleted. Returns the dashboard with a ``restated`` flag
    for the days this run changed.
    """
    warehouse = Warehouse(spark, out_dir)
    requests = (
        read_table(spark, data_dir, "erasure_requests")
        .select(ACCOUNT)
        .dropna()
        .distinct()
    )
    requests = materialize(requests.withColumn("is_erased", F.lit(True)))
    dashboards = Dashboards(warehouse, data_dir)

    tables = {name: warehouse.table(name) for name in _FACT_TABLES}
    tables |= {"fact_history": dashboards.history, dashboards.origin: dashboards.facts}
    stale_folders = []
    for table in tables.values():
        if table.exists():
            affected_days = days_in(
                join_dimension(table.read(), requests, [ACCOUNT], "left_semi")
            )
            table.update_days(affected_days, partial(_drop_erased_accounts, requests))
            table.discard_own_outdated_files()
            stale_folders += table.unused_folders()
    restated_days = dashboards.restate_daily()

    folders_df = spark.createDataFrame(
        [(folder,) for folder in stale_folders], "folder string"
    )
    warehouse.table("erasure_leftovers").replace(folders_df.coalesce(1))
    if stale_folders:
        warnings.warn(
            f"{len(stale_folders)} outdated folders of earlier runs may still hold erased facts; "
            "delete those listed in erasure_leftovers",
            stacklevel=2,
        )
    return dashboards.daily.read().withColumn(
        "restated", date_filter(DAY, restated_days)
    )


def fact_retention_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keep_days: int = 90,
    run_day: date | None = None,
) -> DataFrame:
    """Move facts older than ``keep_days`` from ``fact_history`` to ``fact_archive`` as aggregates.

    The archive holds no account IDs but produces the same dashboard tables. Newer days are not
    rewritten. Returns the aggregates of both the archived and the retained facts.
    """
    if keep_days < 0:
        raise ValueError(f"keep_days must not be negative, not {keep_days}")
    warehouse = Warehouse(spark, out_dir)
    history = warehouse.working_copy(data_dir, "fact_history")
    archive = warehouse.table("fact_archive")

    # Archived aggregates are committed only once their source facts are dropped from the history.
    # Roll back any left by an interrupted run so that they can be recomputed.
    last_committed, last_started = (
        table.marks.get(RETENTION, 0) for table in (history, archive)
    )
    if last_started > last_committed:
        is_committed = F.col("expiry") <= last_committed
        uncommitted_days = days_in(archive.read().filter(~is_committed))
        archive.update_days(uncommitted_days, lambda df: df.filter(is_committed))

    cutoff_day = (run_day or get_business_date()) - timedelta(days=keep_days)
    expired_days = [day for day in history.days() if day < cutoff_day]
    if expired_days or not archive.exists():
        mark = Mark(RETENTION, last_started + 1)
        totals = aggregate_for_archive(history.read(expired_days))
        archive.append(totals.withColumn("expiry", F.lit(mark.position)), mark)
        history.drop_days(expired_days, mark)

    retained = aggregate_for_archive(history.read())
    measures = retained.columns[len(ARCHIVE_KEYS) :]
    archived = (
        archive.read()
        .groupBy(*ARCHIVE_KEYS)
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    return archived.select(
        *ARCHIVE_KEYS, F.lit(True).alias("archived"), *measures
    ).union(retained.select(*ARCHIVE_KEYS, F.lit(False), *measures))


def _drop_erased_accounts(requests: DataFrame, facts: DataFrame) -> DataFrame:
    flagged_facts = join_dimension(facts, requests, [ACCOUNT], "left")
    return flagged_facts.filter(F.isnull("is_erased")).select(*facts.columns)
