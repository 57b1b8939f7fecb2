"""Scheduled nightly job that incrementally loads new viewing into the stored tables."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import get_business_date
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.cells import DAILY_KEYS, build_daily_sums
from viewtally.operators.columns import align_duration_schema
from viewtally.operators.facts import FactInputs, build_facts
from viewtally.operators.viewing import is_reportable
from viewtally.plans.dashboards import Dashboards
from viewtally.plans.history import NIGHTLY, require_single_writer
from viewtally.sources import Mark, Warehouse
from viewtally.sources.intake import process_new_records


def nightly_incremental_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append new Premium viewing to ``fact_history`` and refresh both dashboard tables.

    No date range is needed: records are processed exactly once, regardless of age or source file.
    Only partitions with new facts are rewritten, and the next run resumes an interrupted one.
    Returns ``daily_dash`` with ``updated_on``, the latest run day that added data to each cell.
    """
    inputs = FactInputs.read(spark, data_dir)
    return add_new_viewing(inputs, Warehouse(spark, out_dir), data_dir, run_at, rules)


def add_new_viewing(
    inputs: FactInputs,
    warehouse: Warehouse,
    history_dir: str,
    run_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the nightly load on any inputs. The first run seeds the history from ``history_dir``."""
    business_date = get_business_date(run_at)
    dashboards = Dashboards(warehouse, history_dir)
    updates_table = warehouse.table("cell_updates")
    require_single_writer(dashboards.history, NIGHTLY)
    if dashboards.facts is not dashboards.history:
        raise ValueError(
            f"daily_dash is built from {dashboards.origin}, not from the history"
        )

    def process_batch(
        batch: DataFrame, days: list[date], run_day: date, marker: Mark
    ) -> None:
        batch_inputs = replace(inputs, viewing_records=batch).on(days)
        facts = build_facts(batch_inputs, run_day, rules=rules, store_members=True)
        fact_days = None
        if not dashboards.history.has(marker):
            # Reading a few columns back is much cheaper than caching all of them.
            facts = dashboards.history.append(facts, marker).read_last_write()
            fact_days = dashboards.history.days_of_last_write()
        cells = build_daily_sums(facts).select(
            *DAILY_KEYS, F.lit(run_day).alias("run_day")
        )
        updates_table.append(cells, marker, row_days=fact_days)

    process_new_records(
        inputs.viewing_records.filter(is_reportable()),
        warehouse,
        NIGHTLY,
        business_date,
        process_batch,
    )
    dashboards.restate_daily(rules)
    dashboards.restate_titles()

    dash = dashboards.daily.read()
    join_key = F.struct(*DAILY_KEYS)
    latest_updates = (
        align_duration_schema(dash.schema, updates_table.read(), rules)
        .groupBy(join_key.alias("cell"))
        .agg(F.max("run_day").alias("updated_on"))
    )
    return (
        dash.withColumn("cell", join_key)
        .join(latest_updates, "cell", "left")
        .drop("cell")
    )
