"""Incremental merges into date-partitioned tables. Only affected partitions are read or written."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.measures import sums
from viewtally.operators.joins import prefilter_by_keys, anti_join_by_fingerprint
from viewtally.operators.skew import compute_num_partitions, route_hot_keys
from viewtally.schemas import DAY
from viewtally.sources import Mark, StoredTable
from viewtally.sources.stored import count_rows_per_day


def merge_totals(
    table: StoredTable,
    totals: DataFrame,
    keys: Sequence[str],
    days: Sequence[date],
    mark: Mark,
) -> StoredTable:
    """Add ``totals`` to the stored totals. Idempotent per ``mark``.

    ``totals`` must have one row per key and contain only dates in ``days``.
    """
    if table.has_any_of(days):
        measures = [name for name in totals.columns if name not in keys]
        totals = (
            table.read(days).unionByName(totals).groupBy(*keys).agg(*sums(*measures))
        )
    return table.replace_days(totals, mark=mark)


def upsert(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    days: Sequence[date],
    mark: Mark,
) -> StoredTable:
    """Upsert by ``keys``. ``df`` must have one row per key and contain only dates in ``days``."""
    if table.has_any_of(days):
        existing = table.read(days).withColumn("_is_old", F.lit(True))
        combined = existing.unionByName(df.withColumn("_is_old", F.lit(False)))
        row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("_is_old"))
        df = (
            combined.withColumn("_place", row_num)
            .filter(F.col("_place") == 1)
            .select(*df.columns)
        )
    return table.replace_days(df, mark=mark)


def insert_missing(
    table: StoredTable, df: DataFrame, keys: Sequence[str], mark: Mark
) -> StoredTable:
    """Append one row per key not already in the table, taking the minimum of each non-key column.

    The keys include the date, so one shuffle both deduplicates rows and partitions the output.
    ``df`` is evaluated multiple times.
    """
    min_exprs = [F.min(name).alias(name) for name in df.columns if name not in keys]

    def deduplicate(records: DataFrame, *extra_keys: str) -> DataFrame:
        grouped = records.groupBy(*extra_keys, *keys)
        return (grouped.agg(*min_exprs) if min_exprs else records.distinct()).select(
            *df.columns
        )

    daily_counts = count_rows_per_day(df)
    row_count = sum(daily_counts.values())
    num_partitions = compute_num_partitions(df, row_count)
    # Deduplicate hot keys first; otherwise all of a key's duplicates would go to one task.
    new_rows = route_hot_keys(
        df, keys, lambda subset: subset, deduplicate, num_partitions, row_count
    )
    if table.has_any_of(daily_counts):
        new_rows = anti_join_by_fingerprint(
            new_rows, prefilter_by_keys(table.read(daily_counts), df, keys), keys
        )
    partitioned = _assign_tasks_by_day(new_rows, keys, daily_counts, num_partitions)
    return table.append(deduplicate(partitioned, "_task"), mark, grouped_by_day=True)


def _assign_tasks_by_day(
    df: DataFrame,
    keys: Sequence[str],
    daily_counts: Mapping[date, int],
    num_partitions: int,
) -> DataFrame:
    """Repartition rows by day into evenly sized partitions, identified by ``_task``.

    Each day gets a contiguous offset range sized by its row count, and a key's hash determines its
    offset within that range. Small days share a task and large ones span several.
    """
    *start_offsets, total_rows = accumulate(daily_counts.values(), initial=0)
    day_ranges = pa.table(
        {
            DAY: pa.array(daily_counts.keys(), pa.date32()),
            "_start": pa.array(start_offsets, pa.int64()),
            "_length": pa.array(daily_counts.values(), pa.int64()),
        }
    )
    offset = F.col("_start") + F.pmod(F.xxhash64(*keys), F.col("_length"))
    return (
        df.join(F.broadcast(df.sparkSession.createDataFrame(day_ranges)), DAY)
        .select(
            *df.columns,
            (offset / max(total_rows, 1) * num_partitions).cast("int").alias("_task")
        )
        .repartitionById(num_partitions, F.col("_task"))
    )
