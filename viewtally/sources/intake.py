"""Incremental ingestion: process each viewing record once, even after file compaction or rewrites."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.dates import date_filter
from viewtally.functions.measures import sums
from viewtally.schemas import DAY
from viewtally.sources.scratch import materialize
from viewtally.sources.stored import Mark, days_in
from viewtally.sources.warehouse import Warehouse

_LOAD_KEYS = [DAY, "loaded_on"]
_RECORD_KEYS = [*_LOAD_KEYS, "first_hash", "second_hash"]


def process_new_records(
    viewing_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    run_day: date,
    apply_batch: Callable[[DataFrame, list[date], date, Mark], object],
) -> None:
    """Call ``apply_batch`` with the job's unprocessed records, their days, the run day and a mark.

    Records are identified by all columns of ``viewing_df``, including the day and ``loaded_at``.
    Additional duplicates of a processed record also count as new. A *load* is the set of records
    with the same day and load date. Only loads whose checksum changed are compared with the ledger,
    which stores fingerprints rather than full records. If ``apply_batch`` fails, the next run
    retries that batch first, so writes that use the mark are applied exactly once.
    """
    ledger = warehouse.table(f"{job}_records")
    processed_loads = warehouse.table(f"{job}_loads")
    records_df = viewing_df.withColumns(
        {
            "loaded_on": F.col("loaded_at").cast("date"),
            "checksum": F.pmod(F.xxhash64("loaded_at"), F.lit(1 << 20)),
            **_fingerprint(viewing_df.columns),
        }
    )

    def read_batch_entries(mark: Mark) -> DataFrame:
        return ledger.read_last_write().filter(F.col("batch") == mark.position)

    def apply_and_commit(batch_df: DataFrame, batch_run_day: date, mark: Mark) -> None:
        days = ledger.days_of_last_write()
        apply_batch(batch_df.select(*viewing_df.columns), days, batch_run_day, mark)
        totals_df = (
            read_batch_entries(mark)
            .groupBy(*_LOAD_KEYS)
            .agg(*sums("copies", "checksum"))
        )
        processed_loads.append(totals_df, mark, row_days=days)

    last_mark = Mark(job, ledger.marks.get(job, 0))
    if ledger.exists() and not processed_loads.has(last_mark):
        entries_df = read_batch_entries(last_mark)
        original_run_day = entries_df.select(F.max("run_day")).first()[0] or run_day
        apply_and_commit(
            _materialize_ledger_records(
                records_df, entries_df, ledger.days_of_last_write()
            ),
            original_run_day,
            last_mark,
        )

    is_first_run = not ledger.exists()
    if is_first_run:
        # Ledger entries are additive, so skip the shuffle needed to aggregate duplicates.
        entries_df = records_df.select(
            *_RECORD_KEYS, F.lit(1).cast("long").alias("copies"), "checksum"
        )
    else:
        processed_totals_df = (
            processed_loads.read().groupBy(*_LOAD_KEYS).agg(*sums("copies", "checksum"))
        )
        changed_loads_df = materialize(
            _count_and_checksum(records_df, _LOAD_KEYS)
            .subtract(processed_totals_df)
            .select(*_LOAD_KEYS)
        )
        days = days_in(changed_loads_df)
        if not days:
            return
        records_df = materialize(_filter_by_loads(records_df, changed_loads_df, days))
        # One late record forces a read of an old day. Filter on load date to skip its older files.
        load_dates = sorted(
            {load.loaded_on for load in changed_loads_df.dropna().collect()}
        )
        processed_df = ledger.read(days).filter(date_filter("loaded_on", load_dates))
        entries_df = _subtract_processed(
            _count_and_checksum(records_df, _RECORD_KEYS),
            _filter_by_loads(processed_df, changed_loads_df, days),
        )
    mark = Mark(job, last_mark.position + 1)
    entries_df = entries_df.withColumns(
        {"batch": F.lit(mark.position), "run_day": F.lit(run_day)}
    )
    ledger.append(entries_df, mark)
    if not is_first_run:
        records_df = _materialize_ledger_records(
            records_df, read_batch_entries(mark), ledger.days_of_last_write()
        )
    apply_and_commit(records_df, run_day, mark)


def _fingerprint(columns: list[str]) -> dict[str, Column]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return {
        name: F.xxhash64(F.lit(name), *hash_inputs)
        for name in ("first_hash", "second_hash")
    }


def _count_and_checksum(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("copies"), *sums("checksum"))


def _filter_by_loads(df: DataFrame, loads_df: DataFrame, days: list[date]) -> DataFrame:
    # There is only one row per day and load date, so the loads are small enough to broadcast.
    return df.filter(date_filter(DAY, days)).join(
        F.broadcast(loads_df), _LOAD_KEYS, "left_semi"
    )


def _subtract_processed(current_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    processed_totals_df = processed_df.groupBy(*_RECORD_KEYS).agg(
        F.sum("copies").alias("taken"), F.sum("checksum").alias("taken_checksum")
    )
    diff_df = current_df.join(processed_totals_df, _RECORD_KEYS, "left").select(
        *_RECORD_KEYS,
        (F.col("copies") - F.zeroifnull("taken")).alias("copies"),
        (F.col("checksum") - F.zeroifnull("taken_checksum")).alias("checksum"),
    )
    return diff_df.filter(F.col("copies") > 0)


def _materialize_ledger_records(
    df: DataFrame, entries_df: DataFrame, days: list[date]
) -> DataFrame:
    """Materialize the record of each ledger entry for reuse, repeated ``copies`` times."""
    deduplicated_df = df.filter(date_filter(DAY, days)).dropDuplicates(_RECORD_KEYS)
    matched_df = deduplicated_df.join(
        entries_df.select(*_RECORD_KEYS, "copies"), _RECORD_KEYS
    )
    return materialize(
        matched_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
