"""Data fixes for stored tables. Each job is idempotent and atomic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.labels import current_spelling
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.cells import deduplicate_cells
from viewtally.operators.columns import with_current_spellings, with_duration_ranges
from viewtally.operators.lookups import correct_durations
from viewtally.sources import StoredTable, Warehouse, days_in, read_hand_kept


def dash_relabel_content_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalize legacy content types in ``daily_dash`` to their current spelling.

    Only partitions with legacy labels are rewritten. Cells whose keys become equal are not merged.
    """
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    update_spellings(dash)
    return dash.read()


def update_spellings(dash: StoredTable) -> bool:
    """Rewrite the partitions that have legacy spellings and return whether any were found."""
    label = F.col("content_types")
    stale_days = days_in(dash.read().filter(label != current_spelling(label)))
    dash.update_days(stale_days, with_current_spellings)
    return bool(stale_days)


def lookup_duration_fix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Correct data entry errors in ``title_durations``. By default, 50 is corrected to 40.

    Every run reloads the manually maintained lookup, so later edits also reach the stored table.
    """
    lookup_table = Warehouse(spark, out_dir).working_copy(data_dir, "title_durations")
    manual_lookup = read_hand_kept(spark, data_dir, "title_durations")
    return lookup_table.replace(correct_durations(manual_lookup, rules)).read()


def dash_duration_to_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Migrate ``set_duration`` in ``daily_dash`` from minutes to string ranges like ``40-59``."""
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    return dash.replace(with_duration_ranges(dash.read(), rules)).read()


def dash_remove_double_loads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate ``daily_dash`` to one row per cell after backfills have appended duplicates.

    Returns the retained rows with ``load_count``, the number of times each cell was loaded.
    """
    dash = Warehouse(spark, out_dir).working_copy(data_dir, "daily_dash")
    deduplicated = deduplicate_cells(dash.read())
    dash.replace(deduplicated.select(*dash.schema.names))
    return deduplicated
