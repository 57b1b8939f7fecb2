"""Schema and label migrations that do not add or remove rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtally.functions.labels import (
    current_spelling,
    duration_range,
    to_legacy_spelling,
)
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.schemas import SchemaError, has_duration_ranges


def rename_column(table: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column if it exists. Raise on a duplicate column name, which Spark would allow."""
    names = {name.lower() for name in table.columns}
    if old.lower() in names and new.lower() in names - {old.lower()}:
        raise SchemaError(f"cannot rename {old}: {new} already exists")
    return table.withColumnRenamed(old, new)


def with_duration_ranges(table: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the numeric ``set_duration`` with its range label, as the last column.

    Idempotent: completed steps are skipped, so a partially migrated table gives the same result.
    """
    if "set_duration" in table.columns and not has_duration_ranges(table.schema):
        range_label = duration_range(F.col("set_duration"), rules.duration_ranges)
        table = table.withColumn("duration_range", range_label).drop("set_duration")
    return rename_column(table, "duration_range", "set_duration")


def align_duration_schema(
    target_schema: StructType, cells: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the durations of new cells to range labels if the target table has been migrated."""
    return (
        with_duration_ranges(cells, rules)
        if has_duration_ranges(target_schema)
        else cells
    )


def with_current_spellings(table: DataFrame) -> DataFrame:
    """Update the legacy spellings in ``content_types``."""
    return table.withColumn("content_types", current_spelling(F.col("content_types")))


def with_legacy_spellings(table: DataFrame) -> DataFrame:
    """Convert ``content_types`` to legacy spellings for consumers of the v1 tables."""
    return table.withColumn("content_types", to_legacy_spelling(F.col("content_types")))
