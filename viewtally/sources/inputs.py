"""Read input tables by name and validate them against their declared schemas."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtally import schemas
from viewtally.functions.dates import date_filter
from viewtally.sources.files import SharedPath
from viewtally.sources.layouts import find_one_file_per_schema
from viewtally.sources.stored import StoredTable

# By default, a file stream skips files over a week older than its newest, such as restored files.
_UNLIMITED_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the stored table ``<data_dir>/<name>``, falling back to ``<data_dir>/<name>.parquet``.

    Raises ``SchemaError`` if any file has a missing column or a type mismatch, which would
    otherwise be read as nulls or fail mid-job. ``days`` filters tables that have a date column.
    """
    stored_table = StoredTable(spark, f"{data_dir}/{name}")
    if stored_table.exists():
        df = stored_table.read().select(
            *_declared_schema(name, stored_table.schema).names
        )
    else:
        df = _read_files(spark, data_dir, name)
    if days is None:
        return df
    return df.filter(
        date_filter("report_date" if name == "account_days" else schemas.DAY, days)
    )


def read_hand_kept(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a manually maintained table, preferring its source files over a stored copy."""
    has_files = SharedPath(spark, f"{data_dir}/{name}.parquet").exists()
    return (_read_files if has_files else read_table)(spark, data_dir, name)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which is a single file or a landing directory.

    Raises ``ValueError`` if a stored table has superseded the files, since they are then stale.
    """
    if StoredTable(spark, f"{data_dir}/{name}").exists():
        raise ValueError(
            f"{name} is a stored table in {data_dir}, which a stream cannot follow"
        )
    path = f"{data_dir}/{name}.parquet"
    schema = validate_file_schemas(spark, data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(*schema.names)


def validate_file_schemas(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Validate every file of an input table against its declared schema and return that schema."""
    file_schemas = read_file_schemas(spark, f"{data_dir}/{name}.parquet")
    expected = _resolve_schema_variant(name, next(iter(file_schemas.values())))
    for file, schema in file_schemas.items():
        _validate_schema(f"{name} in {file}", schema, expected)
    return expected


def read_file_schemas(spark: SparkSession, path: str) -> dict[str, StructType]:
    """Return each distinct schema at or under ``path``, keyed by a sample file that has it."""
    sample_files = find_one_file_per_schema(spark, path)
    if not sample_files:
        raise FileNotFoundError(f"{path} holds no data files")
    is_directory = not SharedPath(spark, path).is_file()
    reader = spark.read.option("basePath", path) if is_directory else spark.read
    return {file: reader.parquet(file).schema for file in sample_files}


def _read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = validate_file_schemas(spark, data_dir, name)
    return (
        spark.read.schema(schema)
        .parquet(f"{data_dir}/{name}.parquet")
        .select(*schema.names)
    )


def _declared_schema(name: str, actual: StructType) -> StructType:
    expected = _resolve_schema_variant(name, actual)
    _validate_schema(name, actual, expected)
    return expected


def _resolve_schema_variant(name: str, actual: StructType) -> StructType:
    is_migrated = name == "daily_dash" and schemas.has_duration_ranges(actual)
    return schemas.RANGED_DAILY_DASH if is_migrated else schemas.TABLES[name]


def _validate_schema(table: str, actual: StructType, expected: StructType) -> None:
    # Later builds carry stored facts forward, so reject extra columns that would be dropped.
    schemas.require_columns(
        table, actual, expected, allow_extra=expected is not schemas.FACTS
    )
