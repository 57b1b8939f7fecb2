"""Discover the distinct schemas of a Parquet table's files, using the executors."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.sources.files import SharedPath

# Up to this many files, return them all: grouping by schema would cost more than it saves.
_SMALL_FILE_COUNT = 4

# A Parquet file ends with the footer, its 4-byte little-endian length and a 4-byte magic number.
_FOOTER_LENGTH_SQL = " || ".join(
    f"substring(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
)
_FOOTER_SQL = f"substring(content, -8 - int(conv(hex({_FOOTER_LENGTH_SQL}), 16, 10)))"


def find_one_file_per_schema(spark: SparkSession, path: str) -> list[str]:
    """Return a sample file path for each distinct Parquet schema at or under ``path``.

    Executors read only the footers. If Arrow cannot access the file system, this falls back to
    reading the files through Spark, which costs an extra full scan of the table.
    """
    first_files = SharedPath(spark, path).data_files(limit=_SMALL_FILE_COUNT + 1)
    if len(first_files) <= _SMALL_FILE_COUNT:
        return first_files
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    num_partitions = spark.sparkContext.defaultParallelism
    file_by_schema = _first_file_by_schema(
        files_df.select("path", F.lit(b"").alias("footer")).coalesce(num_partitions)
    )
    if None in file_by_schema:
        file_by_schema = _first_file_by_schema(
            files_df.select("path", F.expr(_FOOTER_SQL).alias("footer"))
        )
    return sorted(file_by_schema.values())


def _first_file_by_schema(files_df: DataFrame) -> dict[str | None, str]:
    """Map each schema to its first file path. Unreadable files are grouped under ``None``."""

    def read_schema(path: str, footer: bytes) -> str | None:
        try:
            if footer:
                schema = pq.read_metadata(pa.BufferReader(b"PAR1" + footer)).schema
            else:
                uri = path.removeprefix("file:").replace("s3a://", "s3://", 1)
                filesystem, file_path = pyarrow.fs.FileSystem.from_uri(uri)
                schema = pq.read_metadata(file_path, filesystem=filesystem).schema
        except (OSError, pa.ArrowException):
            return None
        # Drop the first line, which is only the Python object's repr.
        return str(schema).partition("\n")[2]

    def read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = pa.array(
                [read_schema(**row) for row in batch.to_pylist()], pa.string()
            )
            yield pa.record_batch({"layout": schemas, "path": batch["path"]})

    schemas_df = files_df.mapInArrow(read_schemas, "layout string, path string")
    return dict(schemas_df.groupBy("layout").agg(F.min("path")).collect())
