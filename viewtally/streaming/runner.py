"""Run streaming queries that write to stored tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources import Mark, read_stream
from viewtally.sources.inputs import validate_file_schemas

ApplyBatch = Callable[[DataFrame, Mark], object]

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the input split size, unless the session sets it explicitly.

    Full records decode to many times their Parquet size. A task shuffling a default-sized split
    exceeds its memory and writes the data twice: first as spill files, then as merged output.
    """
    is_configured = spark.conf.get(_SPLIT_SETTING, None) is not None
    if not is_configured:
        spark.conf.set(_SPLIT_SETTING, "16m")
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(_SPLIT_SETTING)


def with_batch_cache(apply_batch: ApplyBatch) -> ApplyBatch:
    """Wrap ``apply_batch`` to cache each batch and avoid rereading all its columns on every action.

    The cache spills to disk, and partitions lost with an executor are reread from the source files.
    """

    def apply_cached(batch_df: DataFrame, mark: Mark) -> None:
        try:
            apply_batch(batch_df.persist(), mark)
        finally:
            batch_df.unpersist()

    return apply_cached


class StreamInputs:
    """The input tables of one streaming job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._files_per_batch = files_per_batch
        self._names: set[str] = set()

    def read(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        self._names.add(name)
        return read_stream(self._spark, self._data_dir, name, self._files_per_batch)

    def drain(
        self, stream_df: DataFrame, checkpoint_path: str, apply_batch: ApplyBatch
    ) -> None:
        """Process all currently available micro-batches with ``apply_batch``, then return.

        On restart, Spark replays the uncommitted batch with the same rows and the same mark. Tables
        that already committed the mark ignore the replay.
        """

        # Validate on the first batch: by then Spark has listed the files for the whole run, which
        # may include files added since the stream was defined.
        @cache
        def validate_inputs() -> None:
            for name in self._names:
                validate_file_schemas(self._spark, self._data_dir, name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            validate_inputs()
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            apply_batch(batch_df, Mark(f"stream/{query_id}", batch_id))

        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
