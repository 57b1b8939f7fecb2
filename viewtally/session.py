"""SparkSession builders for the CLI and tests. Jobs accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Small inputs should still use every core, and not reserve 64 MB for each sort or aggregate.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.buffer.pageSize": "4m",
    # Listing local directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Share the codegen cache across jobs to avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session that takes its master, memory and partitions from ``spark-submit``."""
    conf = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("viewtally").config(map=conf).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for the given number of cores."""
    conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**conf, **_LOCAL_SETTINGS, **(settings or {})})
