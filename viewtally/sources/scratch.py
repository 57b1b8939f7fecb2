"""Scratch space on storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewtally.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder of this application under ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark).rstrip('/')}/viewtally/{app_id}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage like a checkpoint and gives downstream joins accurate size
    statistics. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    SharedPath(spark, path).delete_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewtally-"))
    return sc.getCheckpointDir()
