"""Publish a table as a plain Parquet directory for dashboards and other tools."""

from uuid import uuid4

from pyspark.sql import DataFrame

from viewtally.sources.files import SharedPath

_PUBLISHED_MARKER = "_PUBLISHED"


def publish(df: DataFrame, base_dir: str, name: str) -> str:
    """Replace the contents of ``<base_dir>/<name>`` with ``df`` and return that path.

    The data is written to a staging directory and then swapped in. The previous version is archived
    under ``<base_dir>/_retired``. On file systems with atomic directory renames, such as HDFS and
    local disks, readers see either a complete version or none. Raises ``ValueError`` if the target
    exists but was not created by this function.
    """
    spark = df.sparkSession
    path = f"{base_dir}/{name}"
    version_id = f"{name}-{uuid4().hex}"
    target = SharedPath(spark, path)
    if target.exists() and _PUBLISHED_MARKER not in target.names():
        raise ValueError(f"{path} exists and is not an earlier publication")
    staging_path = f"{base_dir}/_drafts/{version_id}"
    df.write.parquet(staging_path)
    SharedPath(spark, f"{staging_path}/{_PUBLISHED_MARKER}").publish_text(version_id)
    if target.exists():
        target.move_to(f"{base_dir}/_retired/{version_id}")
    SharedPath(spark, staging_path).move_to(path)
    return path
