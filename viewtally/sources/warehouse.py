"""The warehouse directory where jobs store their tables."""

from pyspark.sql import SparkSession

from viewtally.sources.inputs import read_table
from viewtally.sources.scratch import new_scratch_path
from viewtally.sources.stored import StoredTable

# Tables at viewing-record or account-day grain. They are partitioned by day.
_RECORD_LEVEL_TABLES = frozenset(
    {
        "facts",
        "live_facts",
        "fact_history",
        "all_tier_facts",
        "accepted_viewing",
        "distinct_viewing",
        "ad_breaks",
        "account_day_ledger",
    }
)


class Warehouse:
    """Stored tables under ``out_dir``, which defaults to a new directory on shared storage."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self._spark = spark
        self.path = out_dir or new_scratch_path(spark, "tables")

    def table(self, name: str) -> StoredTable:
        """Open a table, which need not exist yet."""
        return StoredTable(
            self._spark, f"{self.path}/{name}", day_folders=name in _RECORD_LEVEL_TABLES
        )

    def working_copy(self, data_dir: str, name: str) -> StoredTable:
        """Open a writable copy of an input table, creating it on first use."""
        table = self.table(name)
        return (
            table
            if table.exists()
            else table.replace(read_table(self._spark, data_dir, name))
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, alongside its output tables."""
        return f"{self.path}/_checkpoints/{stream_name}"
