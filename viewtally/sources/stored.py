"""Versioned Parquet tables with atomic commits.

A plain Parquet overwrite deletes the old data before the new data exists, and cannot read from the
directory it replaces. Instead, each write here goes to a new directory and then commits a small
manifest that lists the active directories and days::

    daily_dash/_versions/0000000002.json
    daily_dash/_data/write=v1-5f0c2a9e/part-...parquet
    daily_dash/_data/write=v2-91be44d7/part-...parquet

Commits never delete files, so readers of earlier versions are unaffected. A plain Parquet reader
would mix versions, so the only file visible to it is a text notice, which makes the read fail.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtally.functions.dates import date_filter
from viewtally.schemas import DAY, require_columns
from viewtally.sources.files import SharedPath

_TABLE_FOLDER_NOTICE = (
    "This folder holds several versions of a table and is not meant for Parquet readers.\n"
    "Open it with viewtally's Warehouse, or publish it as a plain folder.\n"
)


@dataclass(frozen=True)
class Mark:
    """Idempotency key for a write, such as a data delivery or the nth micro-batch of a stream.

    The mark is committed together with the write. Replaying that write, or an earlier one from the
    same source, is a no-op.
    """

    source: str
    position: int = 0


class _WriteEntry(NamedTuple):
    """Manifest entry: a data directory, its active days and the days superseded by later writes."""

    folder: str
    days: frozenset[date]
    replaced: frozenset[date] = frozenset()


def days_in(df: DataFrame) -> list[date]:
    """Return the sorted distinct days in ``df``. Collects only one row per day to the driver."""
    return _sort_non_null_days(
        [row[DAY] for row in df.select(DAY).distinct().collect()]
    )


def count_rows_per_day(df: DataFrame) -> dict[date, int]:
    """Return the row count for each day in ``df``, in date order."""
    counts = dict(df.groupBy(DAY).count().collect())
    return {day: counts[day] for day in _sort_non_null_days(list(counts))}


class StoredTable:
    """A versioned, single-writer table. Supports per-day updates if it has a day column.

    With ``day_folders`` the files are partitioned by day, which suits record-level tables.
    Otherwise they are sorted by day, which avoids a shuffle and small files for summary tables.
    An existing table keeps the layout that it was created with.

    Sorted files are read back after a write to find their days, unless the caller passes
    ``row_days``, which must match the written days exactly.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, day_folders: bool = False
    ) -> None:
        self.path = path
        self._data = f"{path}/_data"
        self._spark = spark
        self._day_folders = day_folders
        self.version = 0
        self.schema = StructType()
        self._writes: list[_WriteEntry] = []
        self.marks: dict[str, int] = {}
        self.origin: str | None = None
        self._changed_in: dict[date, int] = {}
        self._own_folders: list[str] = []
        self._load_latest()

    def exists(self) -> bool:
        return self.version > 0

    def has(self, mark: Mark | None) -> bool:
        """Return whether the write identified by ``mark`` has already been committed."""
        return mark is not None and self.marks.get(mark.source, -1) >= mark.position

    def latest_position(self, prefix: str) -> int:
        """Return the highest position of the marks whose source starts with ``prefix``, else 0."""
        return max(
            (n for source, n in self.marks.items() if source.startswith(prefix)),
            default=0,
        )

    def days(self) -> list[date]:
        """List the days that have rows, using only metadata."""
        return sorted({day for write in self._writes for day in write.days})

    def has_any_of(self, days: Iterable[date]) -> bool:
        """Return whether the table has rows for any of ``days``."""
        return not set(self.days()).isdisjoint(days)

    def days_changed_after(self, version: int) -> list[date]:
        """List the days with rows added or removed since ``version``."""
        return sorted(
            day for day, changed_in in self._changed_in.items() if changed_in > version
        )

    def days_of_last_write(self) -> list[date]:
        """List the days in the most recent write, using only metadata."""
        return sorted(self._writes[-1].days)

    def unused_folders(self) -> list[str]:
        """List directories of superseded, failed and in-progress writes, for a retention policy."""
        return self._outdated(SharedPath(self._spark, self._data).names())

    def discard_own_outdated_files(self) -> None:
        """Delete the ``unused_folders`` that were written by this instance."""
        for folder in self._outdated(self._own_folders):
            SharedPath(self._spark, folder).delete()

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current version of the table, optionally filtered to ``days``."""
        if not self.exists():
            raise FileNotFoundError(f"no table is stored at {self.path}")
        if DAY not in self.schema.names:
            return self._scan(write.folder for write in self._writes)
        requested_days = frozenset(self.days() if days is None else days)
        if self._day_folders:
            return self._scan(
                f"{write.folder}/{DAY}={day}"
                for write in self._writes
                for day in sorted(write.days & requested_days)
            )
        return self._scan_days(requested_days)

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the most recent write."""
        return self._scan([self._writes[-1].folder])

    def replace(
        self,
        df: DataFrame,
        mark: Mark | None = None,
        *,
        origin: str | None = None,
        row_days: Iterable[date] | None = None,
    ) -> "StoredTable":
        """Overwrite the table with ``df``. The schema and source table (``origin``) may change."""
        if not self.has(mark):
            self.origin = origin or self.origin
            self._publish([self._write(df, row_days)], df.schema, mark)
        return self

    def append(
        self,
        df: DataFrame,
        mark: Mark | None = None,
        *,
        grouped_by_day: bool = False,
        row_days: Iterable[date] | None = None,
    ) -> "StoredTable":
        """Append ``df``, matching columns by name. Mismatched columns or types are rejected.

        Set ``grouped_by_day`` to skip the shuffle if each partition already holds only a few days.
        """
        if not self.has(mark):
            df = self._conform(df)
            new_write = self._write(df, row_days, grouped_by_day=grouped_by_day)
            self._publish([*self._writes, new_write], df.schema, mark)
        return self

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date] = (),
        mark: Mark | None = None,
        *,
        keep: Column | None = None,
        row_days: Iterable[date] | None = None,
    ) -> "StoredTable":
        """Overwrite the days present in ``df`` plus ``days``, without rewriting other days.

        Existing rows for those days are retained only if they match the ``keep`` predicate.
        """
        if not self.has(mark):
            df = self._conform(df)
            new_writes = [self._write(df, row_days)]
            days = new_writes[0].days.union(days)
            if keep is not None and self.has_any_of(days):
                new_writes.append(
                    self._write(self.read(days).filter(keep), grouped_by_day=True)
                )
            self._publish([*self._without(days), *new_writes], df.schema, mark)
        return self

    def update_days(
        self, days: Iterable[date], transform: Callable[[DataFrame], DataFrame]
    ) -> "StoredTable":
        """Apply ``transform`` to the rows for ``days`` and overwrite them with the result."""
        days = frozenset(days)
        if days:
            new_write = self._write(
                self._conform(transform(self.read(days))), grouped_by_day=True
            )
            self._publish([*self._without(days), new_write], self.schema, None)
        return self

    def drop_days(
        self, days: Iterable[date], mark: Mark | None = None
    ) -> "StoredTable":
        """Drop ``days`` from the table in a metadata-only commit."""
        if not self.has(mark):
            self._publish(self._without(frozenset(days)), self.schema, mark)
        return self

    def note(self, mark: Mark) -> "StoredTable":
        """Commit a mark without changing any rows."""
        return self.drop_days([], mark)

    def _outdated(self, folders: Iterable[str]) -> list[str]:
        replaced_by_folder = {write.folder: write.replaced for write in self._writes}
        stale_paths = []
        for folder in folders:
            path = f"{self._data}/{folder}"
            child_names = SharedPath(self._spark, path).names()
            if folder not in replaced_by_folder and child_names:
                stale_paths.append(path)
            stale_partitions = {
                f"{DAY}={day}" for day in replaced_by_folder.get(folder, ())
            }
            stale_paths += [
                f"{path}/{name}" for name in child_names if name in stale_partitions
            ]
        return stale_paths

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self.schema).option("basePath", self._data)
        return reader.parquet(*[f"{self._data}/{f}" for f in folders]).select(
            *self.schema.names
        )

    def _scan_days(self, days: frozenset[date]) -> DataFrame:
        """Read ``days`` from unpartitioned writes. Those with the same replaced days share a scan."""
        write_groups = defaultdict(list)
        for write in self._writes:
            if write.days & days:
                write_groups[write.replaced].append(write)
        scans = []
        for replaced_days, writes in write_groups.items():
            active_days = {day for write in writes for day in write.days}
            df = self._scan(write.folder for write in writes)
            is_full_scan = not replaced_days and active_days <= days
            scans.append(
                df
                if is_full_scan
                else df.filter(date_filter(DAY, sorted(active_days & days)))
            )
        return reduce(DataFrame.union, scans) if scans else self._scan([])

    def _conform(self, df: DataFrame) -> DataFrame:
        if not self.exists():
            return df
        require_columns(f"rows for {self.path}", df.schema, self.schema)
        return df.select(*self.schema.names)

    def _write(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        *,
        grouped_by_day: bool = False,
    ) -> _WriteEntry:
        folder = f"write=v{self.version + 1}-{uuid4().hex[:8]}"
        target = f"{self._data}/{folder}"
        self._own_folders.append(folder)
        if self._day_folders:
            # Rebalancing coalesces small days into few files and splits skewed days across tasks.
            df = df if grouped_by_day else df.hint("rebalance", DAY)
            df.write.partitionBy(DAY).parquet(target)
            days = _parse_partition_days(SharedPath(self._spark, target).names())
        elif DAY in df.columns:
            df.sortWithinPartitions(DAY).write.parquet(target)
            if days is None:
                days = days_in(self._spark.read.schema(df.schema).parquet(target))
        else:
            df.write.parquet(target)
            days = []
        return _WriteEntry(folder, frozenset(days))

    def _without(self, days: frozenset[date]) -> list[_WriteEntry]:
        return [
            _WriteEntry(
                write.folder, write.days - days, write.replaced | (write.days & days)
            )
            for write in self._writes
            if write.days - days
        ]

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self._spark, f"{self.path}/_versions/{version:010d}.json")

    def _publish(
        self, writes: list[_WriteEntry], schema: StructType, mark: Mark | None
    ) -> None:
        marks = {**self.marks, mark.source: mark.position} if mark else self.marks
        changed_pairs = _folder_day_pairs(writes) ^ _folder_day_pairs(self._writes)
        changed_in = {
            **self._changed_in,
            **{day: self.version + 1 for _, day in changed_pairs},
        }
        readme = SharedPath(self._spark, f"{self.path}/READ_ME.txt")
        if not self.exists() and not readme.exists():
            readme.publish_text(_TABLE_FOLDER_NOTICE)
        manifest = {
            "schema": schema.jsonValue(),
            "day_folders": self._day_folders,
            "marks": marks,
            "origin": self.origin,
            "data_folder": self._data.removeprefix(self.path),
            "changed_in": {str(day): version for day, version in changed_in.items()},
            "writes": {
                write.folder: {
                    "days": sorted(write.days),
                    "replaced": sorted(write.replaced),
                }
                for write in writes
            },
        }
        self._version_file(self.version + 1).publish_text(
            json.dumps(manifest, default=str)
        )
        self.version += 1
        self.schema, self._writes, self.marks, self._changed_in = (
            schema,
            writes,
            marks,
            changed_in,
        )

    def _load_latest(self) -> None:
        names = SharedPath(self._spark, f"{self.path}/_versions").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        if not versions:
            return
        self.version = max(versions)
        manifest = json.loads(self._version_file(self.version).read_text())
        self.schema = StructType.fromJson(manifest["schema"])
        self._day_folders = manifest["day_folders"]
        self.marks = manifest["marks"]
        # Legacy tables lack these manifest keys and store their data directly under the table root.
        self.origin = manifest.get("origin")
        self._data = self.path + manifest.get("data_folder", "")
        changed_in = manifest.get("changed_in", {})
        self._changed_in = {date.fromisoformat(day): n for day, n in changed_in.items()}
        self._writes = [
            _WriteEntry(
                folder, _parse_days(entry["days"]), _parse_days(entry["replaced"])
            )
            for folder, entry in manifest["writes"].items()
        ]


def _folder_day_pairs(writes: Iterable[_WriteEntry]) -> set[tuple[str, date]]:
    return {(write.folder, day) for write in writes for day in write.days}


def _parse_partition_days(names: Iterable[str]) -> list[date]:
    values = [name.partition("=")[2] for name in names if name.startswith(f"{DAY}=")]
    return _sort_non_null_days(
        [date.fromisoformat(v) if v[0].isdigit() else None for v in values]
    )


def _sort_non_null_days(days: list[date | None]) -> list[date]:
    if None in days:
        raise ValueError(f"{DAY} must not be null")
    return sorted(days)


def _parse_days(days: Iterable[str]) -> frozenset[date]:
    return frozenset(map(date.fromisoformat, days))
