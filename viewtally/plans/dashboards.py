"""Incremental refresh of both dashboard tables from the fact history, by date partition.

Each derived table commits its source version atomically with its rows. All later changes are
restated, regardless of which job made them or where a previous run was interrupted.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.dates import DateRange, date_filter
from viewtally.functions.labels import first_match
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.archive import totals_to_facts
from viewtally.operators.cells import (
    MEASURES,
    TITLE_KEYS,
    build_daily_cells,
    title_sums,
)
from viewtally.operators.columns import align_duration_schema
from viewtally.operators.dominant import (
    TITLE_LABEL,
    build_dominant_cells,
    get_dominant_labels,
    build_title_cells,
)
from viewtally.operators.joins import materialize_for_join
from viewtally.plans.maintenance import update_spellings
from viewtally.schemas import DAY, TITLE
from viewtally.sources import Mark, StoredTable, Warehouse, days_in, read_table
from viewtally.sources.publishing import publish

# Commit marker key for moving expired facts from the history to the archive.
RETENTION = "retention"

_TITLE_SUMS_SYNC_KEY = "follows/title_sums"


class Dashboards:
    """The dashboard tables and the source fact table of ``daily_dash``.

    ``origin`` names the source. It defaults to ``fact_history`` if the dashboard does not exist or
    has no recorded origin.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str) -> None:
        self.history = warehouse.working_copy(data_dir, "fact_history")
        self.daily = warehouse.table("daily_dash")
        self.origin = self.daily.origin or "fact_history"
        self.facts = (
            self.history
            if self.origin == "fact_history"
            else warehouse.table(self.origin)
        )
        self._warehouse = warehouse
        if not self.daily.exists():
            cells = build_daily_cells(self._read(None))
            row_days = self._days_read(None)
            self.daily.replace(
                cells, self._mark(), origin=self.origin, row_days=row_days
            )
        elif self._mark().source not in self.daily.marks:
            self.daily.note(self._mark())

    def restate_daily(self, rules: Rules = DEFAULT_RULES) -> list[date]:
        """Recompute the ``daily_dash`` partitions whose facts changed and return their dates."""
        days = self._outdated_days(self.daily)
        if days:
            cells = align_duration_schema(
                self.daily.schema, build_daily_cells(self._read(days)), rules
            )
            self.daily.replace_days(
                cells, days, self._mark(), row_days=self._days_read(days)
            )
        return days

    def restate_titles(self) -> None:
        """Refresh ``title_dash`` where the facts or a title's dominant label have changed."""
        sums_table = self._warehouse.table("title_sums")
        if self._mark().source not in sums_table.marks:
            sums_table.replace(title_sums(self._read(None)), self._mark())
        elif days := self._outdated_days(sums_table):
            sums_table.replace_days(title_sums(self._read(days)), days, self._mark())
        _refresh_dominant_cells(sums_table, self._warehouse.table("title_dash"))

    def _mark(self) -> Mark:
        return Mark(f"follows/{self.origin}", self.facts.version)

    def _outdated_days(self, derived_table: StoredTable) -> list[date]:
        return self.facts.days_changed_after(derived_table.marks[self._mark().source])

    def _read(self, days: Collection[date] | None) -> DataFrame:
        return with_archived_facts(self.facts.read(days), self._warehouse, days)

    def _days_read(self, days: Collection[date] | None) -> list[date] | None:
        """List the dates ``_read`` returns, or ``None`` if an archive makes a scan necessary."""
        if self._warehouse.table("fact_archive").exists():
            return None
        return [day for day in self.facts.days() if days is None or day in days]


def with_archived_facts(
    facts: DataFrame, warehouse: Warehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Add synthetic rows, built from archived totals, for facts expired from ``fact_history``."""
    archive = warehouse.table("fact_archive")
    if not archive.exists():
        return facts
    is_expired = F.col("expiry") <= warehouse.table("fact_history").marks.get(
        RETENTION, 0
    )
    return facts.unionByName(
        totals_to_facts(archive.read(days).filter(is_expired)), allowMissingColumns=True
    )


def read_dashboard_facts(source: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a fact table for aggregation, including archived facts for ``fact_history``."""
    facts = read_table(spark, data_dir, source)
    is_history = source == "fact_history"
    return (
        with_archived_facts(facts, Warehouse(spark, data_dir)) if is_history else facts
    )


def title_dash_refresh_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days: DateRange | None = None,
    source: str = "fact_history",
) -> DataFrame:
    """Incrementally refresh ``title_dash`` for ``days``, defaulting to the days not yet loaded.

    Only facts for those days are read. Other days come from ``title_sums``, which is built on the
    first run and holds the unrounded cells for all labels. Returns a before/after diff of the
    table, with each row's ``action`` set to kept, removed or added.
    """
    warehouse = Warehouse(spark, out_dir)
    sums_table = warehouse.table("title_sums")
    dash = warehouse.table("title_dash")
    facts = read_dashboard_facts(source, spark, data_dir)
    if days is None:
        days = days_in(
            facts.filter(
                ~date_filter(DAY, (sums_table if sums_table.exists() else dash).days())
            )
        )
    if not sums_table.exists():
        sums_table.replace(title_sums(facts.filter(~date_filter(DAY, days))))
    if not dash.exists():
        _refresh_dominant_cells(sums_table, dash)

    previous_cells = dash.read().withColumn("is_current", F.lit(False))
    existing_days = [day for day in sums_table.days() if day in days]
    sums_table.replace_days(
        title_sums(facts.filter(date_filter(DAY, days))), existing_days
    )
    _refresh_dominant_cells(sums_table, dash)

    is_current = F.col("is_current")
    action = first_match(
        [(F.min(is_current), "added"), (F.max(is_current), "kept")], "removed"
    )
    return (
        previous_cells.unionByName(dash.read().withColumn("is_current", F.lit(True)))
        .groupBy(*TITLE_KEYS)
        .agg(
            *[F.max_by(name, is_current).alias(name) for name in MEASURES],
            action.alias("action"),
        )
    )


def dash_publish_for_readers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both dashboards as plain Parquet to ``published/daily`` and ``published/title``.

    If ``daily_dash`` has legacy spellings, it is updated and republished. If ``title_dash`` does
    not exist, the title table is built from the history. Returns the union of both published
    datasets, read back as plain Parquet.
    """
    warehouse = Warehouse(spark, out_dir)
    publish_dir = f"{warehouse.path}/published"
    daily_table = warehouse.working_copy(data_dir, "daily_dash")
    title_table = warehouse.table("title_dash")
    if title_table.exists():
        title_cells = title_table.read()
    else:
        title_cells = build_title_cells(
            read_dashboard_facts("fact_history", spark, data_dir)
        )
    datasets = {"daily": daily_table.read(), "title": title_cells}
    paths = {name: publish(df, publish_dir, name) for name, df in datasets.items()}

    if update_spellings(daily_table):
        publish(daily_table.read(), publish_dir, "daily")

    published = {
        n: spark.read.parquet(p).withColumn("table_name", F.lit(n))
        for n, p in paths.items()
    }
    by_title = published["title"].withColumnRenamed("content_type", "content_types")
    by_title = align_duration_schema(daily_table.schema, by_title)
    combined = by_title.unionByName(published["daily"].withColumn(TITLE, F.lit(None)))
    keys = ["content_types" if key == "content_type" else key for key in TITLE_KEYS]
    return combined.select("table_name", *keys, *MEASURES)


def _refresh_dominant_cells(sums_table: StoredTable, dash: StoredTable) -> None:
    """Overwrite partitions with changed sums or labels that became or stopped being dominant."""
    marker = Mark(_TITLE_SUMS_SYNC_KEY, sums_table.version)
    if dash.has(marker):
        return
    dominant_labels = get_dominant_labels(sums_table.read())
    stale_days = set(
        sums_table.days_changed_after(dash.marks.get(_TITLE_SUMS_SYNC_KEY, 0))
    )
    if dash.exists():
        previous_labels = dash.read().select(*TITLE_LABEL).distinct()
        changed_labels = (
            previous_labels.union(dominant_labels)
            .groupBy(*TITLE_LABEL)
            .count()
            .filter(F.col("count") == 1)
        )
        unchanged_sums = sums_table.read(set(sums_table.days()) - stale_days)
        affected_sums = unchanged_sums.join(
            materialize_for_join(changed_labels), TITLE_LABEL, "left_semi"
        )
        stale_days.update(days_in(affected_sums))
    dash.replace_days(
        build_dominant_cells(sums_table.read(stale_days), dominant_labels),
        stale_days,
        marker,
    )
