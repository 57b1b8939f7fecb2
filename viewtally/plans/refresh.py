"""Full refresh that rebuilds every stored table for all dates in resumable stages."""

import zlib
from datetime import date
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from viewtally.functions.dates import get_business_date
from viewtally.functions.rules import DEFAULT_RULES, Rules
from viewtally.operators.cells import build_daily_cells
from viewtally.operators.columns import with_current_spellings, with_duration_ranges
from viewtally.operators.dominant import build_title_cells
from viewtally.operators.facts import FactInputs, build_facts, union_with_history
from viewtally.operators.lookups import correct_durations
from viewtally.plans.dashboards import with_archived_facts
from viewtally.sources import Mark, Warehouse, read_hand_kept, read_table


class Stage(IntEnum):
    """Refresh stages, in execution order."""

    LOOKUP = 1
    FACTS = 2
    DAILY_DASH = 3
    DASH_LABELS = 4
    TITLE_DASH = 5


class Refresh:
    """A resumable refresh for one run day and set of rules.

    Each stage commits its progress marker atomically with its rows. If the latest refresh in the
    output directory is incomplete and has the same run day and rules, it resumes where it stopped,
    even if another process started it. Otherwise a new refresh starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        run_day: date,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._warehouse = Warehouse(spark, out_dir)
        self._run_day = run_day
        self._rules = rules

    def run(self, until: Stage = Stage.TITLE_DASH) -> list[Stage]:
        """Run the pending stages up to and including ``until``, and return those that ran."""
        stages = {
            Stage.LOOKUP: ("title_durations", self._lookup),
            Stage.FACTS: ("facts", self._facts),
            Stage.DAILY_DASH: ("daily_dash", self._daily_dash),
            Stage.DASH_LABELS: ("daily_dash", self._labelled_dash),
            Stage.TITLE_DASH: ("title_dash", self._title_dash),
        }
        executed_stages, refresh_id = [], self._number()
        for stage, (table_name, build) in stages.items():
            table = self._warehouse.table(table_name)
            mark = self._mark(stage, refresh_id)
            if stage <= until and not table.has(mark):
                table.replace(
                    build(), mark, origin="facts" if stage > Stage.FACTS else None
                )
                executed_stages.append(stage)
        return executed_stages

    def _mark(self, stage: Stage, refresh_id: int) -> Mark:
        rules_hash = zlib.crc32(repr(self._rules).encode())
        return Mark(f"refresh/{self._run_day}/{rules_hash}/{stage.name}", refresh_id)

    def _number(self) -> int:
        """Return the ID of the latest refresh if it can be resumed, otherwise the next ID."""
        lookup = self._warehouse.table("title_durations")
        latest = lookup.latest_position("refresh/")
        is_finished = self._warehouse.table("title_dash").has(
            self._mark(Stage.TITLE_DASH, latest)
        )
        has_same_config = lookup.has(self._mark(Stage.LOOKUP, latest))
        return latest if has_same_config and not is_finished else latest + 1

    def _input(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    def _stored(self, name: str) -> DataFrame:
        return self._warehouse.table(name).read()

    def _lookup(self) -> DataFrame:
        raw_durations = read_hand_kept(self._spark, self._data_dir, "title_durations")
        return correct_durations(raw_durations, self._rules)

    def _facts(self) -> DataFrame:
        inputs = FactInputs(
            self._input("viewing_records"),
            self._input("account_days"),
            self._stored("title_durations"),
            self._input("original_programs"),
        )
        facts = build_facts(inputs, self._run_day, rules=self._rules)
        return union_with_history(facts, self._input("fact_history"))

    def _all_facts(self) -> DataFrame:
        return with_archived_facts(
            self._stored("facts"), Warehouse(self._spark, self._data_dir)
        )

    def _daily_dash(self) -> DataFrame:
        return build_daily_cells(self._all_facts())

    def _labelled_dash(self) -> DataFrame:
        return with_duration_ranges(
            with_current_spellings(self._stored("daily_dash")), self._rules
        )

    def _title_dash(self) -> DataFrame:
        return build_title_cells(self._all_facts())


def full_refresh_with_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_day: date | None = None,
    rules: Rules = DEFAULT_RULES,
    restart_after: Stage = Stage.FACTS,
) -> DataFrame:
    """Rebuild the lookup, the facts and both dashboard tables, and return ``title_dash``.

    The refresh stops after ``restart_after`` and resumes using only the stored tables, as it would
    after a crash. Rerunning a completed refresh rebuilds everything.
    """
    warehouse = Warehouse(spark, out_dir)
    run_day = run_day or get_business_date()
    for last_stage in sorted({restart_after, Stage.TITLE_DASH}):
        Refresh(spark, data_dir, warehouse.path, run_day, rules).run(last_stage)
    return warehouse.table("title_dash").read()
