"""Test idempotency, crash recovery and chaining of batch jobs."""

from datetime import date, datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    AUGUST_1,
    cell,
    append_input_file,
    fact,
    create_input_df,
    make_title_lookup_row,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, to_sorted_rows
from viewtally import replays
from viewtally.functions.dates import DateRange
from viewtally.operators.columns import rename_column, with_duration_ranges
from viewtally.plans import backfills, builds, history, loads, maintenance
from viewtally.plans.refresh import Refresh, Stage
from viewtally.reports.completeness import dash_reconciliation
from viewtally.schemas import DAILY_DASH, VIEWING_RECORDS, SchemaError
from viewtally.sources import Warehouse, read_table

MAY_20 = date(2023, 5, 20)
JULY = {n: date(2023, 7, n) for n in (27, 28, 29, 30)}
VIEWED_DAYS = [MAY_20, JULY[27], JULY[28], AUGUST_1]
RUN_DAY = date(2023, 8, 6)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(
        tmp_path / "in",
        viewing_records=[make_record(day=day) for day in VIEWED_DAYS]
        + [make_record(account=None)],
        account_days=[make_snapshot(day=day) for day in VIEWED_DAYS],
        title_durations=[
            make_title_lookup_row("SHOW", 50),
            make_title_lookup_row("torn", 20),
            make_title_lookup_row("Torn", 60),
        ],
        fact_history=[
            fact(day=MAY_20, week=20, set_duration=50, content_types="Tv-Others"),
            fact(day=MAY_20, week=20, account_entitlement=None),
            fact(
                day=JULY[29],
                week=1,
                title="torn",
                set_duration=50,
                ad_time_watched=None,
            ),
        ],
        daily_dash=[
            cell(day=JULY[29], content_types="Tv-Kids"),
            cell(day=JULY[30], account_entitlement="Free"),
            cell(day=JULY[30], account_entitlement="Free", hours_watched=1.4),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        replays.fact_table_build,
        replays.main_build_run,
        replays.dash_backfill_missing_days,
        replays.dash_replace_days,
        replays.dash_restate_late_days,
        maintenance.dash_relabel_content_types,
        maintenance.lookup_duration_fix,
        maintenance.dash_duration_to_range,
        replays.history_roll_forward,
        history.history_duration_merge,
        loads.viewing_load_validated,
        loads.late_rows_restatement,
        loads.account_tier_upsert,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, data_dir, out_dir, job):
    first_run_rows = to_sorted_rows(job(spark, data_dir, out_dir))
    assert first_run_rows
    assert_same_rows(job(spark, data_dir, out_dir), first_run_rows)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (maintenance.dash_relabel_content_types, "daily_dash"),
        (maintenance.lookup_duration_fix, "title_durations"),
        (replays.history_roll_forward, "fact_history"),
    ],
)
def test_failed_update_leaves_table_unchanged(
    spark, data_dir, out_dir, stored, crash_at, job, name
):
    crash_at(2)
    with pytest.raises(OSError, match="simulated crash"):
        job(spark, data_dir, out_dir)
    assert_same_rows(stored(name).read(), read_table(spark, data_dir, name))


def test_single_day_backfill_appends_on_every_run(spark, data_dir, out_dir):
    assert replays.dash_backfill_day(spark, data_dir, out_dir).count() == 4
    assert replays.dash_backfill_day(spark, data_dir, out_dir).count() == 5


def test_single_day_backfill_rejects_string_durations(spark, data_dir, out_dir):
    maintenance.dash_duration_to_range(spark, data_dir, out_dir)
    with pytest.raises(SchemaError, match="set_duration is int, not string"):
        replays.dash_backfill_day(spark, data_dir, out_dir)


def test_interrupted_backfill_resumes_after_last_committed_day(
    spark, data_dir, out_dir, stored, crash_at
):
    maintenance.dash_duration_to_range(spark, data_dir, out_dir)
    crash_at(3)
    with pytest.raises(OSError, match="simulated crash"):
        backfills.dash_backfill_missing_days(
            spark, data_dir, out_dir, days_per_commit=1
        )
    assert stored("daily_dash").days() == [MAY_20, JULY[27], JULY[29], JULY[30]]
    committed_files = set(stored("daily_dash").read().inputFiles())

    dash_df = backfills.dash_backfill_missing_days(
        spark, data_dir, out_dir, days_per_commit=1
    )
    assert committed_files < set(dash_df.inputFiles())
    assert_same_rows(
        dash_df.filter("devices = 'TV'").select(
            "adobe_date", "set_duration", "hours_watched"
        ),
        [(day, "50", 0.17) for day in VIEWED_DAYS],
    )


def test_replace_days_clears_all_tiers_even_without_new_facts(spark, data_dir):
    dash_df = replays.dash_replace_days(spark, data_dir).select(
        "adobe_date", "hours_watched"
    )
    assert_same_rows(dash_df, [(JULY[29], 1.5), (AUGUST_1, 0.18)])


def test_reconciliation_reflects_backfills_and_restatement(spark, data_dir):
    def get_outcomes() -> list[str]:
        counts = (
            dash_reconciliation(spark, data_dir)
            .filter(F.col("adobe_date") == AUGUST_1)
            .first()
        )
        return [
            name for name, n in counts.asDict().items() if name.endswith("_cells") and n
        ]

    assert get_outcomes() == ["missing_cells"]
    replays.dash_backfill_day(spark, data_dir, data_dir)
    assert get_outcomes() == ["backfilled_cells"]
    replays.dash_backfill_day(spark, data_dir, data_dir)
    assert get_outcomes() == ["doubled_cells"]
    maintenance.dash_duration_to_range(spark, data_dir, data_dir)
    backfills.dash_restate_late_days(
        spark, data_dir, data_dir, loaded_since=datetime(2023, 8, 1)
    )
    assert get_outcomes() == ["equal_cells"]


def test_deduplication_does_not_store_load_count_column(
    spark, data_dir, out_dir, stored
):
    deduplicated_df = maintenance.dash_remove_double_loads(spark, data_dir, out_dir)
    assert_same_rows(
        deduplicated_df.select("hours_watched", "load_count"), [(1.5, 1), (1.5, 2)]
    )
    assert stored("daily_dash").read().columns == DAILY_DASH.names
    assert_same_rows(stored("daily_dash").read(), deduplicated_df.drop("load_count"))


def test_duration_migration_resumes_from_partial_state(spark):
    dash_df = create_input_df(spark, "daily_dash", [cell()])
    with_range_df = dash_df.withColumn("duration_range", F.lit("40-59"))
    for partial_df in (with_range_df, with_range_df.drop("set_duration")):
        assert_same_rows(
            with_duration_ranges(partial_df), with_duration_ranges(dash_df)
        )
    assert rename_column(dash_df, "absent", "week").columns == dash_df.columns
    with pytest.raises(SchemaError, match="already exists"):
        rename_column(with_range_df, "duration_range", "SET_DURATION")


def test_later_builds_use_corrected_lookup_in_same_directory(spark, data_dir):
    maintenance.lookup_duration_fix(spark, data_dir, data_dir)
    builds.fact_table_build(
        spark, data_dir, data_dir, days=DateRange(AUGUST_1, AUGUST_1)
    )
    dash_df = builds.daily_dash_build(spark, data_dir, data_dir, source="facts")
    assert_same_rows(
        dash_df.filter(F.col("adobe_date") == AUGUST_1).select("set_duration"), [(40,)]
    )


def test_legacy_report_sorts_by_date_descending(spark, data_dir):
    report_df = builds.legacy_ad_rate_table(
        spark, data_dir, days=DateRange(MAY_20, AUGUST_1)
    )
    assert [row.adobe_date for row in report_df.collect()] == VIEWED_DAYS[::-1]


def test_duration_merge_skips_and_reports_conflicting_titles(
    spark, data_dir, out_dir, stored
):
    merged_df = history.history_duration_merge(spark, data_dir, out_dir)
    durations_df = merged_df.select("display_name", "set_duration")
    assert_same_rows(durations_df, [("show", 40), ("show", 40), ("torn", 50)])
    assert_same_rows(stored("conflicting_durations").read(), [("torn", 20, 60)])


def test_audit_stores_invalid_facts_with_failed_checks(
    spark, data_dir, out_dir, stored
):
    history.fact_history_audit(spark, data_dir, out_dir)
    failures_df = (
        stored("fact_audit_failures").read().select("display_name", "failed_checks")
    )
    assert_same_rows(failures_df, [("torn", ["bad_week", "bad_ad_time"])])


def test_validation_preserves_all_records_and_columns(
    spark, awkward_dir, out_dir, stored
):
    loads.viewing_load_validated(spark, awkward_dir, out_dir)
    quarantined_df = stored("quarantined_viewing").read()
    assert quarantined_df.columns == [*VIEWING_RECORDS.names, "status"]
    assert_same_rows(
        stored("accepted_viewing").read().union(quarantined_df.drop("status")),
        read_table(spark, awkward_dir, "viewing_records"),
    )


def test_incremental_batch_adds_to_stored_totals(spark, tmp_path, out_dir):
    first_batch_dir = write_tables(
        tmp_path / "first", viewing_records=[make_record(with_ads=3600)]
    )
    late_record = make_record(with_ads=1800, loaded_at=datetime(2023, 8, 3))
    second_batch_dir = write_tables(tmp_path / "second", viewing_records=[late_record])
    assert loads.late_rows_restatement(spark, first_batch_dir, out_dir).isEmpty()
    restated_df = loads.late_rows_restatement(spark, second_batch_dir, out_dir)
    assert_same_rows(restated_df, [(AUGUST_1, "show", "update", 2, 1, 1.0, 1.5)])


def test_tier_upsert_is_order_independent_and_idempotent(spark, stored):
    batches = [
        [
            make_snapshot("a", MAY_20, "Premium Plus"),
            make_snapshot("b", JULY[27], "Premium"),
        ],
        [make_snapshot("a", JULY[28], "Free"), make_snapshot("b", JULY[28], "premium")],
        [
            make_snapshot("a", JULY[28]),
            make_snapshot("b", JULY[28], "Free"),
            make_snapshot("b", AUGUST_1, None),
        ],
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        table = stored(f"tiers_{index}")
        for batch in (*ordered_batches, ordered_batches[0]):
            loads.upsert_tiers(table, create_input_df(spark, "account_days", batch))
        assert_same_rows(
            table.read(),
            [("a", "Premium", MAY_20, JULY[28]), ("b", "Free", JULY[27], JULY[28])],
        )


def test_refresh_resumed_after_each_crash_matches_uninterrupted_run(
    spark, data_dir, tmp_path, out_dir, stored, crash_at
):
    def make_refresh(target_dir: str) -> Refresh:
        return Refresh(spark, data_dir, target_dir, RUN_DAY)

    baseline_dir = str(tmp_path / "unbroken")
    assert make_refresh(baseline_dir).run(Stage.FACTS) == [Stage.LOOKUP, Stage.FACTS]
    assert make_refresh(baseline_dir).run() == [
        Stage.DAILY_DASH,
        Stage.DASH_LABELS,
        Stage.TITLE_DASH,
    ]
    assert make_refresh(baseline_dir).run() == list(Stage)

    for _ in range(len(Stage) - 1):
        crash_at(2)
        with pytest.raises(OSError, match="simulated crash"):
            make_refresh(out_dir).run()
        assert not stored("title_dash").exists()
    assert make_refresh(out_dir).run() == [Stage.TITLE_DASH]

    for name in ("title_durations", "facts", "daily_dash", "title_dash"):
        assert_same_rows(
            stored(name).read(), Warehouse(spark, baseline_dir).table(name).read()
        )
    labels_df = (
        stored("daily_dash").read().select("content_types", "set_duration").distinct()
    )
    assert_same_rows(
        labels_df, [("TV-Others", "40-59"), ("TV-Others", "50"), ("TV-Others", None)]
    )


def test_late_file_in_same_directory_is_merged_once(spark, tmp_path):
    late_record = make_record(with_ads=1800, loaded_at=datetime(2023, 8, 3))
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record(with_ads=3600), late_record]
    )
    loads.late_rows_restatement(spark, data_dir, data_dir)
    append_input_file(data_dir, "viewing_records", [late_record])
    for _ in range(2):
        restated_df = loads.late_rows_restatement(spark, data_dir, data_dir)
        assert_same_rows(restated_df, [(AUGUST_1, "show", "update", 3, 2, 1.0, 2.0)])


def test_second_refresh_picks_up_new_records_and_lookup_changes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record()], account_days=[make_snapshot()]
    )
    replays.full_refresh_with_restart(spark, data_dir, data_dir)
    append_input_file(data_dir, "viewing_records", [make_record()])
    append_input_file(data_dir, "title_durations", [make_title_lookup_row("show", 50)])
    dash_df = replays.full_refresh_with_restart(spark, data_dir, data_dir)
    assert_same_rows(dash_df.select("set_duration", "content_start"), [(40, 2)])


def test_restatement_removes_stale_rows_but_skips_days_missing_source_records(
    spark, tmp_path, out_dir, stored
):
    late_records = [
        make_record(day=day, loaded_at=datetime(2023, 8, 6, 1))
        for day in (MAY_20, AUGUST_1)
    ]
    data_dir = write_tables(
        tmp_path,
        viewing_records=[make_record(), *late_records],
        account_days=[make_snapshot(tier="Free"), make_snapshot(day=MAY_20)],
        daily_dash=[cell(), cell(account_entitlement="Free"), cell(day=MAY_20)],
    )
    dash_df = replays.dash_restate_late_days(spark, data_dir, out_dir)
    remaining_df = dash_df.select("adobe_date", "account_entitlement", "content_start")
    assert_same_rows(remaining_df, [(MAY_20, "Premium", 7), (AUGUST_1, "Free", 7)])
    assert_same_rows(stored("unrestated_days").read(), [(MAY_20, 1)])


def test_roll_forward_respects_date_range(spark, data_dir):
    totals_df = history.history_roll_forward(
        spark, data_dir, days=DateRange(AUGUST_1, AUGUST_1)
    )
    assert {row.adobe_date for row in totals_df.collect()} == {
        MAY_20,
        JULY[29],
        AUGUST_1,
    }


def test_new_file_with_missing_column_leaves_facts_unchanged(
    spark, data_dir, out_dir, stored
):
    original_rows = to_sorted_rows(builds.fact_table_build(spark, data_dir, out_dir))
    file = append_input_file(data_dir, "viewing_records", [make_record()])
    pq.write_table(pq.read_table(file).drop_columns("consumption_type_detail"), file)
    with pytest.raises(SchemaError, match="consumption_type_detail is missing"):
        builds.fact_table_build(spark, data_dir, out_dir)
    assert_same_rows(stored("facts").read(), original_rows)
