"""Test that incremental ingestion of viewing records minimizes input scans."""

import re
from datetime import UTC, date, datetime

import pytest

from tests.building import (
    AUGUST_1,
    append_input_file,
    fact,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan
from viewtally.plans.nightly import nightly_incremental_run
from viewtally.plans.privacy import fact_retention_archive
from viewtally.sources import Warehouse, days_in, read_table
from viewtally.sources.intake import process_new_records

JULY = {n: date(2023, 7, n) for n in (1, 2, 3)}


@pytest.fixture
def take(spark, tmp_path, out_dir):
    def ingest_new_records():
        batches = []
        source_df = read_table(spark, str(tmp_path), "viewing_records")
        warehouse = Warehouse(spark, out_dir)
        process_new_records(
            source_df, warehouse, "job", AUGUST_1, lambda df, *_: batches.append(df)
        )
        (records,) = batches
        return records

    return ingest_new_records


def test_initial_load_tracks_records_without_a_shuffle(
    spark, tmp_path, take, written_plans
):
    write_tables(tmp_path, viewing_records=[make_record()] * 3)
    written_plans.clear()
    assert take().count() == 3
    assert "Exchange" not in written_plans[spark][0]


def test_incremental_batch_does_not_rescan_the_source(tmp_path, take, crash_at):
    write_tables(tmp_path, viewing_records=[make_record()] * 3)
    crash_at(1, after_publishing=True)
    with pytest.raises(OSError, match="simulated crash"):
        take()
    assert take().count() == 3
    append_input_file(
        tmp_path,
        "viewing_records",
        [make_record(), make_record(loaded_at=datetime(2023, 8, 3))],
    )
    records = take()
    assert records.count() == 2
    assert not [file for file in records.inputFiles() if "viewing_records" in file]


def test_nightly_run_does_not_cache_facts(spark, tmp_path, out_dir, written_plans):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record()] * 2, account_days=[make_snapshot()]
    )
    written_plans.clear()
    assert nightly_incremental_run(spark, data_dir, out_dir).first().content_start == 2
    assert "InMemoryRelation" not in "".join(written_plans[spark])


def test_nightly_run_does_not_scan_tables_to_list_known_dates(
    spark, tmp_path, out_dir, passes_over
):
    data_dir = write_tables(
        tmp_path,
        viewing_records=[make_record()],
        account_days=[make_snapshot()],
        fact_history=[fact()],
    )
    nightly_incremental_run(spark, data_dir, out_dir)
    assert len(passes_over("/viewing_records.parquet/")) == 2
    for table in ("daily_dash", "cell_updates", "nightly_loads"):
        assert not passes_over(f"/{table}/")


def test_nightly_run_scans_snapshots_once(spark, tmp_path, passes_over):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record()], account_days=[make_snapshot()]
    )
    assert nightly_incremental_run(spark, data_dir).first().content_start == 1
    assert len(passes_over("/account_days.parquet/")) == 1


def test_late_record_comparison_pushes_down_load_date_filter(
    tmp_path, take, configure, passes_over
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    write_tables(tmp_path, viewing_records=[make_record()])
    take()
    prior_scan_count = len(passes_over("/job_records/"))
    append_input_file(
        tmp_path, "viewing_records", [make_record(loaded_at=datetime(2023, 9, 9))]
    )
    assert take().count() == 1
    comparison_plan = get_physical_plan(passes_over("/job_records/")[prior_scan_count])
    assert re.search(
        r"PushedFilters: [^\n]*EqualTo\(loaded_on,2023-09-09\)", comparison_plan
    )


def test_listed_dates_match_table_contents_after_edge_case_runs(
    spark, tmp_path, out_dir, stored
):
    def run_nightly(day: int):
        run_at = datetime(2023, 8, day, 12, tzinfo=UTC)
        dashboard = nightly_incremental_run(
            spark, str(tmp_path), out_dir, run_at=run_at
        )
        for table in map(
            stored, ("daily_dash", "cell_updates", "nightly_loads", "title_dash")
        ):
            assert table.days() == days_in(table.read())
        return dashboard.select("adobe_date", "content_start", "updated_on")

    untitled = make_record(
        title=None, display_secondary_genre=None, promo_video_position=None
    )
    excluded_records = [
        make_record(day=JULY[2]),
        make_record(day=JULY[3], account=None),
    ]
    write_tables(
        tmp_path, account_days=[make_snapshot()] * 2, fact_history=[fact(day=JULY[1])]
    )
    assert_same_rows(run_nightly(2), [(JULY[1], 1, None)])
    append_input_file(
        tmp_path, "viewing_records", [untitled, untitled, *excluded_records]
    )
    assert_same_rows(
        run_nightly(3), [(JULY[1], 1, None), (AUGUST_1, 2, date(2023, 8, 3))]
    )
    append_input_file(
        tmp_path,
        "viewing_records",
        [untitled, make_record(day=JULY[2], loaded_at=None)],
    )
    assert_same_rows(
        run_nightly(4), [(JULY[1], 1, None), (AUGUST_1, 3, date(2023, 8, 4))]
    )


def test_dashboard_includes_archived_dates(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path, fact_history=[fact(day=JULY[1]), fact(day=JULY[3])]
    )
    fact_retention_archive(spark, data_dir, out_dir, keep_days=0, run_day=JULY[2])
    assert days_in(nightly_incremental_run(spark, data_dir, out_dir)) == [
        JULY[1],
        JULY[3],
    ]
