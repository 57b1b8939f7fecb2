"""Streaming jobs produce the same tables regardless of input arrival order or restarts."""

import math
import os
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import generate_edge_case_tables
from tests.building import (
    AUGUST_1,
    append_input_file,
    fact,
    create_input_df,
    make_record,
    make_snapshot,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from viewtally import replays
from viewtally.jobs import discover_jobs
from viewtally.plans import builds, history
from viewtally.sources import Warehouse
from viewtally.sqltext import load_sql
from viewtally.streaming import monitors, runner, tables

STREAMING_JOBS = {
    n: getattr(replays, n, job)
    for n, job in discover_jobs().items()
    if n.startswith("stream_")
}


def at(hour: int) -> datetime:
    return datetime(2023, 8, 1, hour)


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, each shuffled and split across three files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in generate_edge_case_tables(seed=1).items():
        Random(name).shuffle(rows)
        for part in range(3):
            append_input_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_crash_recovery_is_exactly_once(spark, scattered_dir, out_dir, crash_at, name):
    for commit_number, after_publishing in [(1, True), (2, False), (1, True)]:
        crash_at(commit_number, after_publishing=after_publishing)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            STREAMING_JOBS[name](spark, scattered_dir, out_dir, files_per_batch=1)
    result = STREAMING_JOBS[name](spark, scattered_dir, out_dir, files_per_batch=1)
    assert_matches_sql(result, load_sql(name), scattered_dir)


@pytest.mark.parametrize(
    "job",
    [
        tables.stream_fact_append,
        tables.stream_daily_dash,
        tables.stream_viewing_dedup,
        monitors.stream_hourly_ad_rate,
        monitors.stream_ad_cap_alerts,
    ],
)
def test_each_input_record_is_read_once(spark, tmp_path, monkeypatch, job):
    queries = []
    original_start = DataStreamWriter.start

    def start_spy(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_spy)
    job(
        spark,
        write_tables(
            tmp_path,
            viewing_records=[make_record()] * 3,
            account_days=[make_snapshot()],
        ),
    )
    assert (
        sum(batch.numInputRows for query in queries for batch in query.recentProgress)
        == 3
    )


@pytest.mark.parametrize("job", [tables.stream_fact_append, tables.stream_daily_dash])
def test_batch_scans_snapshots_once(spark, tmp_path, passes_over, job):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record()], account_days=[make_snapshot()]
    )
    assert job(spark, data_dir).count() == 1
    assert len(passes_over("/account_days.parquet/")) == 1


def test_edge_case_snapshots_do_not_duplicate_or_drop_facts(spark, tmp_path, out_dir):
    def run_fact_append():
        return tables.stream_fact_append(spark, str(tmp_path), out_dir).select(
            "adobe_tracking_id"
        )

    write_tables(tmp_path, viewing_records=[make_record()])
    assert_same_rows(run_fact_append(), [])
    duplicates = [make_snapshot(), make_snapshot(), make_snapshot(tier="Free")]
    incomplete = [make_snapshot(None), make_snapshot(""), make_snapshot("b", tier=None)]
    append_input_file(tmp_path, "account_days", duplicates + incomplete)
    records = [
        make_record(account=account, title=None)
        for account in ("a", "a", "", "b", None)
    ]
    append_input_file(tmp_path, "viewing_records", records)
    assert_same_rows(run_fact_append(), [("a",), ("a",), ("",)])


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, viewing_records=[make_record()])
    tables.stream_viewing_dedup(spark, data_dir, out_dir)
    duplicate = make_record(loaded_at=datetime(2024, 1, 1))
    backdated_file = append_input_file(
        tmp_path, "viewing_records", [duplicate, make_record(account="b")]
    )
    os.utime(backdated_file, (at(0).timestamp(),) * 2)
    assert (
        tables.stream_viewing_dedup(spark, data_dir, out_dir).first().record_count == 2
    )


def test_streams_date_partitioned_input(spark, tmp_path):
    viewing_df = create_input_df(spark, "viewing_records", [make_record()] * 2)
    viewing_df.write.partitionBy("adobe_date").parquet(
        str(tmp_path / "viewing_records.parquet")
    )
    totals_df = tables.stream_viewing_dedup(spark, str(tmp_path))
    assert_same_rows(totals_df.select("adobe_date", "record_count"), [(AUGUST_1, 1)])


def test_late_record_updates_alert(spark, tmp_path, out_dir):
    def run_alerts():
        return monitors.stream_ad_cap_alerts(
            spark, str(tmp_path), out_dir, cap_seconds=120
        )

    other_record = make_record(account="b", with_ads=900, event_time=at(9))
    write_tables(
        tmp_path,
        viewing_records=[
            other_record,
            *[make_record(event_time=at(h)) for h in (10, 12)],
        ],
    )
    other_alert = ("b", AUGUST_1, 300.0, 1, at(9))
    assert_same_rows(run_alerts(), [other_alert])
    append_input_file(tmp_path, "viewing_records", [make_record(event_time=at(14))])
    assert_same_rows(run_alerts(), [other_alert, ("a", AUGUST_1, 180.0, 3, at(14))])
    append_input_file(tmp_path, "viewing_records", [make_record(event_time=at(8))])
    assert_same_rows(run_alerts(), [other_alert, ("a", AUGUST_1, 240.0, 4, at(12))])


def test_entitlement_join_matches_in_either_arrival_order(spark, tmp_path, out_dir):
    def run_join():
        result = tables.stream_entitlement_join(spark, str(tmp_path), out_dir)
        return result.select("entitlement", "record_count")

    write_tables(
        tmp_path,
        viewing_records=[make_record(account="a")],
        account_days=[make_snapshot("b")],
    )
    assert_same_rows(run_join(), [])
    append_input_file(
        tmp_path, "account_days", [make_snapshot("a", tier="Free"), make_snapshot("b")]
    )
    assert_same_rows(run_join(), [("Free", 1)])
    append_input_file(tmp_path, "viewing_records", [make_record(account="b")] * 2)
    assert_same_rows(run_join(), [("Free", 1), ("Premium", 2)])


def test_label_is_removed_when_no_longer_dominant(spark, tmp_path, out_dir):
    def run_dominant_label():
        return tables.stream_dominant_label(spark, str(tmp_path), out_dir).select(
            "content_types"
        )

    write_tables(tmp_path, fact_history=[fact(content_types="Movies")])
    assert_same_rows(run_dominant_label(), [("movies",)])
    append_input_file(
        tmp_path,
        "fact_history",
        [fact(content_types=label) for label in ("TV-Kids", "tv-kids")],
    )
    assert_same_rows(run_dominant_label(), [("tv-kids",)])
    append_input_file(tmp_path, "fact_history", [fact(content_types=None)] * 3)
    assert_same_rows(run_dominant_label(), [])


def test_records_past_lateness_limit_are_quarantined_once(spark, tmp_path, out_dir):
    loaded_at = datetime(2023, 8, 2, 12)
    records = [
        make_record(event_time=time, loaded_at=loaded_at)
        for time in (None, at(11), at(12))
    ]
    write_tables(
        tmp_path, viewing_records=[*records, make_record(account=None, event_time=None)]
    )
    for _ in range(2):
        rates_df = monitors.stream_hourly_ad_rate(spark, str(tmp_path), out_dir)
        assert_same_rows(rates_df.select("hour_start", "record_count"), [(at(12), 1)])
    quarantined_df = Warehouse(spark, out_dir).table("set_aside_viewing").read()
    assert_same_rows(quarantined_df.select("event_time"), [(None,), (at(11),)])


def test_new_stream_overwrites_existing_quarantine_table(
    spark, tmp_path, out_dir, stored
):
    null_time_records = [make_record(event_time=None)]
    stored("set_aside_viewing").replace(
        create_input_df(spark, "viewing_records", null_time_records)
    )
    rows_before = stored("set_aside_viewing").read().collect()
    monitors.stream_hourly_ad_rate(
        spark, write_tables(tmp_path, viewing_records=null_time_records), out_dir
    )
    assert stored("set_aside_viewing").read().collect() == rows_before


def test_interleaved_batch_and_stream_runs_do_not_duplicate_or_drop_facts(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record()] * 2, account_days=[make_snapshot()]
    )
    for job in (builds.fact_table_build, tables.stream_fact_append) * 2:
        assert job(spark, data_dir, out_dir).count() == 2


def test_cap_change_applies_retroactively(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, viewing_records=[make_record()] * 3)
    for cap, expected_count in [(600, 0), (100, 1), (100, 1), (600, 0)]:
        alerts_df = monitors.stream_ad_cap_alerts(
            spark, data_dir, out_dir, cap_seconds=cap
        )
        assert alerts_df.count() == expected_count


def test_rejects_stored_history_table_as_stream_source(spark, tmp_path):
    data_dir = write_tables(tmp_path, fact_history=[fact()])
    history.history_duration_merge(spark, data_dir, data_dir)
    with pytest.raises(ValueError, match="a stream cannot follow"):
        tables.stream_dominant_label(spark, data_dir, data_dir)


def test_rejects_file_with_invalid_schema_arriving_during_startup(
    spark, tmp_path, out_dir
):
    inputs = runner.StreamInputs(
        spark, write_tables(tmp_path, viewing_records=[make_record()]), None
    )
    stream_df = inputs.read("viewing_records")
    batches = []
    file = append_input_file(tmp_path, "viewing_records", [make_record()])
    pq.write_table(pq.read_table(file).drop_columns("franchise"), file)
    with pytest.raises(StreamingQueryException, match="franchise is missing"):
        inputs.drain(stream_df, out_dir, lambda batch, _: batches.append(batch))
    assert not batches


@pytest.mark.parametrize("accounts", [10, 10_000])
def test_one_late_record_writes_one_ledger_row(
    spark, tmp_path, out_dir, stored, accounts
):
    data_dir = write_tables(
        tmp_path, account_days=[make_snapshot(str(n)) for n in range(accounts)]
    )
    tables.stream_entitlement_join(spark, data_dir, out_dir)
    files_before = set(stored("account_day_ledger").read().inputFiles())
    append_input_file(tmp_path, "viewing_records", [make_record(account="7")])
    assert (
        tables.stream_entitlement_join(spark, data_dir, out_dir).first().record_count
        == 1
    )
    files_after = set(stored("account_day_ledger").read().inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() == 1
    )


def test_reading_ad_breaks_by_day_prunes_partitions(spark, tmp_path, out_dir, stored):
    data_dir = write_tables(
        tmp_path, viewing_records=[make_record(), make_record(day=date(2023, 7, 1))]
    )
    monitors.stream_ad_cap_alerts(spark, data_dir, out_dir)
    assert (
        spark.read.parquet(*stored("ad_breaks").read([AUGUST_1]).inputFiles()).count()
        == 1
    )


def test_reranks_only_titles_in_current_batch(spark, tmp_path, out_dir, monkeypatch):
    data_dir = write_tables(
        tmp_path, fact_history=[fact(title=title) for title in "abc"]
    )
    tables.stream_dominant_label(spark, data_dir, out_dir)
    ranked_titles = []
    original_dominant_labels = tables.dominant_labels

    def dominant_labels_spy(totals_df):
        ranked_titles.extend(row.display_name for row in totals_df.collect())
        return original_dominant_labels(totals_df)

    monkeypatch.setattr(tables, "dominant_labels", dominant_labels_spy)
    append_input_file(tmp_path, "fact_history", [fact(title="b")])
    dominant_df = tables.stream_dominant_label(spark, data_dir, out_dir)
    assert ranked_titles == ["b"]
    assert_same_rows(
        dominant_df.select("display_name", "record_count"),
        [("a", 1), ("b", 2), ("c", 1)],
    )


def test_dedup_shuffles_full_records_once_into_balanced_files(
    spark, tmp_path, out_dir, stored, configure, written_plans
):
    configure("spark.viewtally.rowsPerTask", 100)
    records = [
        make_record(account=str(n), loaded_at=at(hour))
        for n in range(500)
        for hour in (22, 21)
    ]
    written_plans.clear()
    tables.stream_viewing_dedup(
        spark, write_tables(tmp_path, viewing_records=records), out_dir
    )
    ((plan,),) = written_plans.values()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") > plan.rindex(
        "Aggregate"
    )
    deduplicated_df = stored("distinct_viewing").read()
    assert_same_rows(deduplicated_df.groupBy("loaded_at").count(), [(at(21), 500)])
    assert len(deduplicated_df.inputFiles()) == 10


def test_heavily_duplicated_record_is_stored_once(spark, tmp_path, out_dir, stored):
    records = [make_record(loaded_at=at(22))] * 5000 + [
        make_record(),
        make_record(account="b"),
    ]
    tables.stream_viewing_dedup(
        spark, write_tables(tmp_path, viewing_records=records), out_dir
    )
    deduplicated_df = (
        stored("distinct_viewing").read().select("adobe_tracking_id", "loaded_at")
    )
    assert_same_rows(deduplicated_df, [("a", at(21)), ("b", at(21))])


def test_hot_key_detection_samples_batch_once(spark, tmp_path, out_dir, passes_over):
    tables.stream_viewing_dedup(
        spark, write_tables(tmp_path, viewing_records=[make_record()]), out_dir
    )
    plans = [
        df._jdf.queryExecution().optimizedPlan().toString() for df in passes_over("")
    ]
    assert "".join(plans).count("Sample ") == 1


def test_deduplicates_edge_case_records_across_batches(spark, tmp_path, out_dir):
    def run_dedup():
        totals_df = tables.stream_viewing_dedup(spark, str(tmp_path), out_dir)
        return totals_df.select("record_count", "content_start")

    null_key_record = make_record(account=None, title=None, promo_length=math.nan)
    edge_cases = [
        null_key_record,
        make_record(account="", title=""),
        make_record(num_views_started=None),
    ]
    write_tables(tmp_path)
    assert_same_rows(run_dedup(), [])
    for batch in ([null_key_record] * 2000 + edge_cases, edge_cases):
        append_input_file(tmp_path, "viewing_records", batch)
        assert_same_rows(run_dedup(), [(3, 2)])


def test_small_splits_restores_session_config(spark, configure):
    config_key = "spark.sql.files.maxPartitionBytes"
    with runner.small_splits(spark):
        assert spark.conf.get(config_key) == "16m"
    assert spark.conf.get(config_key, None) is None
    configure(config_key, "64m")
    with runner.small_splits(spark):
        assert spark.conf.get(config_key) == "64m"
    assert spark.conf.get(config_key) == "64m"
