"""Test input readers and the read/write guarantees of stored tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.building import (
    append_input_file,
    fact,
    create_input_df,
    make_title_lookup_row,
    make_record,
    write_tables,
)
from tests.comparing import get_physical_plan, to_sorted_rows
from viewtally.schemas import VIEWING_RECORDS, SchemaError
from viewtally.sources import (
    Mark,
    StoredTable,
    Warehouse,
    materialize,
    read_stream,
    read_table,
)
from viewtally.sources.scratch import new_scratch_path

MAY = {n: date(2023, 5, n) for n in range(1, 5)}


@pytest.fixture
def rows(spark):
    """Return a DataFrame factory for tokens such as ``1a`` (a day in May, then a value)."""

    def create_df(tokens: str):
        pairs = [(MAY[int(token[0])], token[1:]) for token in tokens.split()]
        return spark.createDataFrame(pairs, "adobe_date date, value string")

    return create_df


@pytest.fixture(params=[False, True], ids=["sorted by day", "partitioned by day"])
def table(request, spark, out_dir, rows) -> StoredTable:
    return StoredTable(spark, out_dir, day_folders=request.param).replace(
        rows("1a 2b 2c 3d")
    )


@pytest.fixture
def stored(spark, out_dir):
    """Return a reader that reopens the table, as a new job would, and formats rows as tokens."""

    def read_tokens(days=None) -> str:
        stored_rows = to_sorted_rows(StoredTable(spark, out_dir).read(days))
        return " ".join(f"{day.day}{value}" for day, value in stored_rows)

    return read_tokens


@pytest.mark.parametrize("read", [read_table, read_stream])
def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path, read):
    viewing_df = create_input_df(spark, "viewing_records", [make_record()])
    invalid_df = viewing_df.drop("franchise").withColumn("ad_viewed", F.lit("2"))
    invalid_df.write.parquet(str(tmp_path / "viewing_records.parquet"))
    with pytest.raises(
        SchemaError, match="franchise is missing; ad_viewed is string, not double"
    ):
        read(spark, str(tmp_path), "viewing_records")


@pytest.mark.parametrize("read", [read_table, read_stream])
@pytest.mark.parametrize(
    ("place", "spoil", "message"),
    [
        (0, lambda table: table.drop_columns("week"), "week is missing"),
        (3, lambda table: table.drop_columns("week"), "week is missing"),
        (6, lambda table: table.drop_columns("week"), "week is missing"),
        (6, lambda table: table.set_column(2, "week", [["31"]]), "week is string"),
        (2, lambda table: table.append_column("note", [["x"]]), "note is not expected"),
    ],
)
def test_validates_schema_of_every_input_file(
    spark, tmp_path, read, place, spoil, message
):
    files = [
        append_input_file(tmp_path / "a b", "fact_history", [fact()]) for _ in range(7)
    ]
    pq.write_table(spoil(pq.read_table(files[place])), files[place])
    with pytest.raises(SchemaError, match=f"{files[place].name}: {message}"):
        read(spark, str(tmp_path / "a b"), "fact_history")


def test_validates_file_schemas_on_hadoop_filesystem(spark, tmp_path):
    files = [
        append_input_file(tmp_path, "viewing_records", [make_record()])
        for _ in range(7)
    ]
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./in", tmp_path.as_uri()
    )
    assert read_table(spark, "viewfs://lake/in", "viewing_records").count() == 7
    pq.write_table(pq.read_table(files[1]).drop_columns("franchise"), files[1])
    with pytest.raises(SchemaError, match="franchise is missing"):
        read_table(spark, "viewfs://lake/in", "viewing_records")


def test_direct_parquet_read_fails_instead_of_mixing_table_versions(spark, table, rows):
    table.replace_days(rows("2x"))
    for reader in (spark.read, spark.read.schema(table.schema)):
        with pytest.raises(Py4JJavaError, match="READ_ME"):
            reader.parquet(table.path).collect()
    with pytest.raises(pa.ArrowInvalid, match="READ_ME"):
        pq.read_table(table.path)


def test_table_tracks_days_changed_after_version(spark, table, rows):
    table.append(rows("4x")).drop_days([MAY[1]])
    reopened = StoredTable(spark, table.path)
    changed_days = [reopened.days_changed_after(version) for version in (1, 2, 3)]
    assert changed_days == [[MAY[1], MAY[4]], [MAY[1]], []]


def test_raw_input_read_ignores_column_order_case_and_extra_columns(spark, tmp_path):
    viewing_df = create_input_df(spark, "viewing_records", [make_record()])
    reordered_df = viewing_df.select(
        F.lit(1).alias("new"), *[c.upper() for c in viewing_df.columns[::-1]]
    )
    reordered_df.write.parquet(str(tmp_path / "viewing_records.parquet"))
    result_df = read_table(spark, str(tmp_path), "viewing_records")
    assert result_df.columns == VIEWING_RECORDS.names
    assert to_sorted_rows(result_df) == to_sorted_rows(viewing_df)


def test_read_table_prunes_date_partitions(spark, tmp_path):
    viewing_df = create_input_df(
        spark, "viewing_records", [make_record(day=day) for day in MAY.values()]
    )
    viewing_df.write.partitionBy("adobe_date").parquet(
        str(tmp_path / "viewing_records.parquet")
    )
    single_day_df = read_table(spark, str(tmp_path), "viewing_records", [MAY[2]])
    assert "PartitionFilters: [isnotnull(adobe_date" in get_physical_plan(single_day_df)
    assert to_sorted_rows(single_day_df) == to_sorted_rows(
        viewing_df.filter(F.col("adobe_date") == MAY[2])
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="daily_dash.parquet holds no data files"
    ):
        read_table(spark, str(tmp_path), "daily_dash")


def test_rejects_fact_history_with_extra_column(spark, tmp_path):
    history_df = create_input_df(spark, "fact_history", [fact()]).withColumn(
        "note", F.lit("x")
    )
    history_df.write.parquet(str(tmp_path / "fact_history.parquet"))
    with pytest.raises(SchemaError, match="note is not expected"):
        read_table(spark, str(tmp_path), "fact_history")


def test_stored_table_takes_precedence_over_raw_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path, title_durations=[make_title_lookup_row("a", 50)])
    corrected_df = create_input_df(
        spark, "title_durations", [make_title_lookup_row("a", 40)]
    )
    Warehouse(spark, data_dir).table("title_durations").replace(corrected_df)
    assert to_sorted_rows(read_table(spark, data_dir, "title_durations")) == [("a", 40)]


def test_table_can_be_overwritten_by_query_on_itself(table, stored):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.upper("value")))
    assert stored() == "1A 2B 2C 3D"
    assert [value for _, value in to_sorted_rows(snapshot_df)] == list("abcd")


def test_append_matches_columns_by_name(table, rows, stored):
    table.append(rows("2e 4f").select("value", "adobe_date"))
    assert stored() == "1a 2b 2c 2e 3d 4f"
    assert stored([MAY[2], MAY[4]]) == "2b 2c 2e 4f"
    with pytest.raises(SchemaError, match="value is int, not string"):
        table.append(rows("1x").withColumn("value", F.lit(1)))


def test_replace_days_writes_only_affected_days(spark, table, rows, stored):
    files_before = set(Path(table.path).rglob("*.parquet"))
    table.replace_days(rows("2x"), [MAY[3]])
    files_after = set(Path(table.path).rglob("*.parquet"))
    assert stored() == "1a 2x"
    assert table.days() == [MAY[1], MAY[2]]
    assert files_before < files_after
    assert spark.read.parquet(*map(str, files_after - files_before)).count() == 1


def test_replaced_rows_do_not_reappear_after_later_commits(table, rows, stored):
    table.append(rows("1e 3f")).replace_days(rows("1g")).append(rows("1h 2i"))
    table.replace_days(rows("3j 4k"))
    assert stored() == "1g 1h 2b 2c 2i 3j 4k"
    assert stored([MAY[3]]) == "3j"
    assert stored([]) == ""


def test_rewriting_days_compacts_files(table, rows, stored):
    table.append(rows("2e")).append(rows("2f"))
    table.replace_days(table.read([MAY[2]]))
    assert stored() == "1a 2b 2c 2e 2f 3d"
    assert all("/write=v4-" in file for file in table.read([MAY[2]]).inputFiles())
    assert (
        len([name for name in table.unused_folders() if "/write=v1-" not in name]) == 2
    )


def test_replace_days_preserves_rows_matching_keep_predicate(table, rows, stored):
    table.replace_days(rows("2x 4y"), keep=F.col("value") == "c")
    assert stored() == "1a 2c 2x 3d 4y"


def test_update_days_leaves_other_days_unchanged(table, stored):
    table.update_days([MAY[2]], lambda df: df.withColumn("value", F.upper("value")))
    assert stored() == "1a 2B 2C 3d"


def test_writes_with_commit_marker_are_idempotent(spark, table, rows, stored):
    table.append(rows("4x"), Mark("feed", 7))
    reopened = StoredTable(spark, table.path)
    reopened.append(rows("4x"), Mark("feed", 7)).replace(rows("4y"), Mark("feed", 6))
    reopened.append(rows("4z"), Mark("other feed"))
    assert stored() == "1a 2b 2c 3d 4x 4z"


def test_failed_write_leaves_table_unchanged(table, rows, stored):
    failing_expr = F.when(F.col("value") == "d", F.raise_error("disk full")).otherwise(
        "x"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(table.read().withColumn("value", failing_expr))
    assert stored() == "1a 2b 2c 3d"
    table.append(rows("4e"))
    assert stored() == "1a 2b 2c 3d 4e"


def test_uncommitted_rows_are_not_visible(table, rows, stored, crash_at):
    crash_at(1)
    with pytest.raises(OSError, match="simulated crash"):
        table.append(rows("4x"))
    assert stored() == "1a 2b 2c 3d"
    assert len(table.unused_folders()) == 1


def test_rejects_commit_from_stale_writer(spark, table, rows, stored):
    StoredTable(spark, table.path).append(rows("4x"))
    with pytest.raises(FileExistsError):
        table.append(rows("4y"))
    assert stored() == "1a 2b 2c 3d 4x"


def test_rejects_rows_with_null_date(table, rows, stored):
    with pytest.raises(ValueError, match="adobe_date must not be null"):
        table.append(rows("4x").withColumn("adobe_date", F.lit(None).cast("date")))
    assert stored() == "1a 2b 2c 3d"


def test_date_filter_prunes_partitions(spark, out_dir, rows):
    table = StoredTable(spark, out_dir, day_folders=True).replace(rows("1a 2b"))
    plan = get_physical_plan(table.read().filter(F.col("adobe_date") == MAY[2]))
    assert "PartitionFilters: [isnotnull(adobe_date" in plan


def test_reading_nonexistent_table_fails(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_materialize_truncates_lineage_and_reads_from_files(rows):
    materialized_df = materialize(rows("1a 1a").distinct())
    assert materialized_df.inputFiles() and "Aggregate" not in get_physical_plan(
        materialized_df
    )
    assert to_sorted_rows(materialized_df) == [(MAY[1], "a")]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert new_scratch_path(configured_spark, "scratch").startswith(
        "hdfs:///work/viewtally/app/scratch-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")
