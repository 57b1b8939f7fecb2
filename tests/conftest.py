"""Shared fixtures for the Spark session and input directories."""

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.awkward import generate_edge_case_tables
from tests.building import write_tables
from viewtally.operators.joins import BROADCAST_SETTING
from viewtally.session import local_session
from viewtally.sources import StoredTable, Warehouse


def sample_tables(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    jvm_options = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
    session = local_session(
        4, {"spark.driver.memory": "3g", "spark.driver.extraJavaOptions": jvm_options}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def stored(spark, out_dir) -> Callable[[str], StoredTable]:
    """Open a table in ``out_dir`` through a fresh ``Warehouse``, as a new job would."""
    return lambda table_name: Warehouse(spark, out_dir).table(table_name)


@pytest.fixture(scope="module")
def written_plans(spark) -> Iterator[dict[SparkSession, list[str]]]:
    """Record the physical plan of every DataFrame written to Parquet, keyed by session."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans[writer._spark].append(
            writer._df._jdf.queryExecution().sparkPlan().toString()
        )
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", spy_write)
        yield plans


@pytest.fixture
def passes_over(spark, monkeypatch) -> Callable[[str], list[DataFrame]]:
    """List the DataFrames collected or written so far that scan files in a given directory."""
    evaluated_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def spy_collect(df: DataFrame) -> list:
        evaluated_dfs.append(df)
        return original_collect(df)

    def spy_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        evaluated_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return lambda directory: [
        df for df in evaluated_dfs if directory in "".join(df.inputFiles())
    ]


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable size-based broadcast joins."""
    configure(BROADCAST_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def crash_at(monkeypatch) -> Callable[..., None]:
    """Make the nth change to any stored table fail, just before or just after it is published."""
    original_publish = StoredTable._publish

    def inject_failure(change: int, *, after_publishing: bool = False) -> None:
        remaining = change

        def failing_publish(table, *args):
            nonlocal remaining
            remaining -= 1
            if remaining != 0 or after_publishing:
                original_publish(table, *args)
            if remaining == 0:
                raise OSError("simulated crash")

        monkeypatch.setattr(StoredTable, "_publish", failing_publish)

    return inject_failure
