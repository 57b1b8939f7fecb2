"""Helpers for comparing Spark results with DuckDB results or literal rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtally.sqltext import expand_includes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with each input table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(expand_includes(sql)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted deterministically by their values."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])
    return sorted(map(tuple, table), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets. Doubles use a tolerance, and NaN equals NaN."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    float_keys = [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys + float_keys
