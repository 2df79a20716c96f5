"""Run DuckDB queries against a data directory and compare result sets."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the result has the same column names, types and rows as the query."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
