"""Assertions that compare a DataFrame with expected rows or with a DuckDB query over the same Parquet tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path if path.is_file() else path / "**" / "*.parquet"
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected_rows = connection.sql(sql).fetchall()
    expected_types = [(name, sql_type.lower()) for name, sql_type, *_ in schema_rows]
    assert result.dtypes == [
        (name, DUCKDB_TYPES.get(sql_type, sql_type))
        for name, sql_type in expected_types
    ]
    assert_same_rows(result, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two collections of rows are equal, ignoring order, with a relative tolerance for doubles."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=10 * tolerance
        )
    return actual == expected


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort by exactly compared values first, so floating-point error can't change which rows are paired."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) or math.isnan(value) else ""
            for value in row
        ]
        return exact_values, [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
