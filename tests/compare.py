"""Helpers for comparing results as multisets of rows, ignoring row order."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC and nested values to tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*map(_column_values, arrow_table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order; floats may differ by a relative `tolerance`."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or _rows_close(
            row, other, tolerance
        ), f"{row} != {other} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, table_dir: str) -> pa.Table:
    """Run SQL in DuckDB with a view for each Parquet table in `table_dir`."""
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, sql: str, table_dir: str) -> int:
    """Assert that the DataFrame's columns, types and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, table_dir)
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [field.type.id for field in actual_table.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows_equal(collect_rows(actual_table), collect_rows(expected))
    return actual_table.num_rows


def _column_values(column: pa.ChunkedArray) -> list:
    needs_normalization = pa.types.is_nested(column.type) or pa.types.is_timestamp(
        column.type
    )
    return (
        [_normalize_value(value) for value in column.to_pylist()]
        if needs_normalization
        else column.to_pylist()
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row: tuple):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _rows_close(row: tuple, other: tuple, tolerance: float) -> bool:
    def values_close(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
        return a == b

    return len(row) == len(other) and all(map(values_close, row, other))
