"""Helpers for collecting results and comparing them with each other or with a reference SQL query."""

import inspect
import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from caretables.queries import loads


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_dicts(table: pa.Table | DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    rows = (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    return sort_rows(
        tuple(row.values()) for row in to_dicts(df.select(*columns) if columns else df)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(to_dicts(actual), key=_sort_key),
        sorted(to_dicts(expected), key=_sort_key),
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].partition("<")[0])
        for field in table.schema
    ]


def _to_naive_utc(value):
    is_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc).replace(tzinfo=None) if is_aware else value


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected) -> bool:
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
        if both_doubles
        else actual == expected
    )
