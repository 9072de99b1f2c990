"""Helpers for comparing results as multisets of rows, with a tolerance for doubles only."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

RELATIVE, ABSOLUTE = 1e-8, 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that rows match in any order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} is not {_normalize_schema(expected)}"
    assert_same_rows(actual, collect_rows(expected))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, (DataFrame, pa.Table)) else actual
    )
    expected_rows = _sort_rows(expected)
    count_message = f"{len(actual_rows)} rows for {len(expected_rows)} expected"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}; {count_message}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{count_message}; the first extra is {(actual_rows[len(expected_rows):] + expected_rows[len(actual_rows):])[0]}"


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).replace("large_", "").replace(", tz=UTC", ""))
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot pair the wrong rows."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            (math.isnan(value), 0.0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=RELATIVE, abs_tol=ABSOLUTE) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
