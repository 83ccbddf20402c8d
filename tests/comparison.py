"""Helpers for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.sources.archive import SCHEMAS

_UTC = pa.timestamp("us", "UTC")


def run_sql(archive_dir: Path | str, statement: str) -> pa.Table:
    """Run a DuckDB statement against an archive and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    assert _column_types(actual) == _column_types(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    if all(
        actual_col.equals(expected_col)
        for actual_col, expected_col in zip(actual.columns, expected.columns)
    ):
        return
    actual_counts = Counter(_rows(actual))
    expected_counts = Counter(_rows(expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Compare two DataFrames with :func:`assert_same_table`, ignoring column order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert_same_table(actual.select(*expected.columns).toArrow(), expected.toArrow())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples (scalars for a single column), with nulls first."""
    rows = _rows(df.select(*columns).toArrow())
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    type_names = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.column_names, type_names))


def _sort_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC and sort by all columns, using floating-point columns as the last sort keys."""
    utc_fields = [
        (field.name, _UTC if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12)
    return value == other
