"""Compare Spark results with DuckDB results or Python tuples, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from crewbook.sources.schemas import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    # Sort by floats last so that rounding error cannot reorder rows that differ in other columns.
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return repr([None if isinstance(v, float) else v for v in row]), floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-8)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within float tolerance."""
    actual_rows, expected_rows = (
        sorted(
            _to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `sql`."""
    actual = df.toArrow()
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    for got, want in zip(actual.schema, expected.schema):
        assert got.type.id == want.type.id, f"{got.name}: {got.type} != {want.type}"
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
