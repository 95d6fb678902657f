"""Build raw tables from dictionaries. Columns missing from a row default to null."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from crewbook.sources.schemas import SCHEMAS


def make_timestamp(days: float) -> datetime:
    """Return the UTC timestamp `days` days after 2022-01-01."""
    return datetime(2022, 1, 1, tzinfo=UTC) + timedelta(days=days)


def _to_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))


def make_table_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from `rows` with the full schema of the raw `table`."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame through Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write `rows` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every raw table to `data_dir` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
