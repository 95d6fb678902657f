"""Projections that validate column names instead of ignoring unknown ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def quoted(name: str) -> str:
    """Escape a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns whose type is an instance of `data_type`, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "input"
) -> None:
    """Raise a `SchemaError` listing any of `names` that are missing from `df`."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def require_numeric(
    df: DataFrame, names: Sequence[str], table_name: str = "input"
) -> None:
    """Raise a `SchemaError` unless all of `names` are numeric columns of `df`."""
    require_columns(df, names, table_name)
    numeric = columns_of_type(df, NumericType)
    non_numeric = [name for name in names if name not in numeric]
    if non_numeric:
        raise SchemaError(
            f"{table_name} has non-numeric columns: {', '.join(non_numeric)}"
        )


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select `names` in the given order."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop `names`. Unknown names raise an error, so a typo can't leave a PII column in place."""
    require_columns(df, names)
    return df.drop(*names)


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(df, columns_of_type(df, NumericType))


def rename_columns(
    df: DataFrame, names: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Rename all columns by position, or a subset by mapping. A mapping may swap names."""
    if isinstance(names, Mapping):
        require_columns(df, names)
        names = [names.get(name, name) for name in df.columns]
    if len(names) != len(df.columns):
        raise SchemaError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns used in later filters or joins, evaluating each once per row.

    After `withColumns`, Catalyst inlines the whole expression into every predicate that uses it.
    It cannot push a predicate through a generator, so a single-row generator prevents the inlining.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def isolate_codegen(column: Column) -> Column:
    """Force an expensive expression into its own generated Java method.

    Spark generates one method per projection, and the JVM won't JIT-compile methods over 8,000
    bytes. Repeating the expression makes subexpression elimination extract it and evaluate it once.
    """
    return F.greatest(column, column)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
