"""Rule-based cleaning of individual values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import quoted, require_columns


def fill_nulls(
    df: DataFrame, value: float | str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls in `columns` (default: all). A string `value` first casts them to string."""
    names = df.columns if columns is None else columns
    require_columns(df, names)
    if isinstance(value, str):
        df = df.withColumns({name: F.expr(f"string({quoted(name)})") for name in names})
    return df.fillna(value, [quoted(name) for name in names])


def sentinel_to_null(df: DataFrame, column: str, sentinel: float | str) -> DataFrame:
    """Replace the missing-value `sentinel` in `column` with null."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def replace_values(
    df: DataFrame,
    column: str,
    replacements: Mapping[str | None, str],
    out: str | None = None,
) -> DataFrame:
    """Replace exact string matches, leaving other values unchanged. A None key matches null."""
    value = F.col(column)
    by_replacement: dict[str, list[str]] = {}
    for old, new in replacements.items():
        if old is not None:
            by_replacement.setdefault(new, []).append(old)
    cases = [
        F.when(value.isin(old_values), new)
        for new, old_values in by_replacement.items()
    ]
    return df.withColumn(
        out or column, F.coalesce(*cases, value, F.lit(replacements.get(None)))
    )


def fallback_on_zero(
    df: DataFrame, column: str, fallback_col: str, out: str | None = None
) -> DataFrame:
    """Use the value of `fallback_col` where `column` is 0. Nulls are left unchanged."""
    value = F.col(column)
    return df.withColumn(
        out or column, F.when(value == 0, F.col(fallback_col)).otherwise(value)
    )
