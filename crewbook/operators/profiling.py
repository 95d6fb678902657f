"""Column-level data profiling for raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from crewbook.functions.numbers import finite_or_null, to_integer, to_number
from crewbook.functions.text import (
    NULL_MARKER,
    UNKNOWN_YEAR,
    UNSET_DATE,
    is_missing_token,
    missing_to_null,
)
from crewbook.operators.columns import columns_of_type, quoted, select_numeric
from crewbook.operators.joins import keep_known_keys


def _cells(df: DataFrame, id_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Unpivot `value_cols` as strings and count `rows` per `id_cols`, `column_name` and `value`."""
    strings = df.selectExpr(
        *id_cols, *(f"string({quoted(c)}) AS {quoted(c)}" for c in value_cols)
    )
    unpivoted = strings.unpivot(id_cols, None, "column_name", "value")
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))


def profile_missing_markers(df: DataFrame) -> DataFrame:
    """Count each kind of missing-value marker and the distinct values in every string column."""
    string_cols = columns_of_type(df, StringType)
    # A zero-count placeholder keeps each column in the report even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_cols)).alias("column_name"), F.lit(0).alias("rows")
    )
    value, rows = F.col("value"), F.col("rows")
    markers = {
        "null_count": F.isnull(value),
        "token_count": is_missing_token(value),
        "backslash_n_count": value == NULL_MARKER,
        "zero_date_count": value.startswith(UNSET_DATE),
        "no_year_count": value == UNKNOWN_YEAR,
    }
    return (
        _cells(df, [], string_cols)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(rows).alias("row_count"),
            *(
                F.sum(F.when(cond, rows).otherwise(0)).alias(name)
                for name, cond in markers.items()
            ),
            F.count(value).alias("distinct_count"),
        )
    )


def find_field_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row per key and column with conflicting values, treating null as a value."""
    duplicate_keys = df.groupBy(key).count().where("count > 1")
    value_cols = [name for name in df.columns if name != key]
    return (
        _cells(keep_known_keys(df, duplicate_keys, key), [key], value_cols)
        .groupBy(key, "column_name")
        .agg(
            F.sum("rows").alias("record_count"),
            F.count("*").alias("value_count"),
            F.min("value").alias("smallest_value"),
            F.max("value").alias("largest_value"),
        )
        .where("value_count > 1")
    )


def _cell_counts(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, StringType):
        exprs = missing_to_null(column), to_number(column), to_integer(F.trim(column))
    elif isinstance(field.dataType, FractionalType):
        finite_value = finite_or_null(column)
        exprs = finite_value, finite_value, F.lit(None)
    elif isinstance(field.dataType, IntegralType):
        exprs = column, column, column
    else:
        exprs = column, F.lit(None), F.lit(None)
    non_missing_count, numeric_count, integer_count = map(F.count, exprs)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        non_missing_count.alias("filled"),
        numeric_count.alias("numbers"),
        integer_count.alias("integers"),
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Count each column's missing, numeric and non-numeric values in a single pass.

    A column `is_numeric` if all its non-missing values are numbers, and `is_whole` if all its
    numbers are integers.
    """
    column_stats = F.array(*map(_cell_counts, df.schema))
    counts = df.agg(F.count("*").alias("rows"), column_stats.alias("per_column"))
    return counts.selectExpr("rows", "inline(per_column)").selectExpr(
        "column_name",
        "rows - filled AS missing_cells",
        "numbers AS number_cells",
        "filled - numbers AS text_cells",
        "filled = numbers AS is_numeric",
        "numbers = integers AS is_whole",
    )


def keep_numeric_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast and select the columns of `df` that `profile_numeric_columns` identified as numeric."""
    return select_numeric(cast_numeric_columns(df, profile))


def cast_numeric_columns(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast the columns that `profile_numeric_columns` identified as numeric, keeping the rest."""
    is_integer = dict(
        profile.where("is_numeric").select("column_name", "is_whole").collect()
    )
    casts = {
        name: finite_or_null(F.col(quoted(name)))
        for name in columns_of_type(df, FractionalType)
    }
    for name in is_integer.keys() & set(columns_of_type(df, StringType)):
        trimmed = F.trim(F.col(quoted(name)))
        casts[name] = to_integer(trimmed) if is_integer[name] else to_number(trimmed)
    return df.withColumns(casts)


def control_totals(df: DataFrame) -> DataFrame:
    """Compute `stored_type`, `row_count`, `null_count` and `control_total` per `column_name`.

    The total sums numeric values, epoch seconds for timestamps, or string lengths for other types,
    and is 0 if there are no values. Integers and timestamps are summed exactly. All columns are
    aggregated in a single pass.
    """
    column_stats = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("stored_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(field.name))).alias("null_count"),
            F.coalesce(_control_total(field).cast("double"), F.lit(0.0)).alias(
                "control_total"
            ),
        )
        for field in df.schema
    )
    return df.agg(F.array(*column_stats).alias("per_column")).selectExpr(
        "inline(per_column)"
    )


def _control_total(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    if isinstance(field.dataType, FractionalType):
        return F.sum(column)
    if isinstance(field.dataType, IntegralType):
        return F.sum(column.cast("decimal(28, 0)"))
    if isinstance(field.dataType, TimestampType):
        return F.sum(F.unix_micros(column).cast("decimal(28, 0)")) / 1_000_000
    return F.sum(F.length(column.cast("string")))
