"""Grouped aggregations. All reduce their input before the shuffle, so hot keys add no extra cost.

The `group_*` operators describe entities, so they skip rows whose key is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from crewbook.operators.columns import quoted
from crewbook.operators.joins import Keys, as_key_list


def _group_by_non_null_keys(df: DataFrame, keys: Keys) -> GroupedData:
    return df.dropna(subset=as_key_list(keys)).groupBy(*as_key_list(keys))


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def collect_sorted_set(column: str) -> Column:
    """Aggregate the distinct values into an ascending array, with null last if present."""
    return F.array_sort(
        F.collect_set(F.struct(F.col(column).alias("member")))["member"]
    )


def group_set(
    df: DataFrame, keys: Keys, column: str, output_col: str = "members"
) -> DataFrame:
    """Apply `collect_sorted_set` per key, after deduplicating across all tasks."""
    pairs = df.select(*as_key_list(keys), column).distinct()
    return _group_by_non_null_keys(pairs, keys).agg(
        collect_sorted_set(column).alias(output_col)
    )


def group_count(
    df: DataFrame, keys: Keys, column: str, output_col: str = "value_count"
) -> DataFrame:
    """Count the non-null values per key."""
    return _group_by_non_null_keys(df, keys).agg(F.count(column).alias(output_col))


def group_mean(df: DataFrame, keys: Keys, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column per key, ignoring nulls."""
    return _group_by_non_null_keys(df, keys).agg(
        *(F.avg(name).alias(name) for name in columns)
    )


def group_count_if(
    df: DataFrame, keys: Keys, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows matching each named condition per key."""
    return _group_by_non_null_keys(df, keys).agg(
        *(F.count_if(c).alias(name) for name, c in conditions.items())
    )


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the same name."""
    return [F.expr(f"sum({quoted(name)}) AS {quoted(name)}") for name in columns]


def drop_duplicate_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate rows, optionally adding each row's occurrence count as column `count_as`."""
    if count_as is None:
        return df.distinct()
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(count_as))


def top_per_key(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark also applies limits of up to 1000 before the shuffle, which trims hot keys early.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(f"{quoted(rank_col)} <= {limit}")


def latest_per_key(df: DataFrame, keys: Keys, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key, as ordered by `version_cols`."""
    return top_per_key(
        df, keys, [F.desc(name) for name in version_cols], 1, "_age"
    ).drop("_age")


def expand_grains(df: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replicate each row per named grain, nulling the keys that the grain doesn't group by.

    Unlike `rollup`, this can feed a multi-step computation. The `grain` column distinguishes a
    subtotal from a group whose key is actually null.
    """
    keys = dict.fromkeys(key for grain_keys in grains.values() for key in grain_keys)
    masked_keys = {
        key: F.when(
            F.col("grain").isin([g for g in grains if key in grains[g]]), F.col(key)
        )
        for key in keys
    }
    return df.withColumn("grain", F.explode(F.lit(list(grains)))).withColumns(
        masked_keys
    )
