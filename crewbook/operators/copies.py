"""Surrogate keys for rows without an ID, based on row content and occurrence number.

Duplicates are counted before any shuffle and numbered from that count, so no task has to sort or
hold all duplicates of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.operators.aggregates import sums
from crewbook.operators.columns import quoted, union_by_name
from crewbook.session import get_shuffle_partitions

# Rows with more duplicates than this are written by multiple tasks.
COPIES_PER_BUNDLE = 100_000


def number_duplicates(
    df: DataFrame, name: str, stored: DataFrame | None = None
) -> DataFrame:
    """Number the occurrences of each row from 1 in the column `name`. Comparison is null-safe.

    Given `stored` rows with the same columns, return only the occurrences not already stored.
    """
    content = F.struct(*map(quoted, df.columns)).alias("content")
    inputs = [df.select(content, F.lit(1).alias("listed"), F.lit(0).alias("known"))]
    if stored is not None:
        inputs.append(
            stored.select(content, F.lit(0).alias("listed"), F.lit(1).alias("known"))
        )
    counts = union_by_name(inputs).groupBy("content").agg(*sums("listed", "known"))
    numbered = explode_range(counts, F.col("known") + 1, F.col("listed"), "copy")
    return numbered.select("content.*", F.col("copy").alias(name))


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Emit one row per integer in [`first`, `last`], splitting long ranges across tasks."""
    chunk_starts = F.explode(F.sequence(first, last, F.lit(COPIES_PER_BUNDLE)))
    chunks = df.where(first <= last).withColumn("_start", chunk_starts)
    is_long = last - first >= COPIES_PER_BUNDLE
    repartitioned = chunks.where(is_long).repartition(
        get_shuffle_partitions(df), "_start"
    )
    numbers = F.sequence(
        "_start", F.least(last, F.col("_start") + COPIES_PER_BUNDLE - 1)
    )
    return (
        chunks.where(~is_long)
        .union(repartitioned)
        .withColumn(name, F.explode(numbers))
        .drop("_start")
    )


def with_content_id(df: DataFrame, name: str) -> DataFrame:
    """Add a 64-bit hash of each row's content and occurrence number.

    The hash is independent of row order, column order, other rows and null columns.
    """
    row_struct = F.struct(*map(quoted, sorted(df.columns)))
    content = F.to_json(row_struct, {"ignoreNullFields": "true", "timeZone": "UTC"})
    return number_duplicates(df, name).withColumn(name, F.xxhash64(content, name))
