"""Approximate aggregates based on sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Every scan task yields a sketch. They are first merged into this many buckets, since merging all
# sketches of a very large table in one task would take longer than the scan.
_SKETCH_BUCKETS = 256


def _build_sketches(
    df: DataFrame, column: str, keys: Sequence[str], build_sql: str, merge_sql: str
) -> DataFrame:
    """Return `value_count` and one `sketch` of the non-null values per group."""
    return (
        df.where(F.isnotnull(column))
        .select(
            *keys,
            F.col(column).alias("value"),
            (F.spark_partition_id() % _SKETCH_BUCKETS).alias("lot"),
        )
        .groupBy(*keys, "lot")
        .agg(F.count("*").alias("n"), F.expr(build_sql).alias("sketch"))
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("n")).alias("value_count"),
            F.expr(merge_sql).alias("sketch"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    rank_error: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return `value_count` and the named quantiles per group, estimated with KLL sketches.

    The sketches are sized so that `rank_error`, a fraction of the value count, is over eight times
    the standard error of an estimate's rank.
    """
    build_sql = f"kll_sketch_agg_double(double(value), {math.ceil(8 / rank_error)})"
    estimates = (
        f"if(value_count > 0, kll_sketch_get_quantile_double(sketch, {p!r}D), NULL) AS {name}"
        for name, p in probabilities.items()
    )
    sketches = _build_sketches(
        df, column, keys, build_sql, "kll_merge_agg_double(sketch)"
    )
    return sketches.selectExpr(*keys, "value_count", *estimates)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values that make up at least `min_share` of non-null rows, with a count `estimate`.

    Counts are never underestimated, so there are no false negatives. They are overestimated by at
    most a tenth of the threshold, so values just below it may also be returned.
    """
    max_items_tracked = math.ceil(30 / min_share)
    build_sql = f"approx_top_k_accumulate(value, {max_items_tracked})"
    top_k_sql = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    # This sketch's merge fails in a global aggregate over empty input, so group by a constant key.
    single_group = df.select(column, F.lit(0).alias("whole"))
    return (
        _build_sketches(
            single_group,
            column,
            ["whole"],
            build_sql,
            f"approx_top_k_combine(sketch, {max_items_tracked})",
        )
        .selectExpr("value_count", f"inline({top_k_sql}) AS ({column}, estimate)")
        .where(F.col("estimate") / F.col("value_count") >= min_share)
        .drop("value_count")
    )
