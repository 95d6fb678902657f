"""Exact quantiles and interquartile range (IQR) outlier fences.

Spark's `percentile` holds all distinct values of a group in one task's memory. Here values are
counted, then ranked in sorted blocks, and a regular aggregate computes quantiles from the ranks.
A *histogram* has the group keys, `value` and `weight`; the same value may appear in multiple rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.operators.joins import join_lookup
from crewbook.operators.ordering import SortedBlocks, group_id

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# IQR multiplier that sets the distance from the quartiles to the fences.
FENCE_FACTOR = 3.0
# A value must exceed a fence by more than this, so floating-point error can't create outliers.
FENCE_TOLERANCE = 1e-9


def histogram(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each non-null value of `column` per group."""
    return (
        df.where(F.isnotnull(column))
        .groupBy(*keys, F.col(column).cast("double").alias("value"))
        .agg(F.count("*").alias("weight"))
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates at zero-based position `probability * (total - 1)`."""
    position = f"{float(probability)!r}D * (total - 1)"
    lower = f"min(if(upto > floor({position}), value, NULL))"
    upper = f"min(if(upto > ceil({position}), value, NULL))"
    return F.expr(f"{lower} + max({position} % 1) * ({upper} - {lower})")


def _summarise_blocks(
    blocks: SortedBlocks, probabilities: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    ranked = blocks.running_sum("upto", F.col("weight"), total="total").rows()
    return ranked.groupBy(*keys).agg(
        F.expr("coalesce(sum(weight), 0) AS value_count"),
        F.expr("sum(value * weight) / sum(weight) AS mean"),
        *(
            _quantile(probability).alias(name)
            for name, probability in probabilities.items()
        ),
    )


def summarise_histogram(
    counts: DataFrame, probabilities: Mapping[str, float], keys: Sequence[str] = ()
) -> DataFrame:
    """Return `value_count`, `mean` and the named quantiles for each group of a histogram."""
    return _summarise_blocks(
        SortedBlocks.of(counts, keys, ["value"]), probabilities, keys
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return `value_count`, `mean` and the named, linearly interpolated quantiles per group."""
    return summarise_histogram(histogram(df, column, keys), probabilities, keys)


def fence_columns(factor: float = FENCE_FACTOR) -> dict[str, Column]:
    """Build the `lower_fence` and `upper_fence` expressions from the columns `q1` and `q3`."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = (q3 - q1) * factor
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def outlier_side(value: Column, lower: Column, upper: Column) -> Column:
    """Return `low` or `high` for a value outside the fences, otherwise null."""
    return first_match(
        {
            "low": lower - value > FENCE_TOLERANCE,
            "high": value - upper > FENCE_TOLERANCE,
        }
    )


def flag_outliers(
    counts: DataFrame, keys: Sequence[str], factor: float = FENCE_FACTOR
) -> DataFrame:
    """Add the group's quartiles and fences, and the outlier `side`, to each histogram row."""
    blocks = SortedBlocks.of(counts, keys, ["value"])
    counts = blocks.rows()
    quartiles = _summarise_blocks(blocks, QUARTILES, keys)
    if keys:
        group_quartiles = quartiles.select(group_id(keys).alias("_group"), *QUARTILES)
        with_quartiles = join_lookup(
            counts.withColumn("_group", group_id(keys)), group_quartiles, "_group"
        )
    else:
        global_quartiles = quartiles.select(F.struct(*QUARTILES)).scalar()
        with_quartiles = counts.withColumn("_group", global_quartiles).select(
            "*", "_group.*"
        )
    side = outlier_side(F.col("value"), F.col("lower_fence"), F.col("upper_fence"))
    return (
        with_quartiles.drop("_group")
        .withColumns(fence_columns(factor))
        .withColumn("side", side)
    )


def summarise_outliers(
    counts: DataFrame, keys: Sequence[str] = (), factor: float = FENCE_FACTOR
) -> DataFrame:
    """Return the size, quartiles, fences, `low_count` and `high_count` of each histogram group."""
    return (
        flag_outliers(counts, keys, factor)
        .groupBy(*keys)
        .agg(
            F.expr("coalesce(sum(weight), 0) AS value_count"),
            *(
                F.max(name).alias(name)
                for name in (*QUARTILES, "lower_fence", "upper_fence")
            ),
            F.expr("coalesce(sum(weight) FILTER (WHERE side = 'low'), 0) AS low_count"),
            F.expr(
                "coalesce(sum(weight) FILTER (WHERE side = 'high'), 0) AS high_count"
            ),
        )
    )


def iqr_outliers(
    df: DataFrame,
    column: str,
    factor: float = FENCE_FACTOR,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows outside the global IQR fences, with their `side`.

    Pass `counts` if the column's histogram is available more cheaply than computing it from `df`.
    """
    quartiles = summarise_histogram(
        histogram(df, column) if counts is None else counts, QUARTILES
    )
    lower, upper = quartiles.select(*fence_columns(factor).values()).first()
    side = outlier_side(F.col(column), F.lit(lower), F.lit(upper))
    return df.withColumn("side", side).where(F.isnotnull("side"))
