"""Iterative outlier removal: apply and recompute the IQR fences until convergence."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import union_by_name
from crewbook.operators.joins import exclude_flagged, keep_known_keys
from crewbook.operators.ordering import group_id
from crewbook.operators.quantiles import FENCE_FACTOR, FENCE_TOLERANCE, flag_outliers
from crewbook.scratch import materialise

# Maximum histogram entries per group that a single task may hold; about 10 MB.
MAX_ENTRIES_PER_TASK = 500_000

_RESULT_SCHEMA = "passes int, kept_count bigint, low double, high double, mean double"


def trim_until_stable(
    counts: DataFrame,
    keys: Sequence[str],
    factor: float = FENCE_FACTOR,
    task_entries: int = MAX_ENTRIES_PER_TASK,
) -> DataFrame:
    """Trim each group of a histogram until it has no outliers.

    Returns `passes` (iterations that removed values), `kept_count`, `removed_count`, and the `low`,
    `high` and `mean` of the remaining values. A group of up to `task_entries` entries runs all its
    passes in one task; a larger one gets the same result from one distributed step per pass.
    """
    counts = materialise(
        counts.select(group_id(keys).alias("subject"), "value", "weight")
    )
    group_sizes = counts.groupBy("subject").agg(
        F.count("*").alias("entries"), F.sum("weight").alias("value_count")
    )
    large_groups = group_sizes.where(F.col("entries") > task_entries)
    if large_groups.isEmpty():
        results = _trim_with_udf(counts, factor)
    else:
        results = _trim_with_udf(
            exclude_flagged(counts, large_groups, "subject"), factor
        ).unionByName(
            _trim_distributed(keep_known_keys(counts, large_groups, "subject"), factor)
        )
    return results.join(group_sizes, "subject").selectExpr(
        "subject.*",
        "passes",
        "kept_count",
        "value_count - kept_count AS removed_count",
        "low",
        "high",
        "mean",
    )


def _trim_with_udf(counts: DataFrame, factor: float) -> DataFrame:
    # Nested functions are pickled by value, so executors don't need this package installed.
    def trim_group(values: np.ndarray, weights: np.ndarray) -> tuple:
        for passes in itertools.count():
            cum_weights = np.cumsum(weights)
            positions = np.array([0.25, 0.75]) * (cum_weights[-1] - 1)
            lower = values[
                np.searchsorted(cum_weights, np.floor(positions), side="right")
            ]
            upper = values[
                np.searchsorted(cum_weights, np.ceil(positions), side="right")
            ]
            q1, q3 = lower + positions % 1 * (upper - lower)
            margin = (q3 - q1) * factor
            is_outlier = (q1 - margin - values > FENCE_TOLERANCE) | (
                values - (q3 + margin) > FENCE_TOLERANCE
            )
            if not is_outlier.any():
                return (
                    passes,
                    cum_weights[-1],
                    values[0],
                    values[-1],
                    np.average(values, weights=weights),
                )
            values = values[~is_outlier]
            weights = weights[~is_outlier]

    @F.pandas_udf(_RESULT_SCHEMA)
    def trim_groups(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        column_names = ["passes", "kept_count", "low", "high", "mean"]
        return pd.DataFrame(map(trim_group, values, weights), columns=column_names)

    entries = F.sort_array(F.collect_list(F.struct("value", "weight")))
    return (
        counts.groupBy("subject")
        .agg(entries.alias("entries"))
        .select(
            "subject", trim_groups("entries.value", "entries.weight").alias("outcome")
        )
        .select("subject", "outcome.*")
    )


def _trim_distributed(counts: DataFrame, factor: float) -> DataFrame:
    results = []
    remaining = materialise(counts)
    while not remaining.isEmpty():
        flagged = flag_outliers(remaining, ["subject"], factor)
        flagged = materialise(flagged.select(*counts.columns, "side"))
        outliers = flagged.where("side IS NOT NULL")
        results.append(
            exclude_flagged(flagged, outliers, "subject")
            .groupBy("subject")
            .agg(
                F.lit(len(results)).alias("passes"),
                F.sum("weight").alias("kept_count"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
                F.expr("sum(value * weight) / sum(weight) AS mean"),
            )
        )
        inliers = flagged.where("side IS NULL").drop("side")
        remaining = materialise(keep_known_keys(inliers, outliers, "subject"))
    return union_by_name(results)
