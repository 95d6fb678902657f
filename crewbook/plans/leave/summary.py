"""Summaries of leave usage and application timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.operators.aggregates import group_count_if, sums
from crewbook.operators.columns import require_columns, union_by_name
from crewbook.operators.filters import filter_range
from crewbook.operators.joins import keep_known_groups, keep_known_keys
from crewbook.operators.quantiles import summarise_histogram
from crewbook.plans.leave.records import (
    ANNUAL,
    CASUAL,
    FULL_DAY,
    HALF_DAY,
    MAX_LAG_DAYS,
    leave_days,
    with_lag,
)
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY

REQUIRED_COLUMNS = (
    EMPLOYEE_KEY,
    "leave_date",
    "applied_date",
    "leave_type",
    "apply_type",
)


def leave_summary(
    leaves: DataFrame,
    employees: DataFrame | None,
    min_lag: int = 1,
    max_lag: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Count each employee's backdated leave requests by duration and category."""
    counts = group_count_if(
        backdated_leave(leaves, min_lag, max_lag),
        EMPLOYEE_KEY,
        leave_count_conditions(),
    )
    return keep_known_groups(counts, employees, EMPLOYEE_KEY)


def backdated_leave(
    leaves: DataFrame, min_lag: int = 1, max_lag: int = MAX_LAG_DAYS
) -> DataFrame:
    """Parse dates and keep the records with a lag between `min_lag` and `max_lag` days."""
    require_columns(leaves, REQUIRED_COLUMNS, "leaves")
    return filter_range(with_lag(leaves), "lag", min_lag, max_lag)


def leave_count_conditions() -> dict[str, Column]:
    """Map each count column in the leave summary to its predicate."""
    leave_type = F.col("leave_type")
    category = F.col("apply_type")
    return {
        "half_day_count": leave_type == HALF_DAY,
        "full_day_count": leave_type == FULL_DAY,
        "anual_count": category == ANNUAL,
        "casual_count": category == CASUAL,
    }


def leave_days_by_year(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """Sum annual, casual and other leave days per employee and year, after deduplication."""

    def sum_days(category: str) -> Column:
        return F.sum(
            F.when(F.col("apply_type") == category, F.col("length")).otherwise(0)
        )

    totals = (
        leave_days(leaves)
        .select(EMPLOYEE_KEY, "day", "length", "apply_type")
        .distinct()
        .groupBy(EMPLOYEE_KEY, F.year("day").alias("leave_year"))
        .agg(
            sum_days(ANNUAL).alias("anual_days"),
            sum_days(CASUAL).alias("casual_days"),
            (F.sum("length") - sum_days(ANNUAL) - sum_days(CASUAL)).alias("other_days"),
            F.sum("length").alias("total_days"),
        )
    )
    return keep_known_keys(totals, employees, EMPLOYEE_KEY)


def leave_notice_profile(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute request and employee counts and mean and median lag per category and notice band."""
    keys = ["apply_type", "notice_band"]
    lag = F.col("lag")
    band_conditions = {
        "unreadable": F.isnull(lag),
        "advance": lag < 0,
        "same_day": lag == 0,
        "after": lag <= MAX_LAG_DAYS,
    }
    counts = (
        with_lag(leaves)
        .groupBy("apply_type", EMPLOYEE_KEY, "lag")
        .agg(F.count("*").alias("weight"))
        .transform(keep_known_keys, employees, EMPLOYEE_KEY)
        .withColumn("notice_band", first_match(band_conditions, "too_late"))
        .transform(materialise)
    )
    histogram = counts.groupBy(*keys, lag.cast("double").alias("value")).agg(
        *sums("weight")
    )
    # Union and re-aggregate instead of joining, because a join would not match null categories.
    return (
        union_by_name([counts, summarise_histogram(histogram, {"median": 0.5}, keys)])
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("request_count"),
            F.count_distinct(EMPLOYEE_KEY).alias("employee_count"),
            F.max("mean").alias("mean_lag"),
            F.max("median").alias("median_lag"),
        )
    )
