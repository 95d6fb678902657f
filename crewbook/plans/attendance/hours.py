"""Distribution statistics and outlier detection for recorded hours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewbook.operators.filters import filter_range
from crewbook.operators.joins import keep_known_keys
from crewbook.operators.quantiles import fence_columns, summarise_outliers, iqr_outliers
from crewbook.operators.sketches import approx_quantiles
from crewbook.operators.trimming import trim_until_stable
from crewbook.plans.attendance.records import MAX_HOURS, PROJECT, with_hours
from crewbook.sources.schemas import EMPLOYEE_KEY

# Upper bound on the rank error of an estimated quartile, as a fraction of the value count.
QUARTILE_RANK_ERROR = 0.001


def recorded_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return known employees' rows with parseable `hours`, before any range filter."""
    parsed = with_hours(attendance).where("hours IS NOT NULL")
    return keep_known_keys(parsed, employees, EMPLOYEE_KEY)


def _hours_histogram(
    attendance: DataFrame, employees: DataFrame, *keys: str
) -> DataFrame:
    """Build the histogram of `recorded_hours`, counting raw strings first to parse each only once."""
    raw_counts = (
        keep_known_keys(attendance, employees, EMPLOYEE_KEY)
        .groupBy(*keys, "hourly_time")
        .count()
    )
    parsed = with_hours(raw_counts).where("hours IS NOT NULL")
    return parsed.selectExpr(*keys, "hours AS value", "count AS weight")


def hours_quartile_fences(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row with the exact quartiles, fences and outlier count of all recorded hours."""
    return summarise_outliers(_hours_histogram(attendance, employees)).selectExpr(
        "value_count",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "low_count + high_count AS outlier_count",
    )


def approx_hours_quartiles(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row of quartiles and fences, estimated in a single pass with a fixed-size sketch."""
    records = recorded_hours(attendance, employees)
    quartiles = approx_quantiles(
        records, "hours", {"q1": 0.25, "q3": 0.75}, QUARTILE_RANK_ERROR
    )
    return quartiles.withColumns(fence_columns())


def hours_outlier_records(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the rows outside the global fences, flagging those in the valid 0 to 24 hour range."""
    counts = _hours_histogram(attendance, employees)
    return iqr_outliers(
        recorded_hours(attendance, employees), "hours", counts=counts
    ).selectExpr(
        "attendance_id",
        EMPLOYEE_KEY,
        PROJECT,
        "work_date",
        "hours AS work_hours",
        "side",
        f"hours BETWEEN 0 AND {MAX_HOURS} AS in_valid_range",
    )


def project_hours_fences(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the quartiles of worked hours and the low and high outlier counts per project."""
    counts = _hours_histogram(attendance, employees, PROJECT)
    worked_counts = filter_range(counts, "value", 0, MAX_HOURS, closed="right")
    return summarise_outliers(worked_counts, [PROJECT]).selectExpr(
        PROJECT,
        "value_count",
        "q1",
        "median AS median_hours",
        "q3",
        "low_count",
        "high_count",
    )


def iterated_hours_fences(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute a robust mean of non-zero hours per project, trimming until no outliers remain."""
    counts = _hours_histogram(attendance, employees, PROJECT).where("value != 0")
    return trim_until_stable(counts, [PROJECT]).selectExpr(
        PROJECT,
        "passes AS rounds",
        "kept_count",
        "removed_count",
        "low AS min_hours",
        "high AS max_hours",
        "mean AS mean_hours",
    )
