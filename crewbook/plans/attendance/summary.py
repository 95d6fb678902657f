"""Per-employee attendance summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import (
    minutes_between,
    minutes_to_hours,
    minutes_to_hundredths,
    parse_clock,
)
from crewbook.functions.numbers import divide_half_even
from crewbook.functions.text import format_set
from crewbook.operators.aggregates import collect_sorted_set, sums
from crewbook.operators.columns import require_columns
from crewbook.operators.joins import keep_known_groups, keep_known_keys
from crewbook.operators.ordering import sort_rows
from crewbook.plans.attendance.records import (
    PROJECT,
    seconds_late,
    filter_valid_records,
    worked_records,
)
from crewbook.sources.schemas import EMPLOYEE_KEY

REQUIRED_COLUMNS = (
    EMPLOYEE_KEY,
    PROJECT,
    "hourly_time",
    "in_time",
    "out_time",
    "shift_start",
    "shift_end",
)

# The summary's inputs, stored as exact numeric types. Their sums are order-independent, so a
# mean on a rounding boundary doesn't depend on partitioning or on batch boundaries.
ADDITIVE_METRICS = (
    "worked_rows",
    "absent_count",
    "hours_high",
    "hours_low",
    "hours_rest",
    "late_rows",
    "late_total",
    "early_rows",
    "early_total",
)

# Hours are fixed-point integers with 12 decimal places, split into high and low parts so neither
# sum can overflow. Only inputs with more digits need slow decimal arithmetic for the remainder.
_UNIT_DECIMALS = 12
_UNITS_PER_HOUR = 10**_UNIT_DECIMALS
_HOURS_REMAINDER_SQL = f"""
    CASE WHEN octet_length(hourly_time) > {_UNIT_DECIMALS} OR units / {_UNITS_PER_HOUR} != hours
    THEN try_cast(hourly_time AS decimal(37, 35))
        - (units * 1E-{_UNIT_DECIMALS}BD)::decimal(14, {_UNIT_DECIMALS}) END
"""
_LOW_UNITS = 10**7


def _shift_minutes() -> tuple[Column, Column]:
    """Return minutes late and minutes left early. Dates are ignored, and both may be negative."""
    clock_in, clock_out, shift_start, shift_end = (
        parse_clock(F.col(name))
        for name in ("in_time", "out_time", "shift_start", "shift_end")
    )
    return minutes_between(clock_in, shift_start), minutes_between(shift_end, clock_out)


def compute_row_metrics(attendance: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the employee, project, `extra_columns` and `ADDITIVE_METRICS` of each valid row."""
    late, early = (
        F.when(F.expr("hours > 0"), minutes_to_hundredths(m)) for m in _shift_minutes()
    )
    units = F.expr(f"bigint(rint(hours * {_UNITS_PER_HOUR}))")
    records = filter_valid_records(attendance).withColumns(
        {"late": late, "early": early, "units": units}
    )
    return records.selectExpr(
        EMPLOYEE_KEY,
        PROJECT,
        *extra_columns,
        "int(hours > 0) AS worked_rows",
        "int(hours = 0) AS absent_count",
        f"units div {_LOW_UNITS} AS hours_high",
        f"units % {_LOW_UNITS} AS hours_low",
        f"{_HOURS_REMAINDER_SQL} AS hours_rest",
        "int(late IS NOT NULL) AS late_rows",
        "late AS late_total",
        "int(early IS NOT NULL) AS early_rows",
        "early AS early_total",
    )


def aggregate_metrics(metrics: DataFrame) -> DataFrame:
    """Sum row-level or pre-aggregated metrics per employee, for batch or streaming input."""
    return metrics.groupBy(EMPLOYEE_KEY).agg(
        *sums(*ADDITIVE_METRICS), collect_sorted_set(PROJECT).alias("projects")
    )


def summarise_totals(totals: DataFrame) -> DataFrame:
    """Build the summary from `aggregate_metrics` output, for employees with any worked rows."""
    return totals.where("worked_rows > 0").select(
        EMPLOYEE_KEY,
        *(average.alias(name) for name, average in averages().items()),
        format_set(F.col("projects")).alias("project_codes"),
        "absent_count",
    )


def averages() -> dict[str, Column]:
    """Return the summary's three means by column name, computed from summed `ADDITIVE_METRICS`."""

    def rounded_mean(numerator_sql: str, denominator_sql: str) -> Column:
        return divide_half_even(F.expr(numerator_sql), F.expr(denominator_sql)) / 100

    # Any fraction of a unit rounds the same as half a unit, so compute the total in half-units.
    remainder_type = f"decimal(18, {_UNIT_DECIMALS})"
    remainder_half_units = " + ".join(
        f"zeroifnull(bigint({round_fn}(hours_rest, {_UNIT_DECIMALS})::{remainder_type} * {_UNITS_PER_HOUR}))"
        for round_fn in ("floor", "ceil")
    )
    return {
        "average_work_time": rounded_mean(
            f"2 * (hours_high::decimal(20, 0) * {_LOW_UNITS} + hours_low) + {remainder_half_units}",
            f"worked_rows::decimal(20, 0) * {2 * _UNITS_PER_HOUR // 100}",
        ),
        "average_late_hours": rounded_mean("late_total", "late_rows"),
        "average_leave_early_hours": rounded_mean("early_total", "early_rows"),
    }


def attendance_summary(attendance: DataFrame, employees: DataFrame | None) -> DataFrame:
    """Return each employee's mean hours, lateness and early departure, plus projects and absences.

    Means cover worked rows only; projects include absent days. Always-absent employees are omitted.
    """
    require_columns(attendance, REQUIRED_COLUMNS, "attendance")
    # Pre-aggregate: collecting the project set from raw rows would disable codegen for that step.
    per_project = (
        compute_row_metrics(attendance)
        .groupBy(EMPLOYEE_KEY, PROJECT)
        .agg(*sums(*ADDITIVE_METRICS))
    )
    return keep_known_groups(
        summarise_totals(aggregate_metrics(per_project)), employees, EMPLOYEE_KEY
    )


def shift_offsets(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return lateness and early departure for the summary's worked rows, sorted by employee."""
    worked = keep_known_keys(worked_records(attendance), employees, EMPLOYEE_KEY)
    late, early = _shift_minutes()
    # Parse clock times after sorting, because range partitioning scans its input twice.
    minute_offsets = sort_rows(worked, EMPLOYEE_KEY, then=["attendance_id"]).select(
        "attendance_id",
        EMPLOYEE_KEY,
        PROJECT,
        F.col("hours").alias("work_hours"),
        late.alias("late_minutes"),
        early.alias("leave_early_minutes"),
    )
    return minute_offsets.select(
        "*",
        minutes_to_hours(F.col("late_minutes")).alias("late_hours"),
        minutes_to_hours(F.col("leave_early_minutes")).alias("leave_early_hours"),
    )


def absence_rates(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return absence rate and project count per employee, including always-absent employees."""
    rates = (
        filter_valid_records(attendance)
        .groupBy(EMPLOYEE_KEY, PROJECT)
        .agg(
            F.expr("count(*) AS valid_rows"),
            F.expr("count_if(hours = 0) AS absent_count"),
        )
        .groupBy(EMPLOYEE_KEY)
        .agg(
            *sums("valid_rows", "absent_count"),
            F.expr("sum(absent_count) / sum(valid_rows) AS absence_rate"),
            F.expr("count(*) AS project_count"),
            F.expr("sum(absent_count) = sum(valid_rows) AS always_absent"),
        )
    )
    return keep_known_groups(rates, employees, EMPLOYEE_KEY)


ATTENDANCE_FEATURES = ("mean_hours", "absent_share", "late_share")


def build_attendance_features(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute unrounded `ATTENDANCE_FEATURES` for each employee with any worked rows.

    An unparseable clock time counts as on time.
    """
    features = (
        filter_valid_records(attendance)
        .withColumn("is_late", F.expr("hours > 0") & (seconds_late() > 0))
        .groupBy(EMPLOYEE_KEY)
        .agg(
            F.expr("avg(nullif(hours, 0)) AS mean_hours"),
            F.expr("count_if(hours = 0) / count(*) AS absent_share"),
            F.expr("try_divide(count_if(is_late), count_if(hours > 0)) AS late_share"),
        )
    )
    return keep_known_groups(
        features.where("mean_hours IS NOT NULL"), employees, EMPLOYEE_KEY
    )
