"""Project-level attendance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbook.functions.dates import month_start, format_month, parse_date
from crewbook.operators.aggregates import expand_grains, sums, top_per_key
from crewbook.operators.columns import with_parsed
from crewbook.operators.joins import keep_known_keys
from crewbook.operators.set_overlap import find_overlapping_sets
from crewbook.plans.attendance.records import (
    PROJECT,
    filter_valid_dates,
    seconds_late,
    filter_valid_records,
    filter_has_project,
    worked_records,
)
from crewbook.sources.schemas import EMPLOYEE_KEY

# 2 ** 13 HyperLogLog registers estimate a distinct count with a standard error of about 1%.
_SKETCH_BITS = 13


def project_month_rollup(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up headcount, hours and absences per project and month, per project, and overall."""
    measures = ("worked_rows", "absent_rows", "total_hours")
    month = month_start(parse_date(F.col("work_date"))).alias("month")
    per_employee = (
        filter_valid_records(attendance)
        .groupBy(PROJECT, month, EMPLOYEE_KEY)
        .agg(
            F.expr("count_if(hours > 0) AS worked_rows"),
            F.expr("count_if(hours = 0) AS absent_rows"),
            F.expr("sum(hours) AS total_hours"),
        )
    )
    grains = {"month": [PROJECT, "month"], "project": [PROJECT], "total": []}
    return (
        expand_grains(keep_known_keys(per_employee, employees, EMPLOYEE_KEY), grains)
        .groupBy("grain", PROJECT, "month")
        .agg(F.count_distinct(EMPLOYEE_KEY).alias("employee_count"), *sums(*measures))
        .select(
            "grain",
            PROJECT,
            format_month(F.col("month")).alias("work_month"),
            "employee_count",
            *measures,
            F.try_divide("total_hours", "worked_rows").alias("average_hours"),
        )
    )


def approx_project_headcount(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Estimate distinct employees per project and year, merging sketches for the subtotals."""
    year = F.year("day").alias("work_year")
    # Sketch updates are slow, so pre-aggregate to one row per project, year and employee.
    per_employee = (
        filter_valid_dates(worked_records(attendance))
        .groupBy(PROJECT, year, EMPLOYEE_KEY)
        .count()
    )
    per_year = (
        keep_known_keys(per_employee, employees, EMPLOYEE_KEY)
        .groupBy(PROJECT, "work_year")
        .agg(
            F.sum("count").alias("worked_rows"),
            F.hll_sketch_agg(EMPLOYEE_KEY, _SKETCH_BITS).alias("people"),
        )
    )
    grains = {"year": [PROJECT, "work_year"], "project": [PROJECT], "total": []}
    estimate = F.hll_sketch_estimate(F.hll_union_agg("people"))
    return (
        expand_grains(per_year, grains)
        .groupBy("grain", PROJECT, "work_year")
        .agg(*sums("worked_rows"), estimate.alias("employee_estimate"))
    )


def project_most_late(
    attendance: DataFrame, employees: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` employees of each project by total lateness."""
    late_totals = (
        with_parsed(filter_has_project(attendance), delay=seconds_late())
        .where("delay > 0")
        .transform(worked_records)
        .groupBy(PROJECT, EMPLOYEE_KEY)
        .agg(F.count("*").alias("late_count"), F.sum("delay").alias("late_seconds"))
    )
    matched = keep_known_keys(late_totals, employees, EMPLOYEE_KEY)
    ranked = top_per_key(
        matched, PROJECT, [F.desc("late_seconds"), EMPLOYEE_KEY], top_n, "late_rank"
    )
    return ranked.select(
        PROJECT, "late_rank", EMPLOYEE_KEY, "late_count", "late_seconds"
    )


def project_assignments(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Find runs of recorded days on which an employee's most frequent project stayed the same."""
    records = filter_valid_dates(filter_valid_records(filter_has_project(attendance)))
    daily_counts = records.groupBy(EMPLOYEE_KEY, "day", PROJECT).count()
    primary_projects = top_per_key(
        daily_counts, [EMPLOYEE_KEY, "day"], [F.desc("count"), PROJECT], 1, "place"
    )
    day_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("day")
    change_count = F.expr(f"count_if({PROJECT} != came_from)")
    assignments = (
        primary_projects.withColumn("came_from", F.lag(PROJECT).over(day_window))
        .withColumn(
            "moves",
            change_count.over(day_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(EMPLOYEE_KEY, "moves", PROJECT)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("recorded_days"),
        )
    )
    previous_project = F.lag(PROJECT).over(
        Window.partitionBy(EMPLOYEE_KEY).orderBy("moves")
    )
    report = assignments.withColumn("previous_project", previous_project).select(
        EMPLOYEE_KEY,
        "first_day",
        "last_day",
        PROJECT,
        "recorded_days",
        "previous_project",
    )
    return keep_known_keys(report, employees, EMPLOYEE_KEY)


def project_staff_overlap(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Find project pairs that share at least two employees, with the Jaccard index of their staff."""
    staff = (
        filter_valid_records(filter_has_project(attendance))
        .select(PROJECT, EMPLOYEE_KEY)
        .distinct()
    )
    matched = keep_known_keys(staff, employees, EMPLOYEE_KEY)
    return find_overlapping_sets(matched, PROJECT, EMPLOYEE_KEY).selectExpr(
        "set_a AS project_a",
        "set_b AS project_b",
        "size_a AS staff_a",
        "size_b AS staff_b",
        "shared AS shared_staff",
        "shared / (size_a + size_b - shared) AS jaccard",
    )
