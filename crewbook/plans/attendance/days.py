"""Attendance reports based on calendar days.

Rows are aggregated to one per employee and day before any window function, so even a badge shared
by thousands of people has at most one row per day in its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_date
from crewbook.functions.labels import first_match
from crewbook.functions.numbers import to_number
from crewbook.operators.aggregates import group_count_if, sums
from crewbook.operators.columns import union_by_name
from crewbook.operators.filters import filter_range
from crewbook.operators.joins import keep_known_keys
from crewbook.plans.attendance.records import (
    MAX_HOURS,
    PROJECT,
    filter_valid_dates,
    get_latest_versions,
    filter_valid_records,
)
from crewbook.plans.leave.holidays import holiday_days, flag_holidays
from crewbook.plans.leave.records import leave_days
from crewbook.sources.schemas import EMPLOYEE_KEY


def absence_spells(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Find continuous absence spells. Only a worked day ends one; a day without records doesn't."""
    records = filter_valid_dates(filter_valid_records(attendance))
    daily_hours = records.groupBy(EMPLOYEE_KEY, "day").agg(
        F.max("hours").alias("hours")
    )
    descending_window = Window.partitionBy(EMPLOYEE_KEY).orderBy(F.desc("day"))
    next_worked_day = F.expr("min(if(hours > 0, day, NULL))").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    spells = (
        daily_hours.withColumn("returned_on", next_worked_day)
        .where("hours = 0")
        .groupBy(EMPLOYEE_KEY, "returned_on")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("absent_days"),
        )
        .select(EMPLOYEE_KEY, "first_day", "last_day", "absent_days", "returned_on")
    )
    return keep_known_keys(spells, employees, EMPLOYEE_KEY)


def absence_leave_coverage(
    attendance: DataFrame, leaves: DataFrame, holidays: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count each employee's absent days by the first matching reason."""
    source_dfs = [
        filter_valid_dates(filter_valid_records(attendance)).select(
            EMPLOYEE_KEY, "day", "hours"
        ),
        leave_days(leaves).select(EMPLOYEE_KEY, "day", "length"),
    ]
    absences = (
        union_by_name(source_dfs)
        .groupBy(EMPLOYEE_KEY, "day")
        .agg(F.max("hours").alias("hours"), F.max("length").alias("length"))
        .where("hours = 0")
    )
    reasons = {
        "holiday_days": F.col("is_holiday"),
        "full_leave_days": F.expr("length = 1"),
        "half_leave_days": F.expr("length < 1"),
        "unexplained_days": F.lit(True),
    }
    classified = flag_holidays(absences, holidays).withColumn(
        "reason", first_match(reasons)
    )
    conditions = {
        "absent_days": F.lit(True),
        **{name: F.col("reason") == name for name in reasons},
    }
    return keep_known_keys(
        group_count_if(classified, EMPLOYEE_KEY, conditions), employees, EMPLOYEE_KEY
    )


def holiday_work(
    attendance: DataFrame, employees: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Summarise employees, projects, hours and absences for every holiday, even with no activity."""
    # A date has only one ISO representation, so joining on the string avoids parsing the other dates.
    holiday_dates = holiday_days(holidays).selectExpr("string(day) AS work_date")
    holiday_attendance = (
        filter_valid_records(
            attendance.join(F.broadcast(holiday_dates), "work_date", "left_semi")
        )
        .groupBy("work_date", EMPLOYEE_KEY, PROJECT)
        .agg(
            F.expr("sum(hours) AS total_hours"),
            F.expr("count_if(hours = 0) AS absent_rows"),
        )
    )
    totals = (
        keep_known_keys(holiday_attendance, employees, EMPLOYEE_KEY)
        .groupBy("work_date")
        .agg(
            F.expr(
                f"count(DISTINCT if(total_hours > 0, {EMPLOYEE_KEY}, NULL)) AS employees_worked"
            ),
            F.expr(
                f"count(DISTINCT if(total_hours > 0, {PROJECT}, NULL)) AS projects_worked"
            ),
            *sums("total_hours", "absent_rows"),
        )
    )
    report = holiday_dates.join(totals, "work_date", "left").fillna(0)
    return report.selectExpr("date(work_date) AS holiday_date", "* EXCEPT (work_date)")


def rolling_week_hours(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Return daily and trailing seven-day hours for each worked day, with corrections applied."""
    latest_records = get_latest_versions(
        attendance,
        hours=to_number(F.col("hourly_time")),
        work_date=parse_date(F.col("work_date")),
    )
    daily_hours = (
        filter_range(latest_records, "hours", 0, MAX_HOURS, closed="right")
        .where("work_date IS NOT NULL")
        .groupBy(EMPLOYEE_KEY, "work_date")
        .agg(F.sum("hours").alias("day_hours"))
    )
    week_window = (
        Window.partitionBy(EMPLOYEE_KEY)
        .orderBy(F.unix_date("work_date"))
        .rangeBetween(-6, 0)
    )
    # Aggregation has removed the key skew, so a regular join can share its shuffle with the window.
    return daily_hours.join(
        employees.select(EMPLOYEE_KEY).distinct(), EMPLOYEE_KEY
    ).select(
        "*",
        F.sum("day_hours").over(week_window).alias("week_hours"),
        F.count("*").over(week_window).cast("int").alias("week_days"),
    )
