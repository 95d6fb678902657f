"""Validity filters and parsed columns shared by the attendance reports.

None of these filters checks the employee master table. A report that groups by employee joins to
it after aggregation, when there are far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_clock, parse_date
from crewbook.functions.labels import first_match
from crewbook.functions.numbers import to_number
from crewbook.operators.columns import with_parsed
from crewbook.operators.filters import filter_range
from crewbook.sources.schemas import EMPLOYEE_KEY

PROJECT = "project_code"
MAX_HOURS = 24


def with_hours(attendance: DataFrame) -> DataFrame:
    """Add `hours`: the recorded hours as a number, or null if unparseable."""
    return with_parsed(attendance, hours=to_number(F.col("hourly_time")))


def filter_valid_records(attendance: DataFrame) -> DataFrame:
    """Keep rows with 0 to 24 `hours`, where 0 means absent."""
    return filter_range(with_hours(attendance), "hours", 0, MAX_HOURS)


def worked_records(attendance: DataFrame) -> DataFrame:
    """Keep valid rows that are not absences."""
    return filter_range(with_hours(attendance), "hours", 0, MAX_HOURS, closed="right")


def filter_has_project(attendance: DataFrame) -> DataFrame:
    """Keep rows with a non-null project code."""
    return attendance.where(F.isnotnull(PROJECT))


def filter_valid_dates(records: DataFrame) -> DataFrame:
    """Keep rows with a parseable work date, and add the parsed date as `day`."""
    return with_parsed(records, day=parse_date(F.col("work_date"))).where(
        "day IS NOT NULL"
    )


def invalid_hours_reason() -> Column:
    """Return the reason a row's `hours` are invalid, or null if they are valid."""
    hours = F.col("hours")
    in_range = hours.between(0, MAX_HOURS)
    return first_match({"unreadable": F.isnull(hours), "out_of_range": ~in_range})


def seconds_late() -> Column:
    """Return the signed seconds from shift start to punch-in, using only the time of day."""
    return parse_clock(F.col("in_time")) - parse_clock(F.col("shift_start"))


def get_latest_versions(attendance: DataFrame, **values: Column) -> DataFrame:
    """Return the employee key and `values` from the latest version of each record.

    With numbers and dates as `values`, this is a hash aggregate and needs no sort.
    """
    columns = {EMPLOYEE_KEY: F.col(EMPLOYEE_KEY), **values}
    return (
        attendance.withColumns(columns)
        .groupBy("attendance_id")
        .agg(*(F.max_by(name, "received_at").alias(name) for name in columns))
    )
