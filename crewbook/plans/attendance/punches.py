"""Checks that combine punch times with their dates to handle shifts that cross midnight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import (
    SECONDS_PER_DAY,
    days_between,
    parse_clock,
    parse_date,
    parse_epoch_seconds,
)
from crewbook.functions.numbers import round_to_int
from crewbook.operators.columns import with_parsed
from crewbook.operators.intervals import profile_overlaps
from crewbook.operators.joins import keep_known_keys
from crewbook.plans.attendance.records import (
    get_latest_versions,
    with_hours,
    worked_records,
)
from crewbook.sources.schemas import EMPLOYEE_KEY

# Maximum allowed difference, in seconds, between recorded hours and the time between punches.
PUNCH_TOLERANCE = 60

_SWEEP_SLOT_SECONDS = 28 * SECONDS_PER_DAY


def _parse_punch_times() -> tuple[Column, Column]:
    return (
        parse_epoch_seconds(F.col("work_date"), F.col("in_time")),
        parse_epoch_seconds(F.col("out_date"), F.col("out_time")),
    )


def punch_hours_mismatch(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Find rows whose hours don't match their punches; a day short means a missed midnight rollover."""
    punch_in, punch_out = _parse_punch_times()
    durations = with_parsed(
        with_hours(attendance).where("hours != 0"),
        recorded_seconds=round_to_int(F.col("hours") * 3600),
        punched_seconds=punch_out - punch_in,
    )
    # Fall back to `hours` when the seconds overflow an integer, so the row is still a mismatch.
    diff_sql = "(coalesce(recorded_seconds, hours) - punched_seconds)"
    mismatches = durations.where(f"abs({diff_sql}) > {PUNCH_TOLERANCE}").selectExpr(
        "attendance_id",
        EMPLOYEE_KEY,
        "recorded_seconds",
        "punched_seconds",
        f"if(abs({diff_sql} + {SECONDS_PER_DAY}) <= {PUNCH_TOLERANCE}, 'midnight', 'other') AS cause",
    )
    return keep_known_keys(mismatches, employees, EMPLOYEE_KEY)


def overnight_punctuality(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarise lateness, early departures and overtime per employee, including overnight shifts."""
    shifts = with_parsed(
        worked_records(attendance),
        nights=days_between(
            parse_date(F.col("out_date")), parse_date(F.col("work_date"))
        ),
        entered=parse_clock(F.col("in_time")),
        exited=parse_clock(F.col("out_time")),
        opens=parse_clock(F.col("shift_start")),
        closes=parse_clock(F.col("shift_end")),
    ).selectExpr(
        EMPLOYEE_KEY,
        "entered - opens AS late",
        f"(nights - bigint(closes <= opens)) * {SECONDS_PER_DAY} + exited - closes AS stayed",
    )
    totals = (
        shifts.dropna()
        .groupBy(EMPLOYEE_KEY)
        .agg(
            F.expr("count(*) AS shift_count"),
            F.expr("count_if(late > 0) AS late_count"),
            F.expr("sum(greatest(late, 0)) AS late_seconds"),
            F.expr("count_if(stayed < 0) AS early_count"),
            F.expr("sum(greatest(-stayed, 0)) AS early_seconds"),
            F.expr("sum(greatest(stayed, 0)) AS overtime_seconds"),
        )
    )
    return keep_known_keys(totals, employees, EMPLOYEE_KEY)


def overlapping_attendance(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Find employees whose current records overlap in time (double bookings or shared badges)."""
    punch_in, punch_out = _parse_punch_times()
    intervals = get_latest_versions(
        attendance, entered=punch_in, exited=punch_out
    ).where(
        f"{EMPLOYEE_KEY} IS NOT NULL AND exited - entered BETWEEN 1 AND {SECONDS_PER_DAY}"
    )
    overlap_stats = profile_overlaps(
        intervals, EMPLOYEE_KEY, "entered", "exited", _SWEEP_SLOT_SECONDS
    )
    return keep_known_keys(
        overlap_stats.where("peak_open > 1"), employees, EMPLOYEE_KEY
    ).withColumnsRenamed({"booked": "booked_seconds", "covered": "covered_seconds"})
