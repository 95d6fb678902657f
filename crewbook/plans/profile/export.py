"""End-to-end pipeline that builds the profile CSV from five raw CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.plans.attendance.summary import attendance_summary
from crewbook.plans.employees.demographics import clean_employees
from crewbook.plans.leave.holidays import holiday_calendar
from crewbook.plans.leave.summary import leave_summary
from crewbook.plans.pay.summary import salary_summary
from crewbook.plans.profile.table import join_summaries
from crewbook.scratch import save_step
from crewbook.session import run_concurrently
from crewbook.sources.csv_files import (
    csv_sink,
    holiday_scan,
    read_export,
    read_published_csv,
)
from crewbook.sources.schemas import PROFILE_HEADERS
from crewbook.sources.time_forms import DateTimeFormats

log = logging.getLogger(__name__)


def _run_stage(
    name: str, stage: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    result = save_step(stage(*inputs))
    log.info("%s stage complete", name)
    return result


def export_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    with_leave: bool = False,
    keep: Sequence[str] = (),
    export_headers: bool = False,
    forms: DateTimeFormats = DateTimeFormats(),
) -> DataFrame:
    """Build the profile CSV from the exports in `input_dir`, then read it back and return it.

    `employees.csv`, `attendance.csv`, `salary.csv`, `leaves.csv` and `holidays.csv` may each be a
    file or a directory of part files. All inputs are validated before processing starts.

    Args:
        with_leave: Include the four leave counts.
        keep: Additional columns of the employee export to pass through.
        export_headers: Use the header style of the source exports, e.g. `Employee_No`.
        forms: Alternative date and time formats used in the exports.
    """
    employees = read_export(
        spark, f"{input_dir}/employees.csv", "employees", extra=keep
    )
    attendance = forms.respell(
        read_export(spark, f"{input_dir}/attendance.csv", "attendance")
    )
    salary = read_export(spark, f"{input_dir}/salary.csv", "salary")
    leaves = forms.respell(read_export(spark, f"{input_dir}/leaves.csv", "leaves"))
    holidays = holiday_scan(spark, f"{input_dir}/holidays.csv")
    log.info(
        "inputs checked; the calendar has %d holidays",
        holiday_calendar(holidays).count(),
    )

    cleaned_employees, *summaries, leave_counts = run_concurrently(
        spark,
        partial(_run_stage, "employee", partial(clean_employees, keep=keep), employees),
        partial(_run_stage, "attendance", attendance_summary, attendance, None),
        partial(_run_stage, "salary", salary_summary, salary, None),
        partial(_run_stage, "leave", leave_summary, leaves, None),
    )
    profile = join_summaries(
        cleaned_employees, [*summaries, leave_counts] if with_leave else summaries
    )
    if export_headers:
        profile = profile.withColumnsRenamed(PROFILE_HEADERS)

    path = f"{output_dir}/employee_profile_csv"
    log.info("profile written to %s", csv_sink(profile, path))
    key_col = profile.columns[0]
    return read_published_csv(spark, path).withColumn(
        key_col, F.col(key_col).try_cast("bigint")
    )
