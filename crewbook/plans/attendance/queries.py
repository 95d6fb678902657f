"""Entry points for attendance jobs and reports that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.attendance import (
    corrections,
    days,
    hours,
    projects,
    punches,
    summary,
    uploads,
)
from crewbook.scratch import new_scratch_path
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.store import Table


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each employee's mean hours, lateness, early departures, projects and absences."""
    return summary.attendance_summary(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def attendance_shift_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the worked records with their lateness and early departure, sorted by employee."""
    offsets = summary.shift_offsets(
        *read_tables(spark, data_dir, "attendance", "employees")
    )
    table = Table(spark, f"{out_dir or new_scratch_path(spark)}/shift_offsets")
    table.replace(offsets)
    return table.read()


def absence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absence rate and project count of each employee with attendance records."""
    return summary.absence_rates(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def hours_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles, fences and outlier count of all recorded hours."""
    return hours.hours_quartile_fences(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def approx_hours_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and fences of all recorded hours in one pass."""
    return hours.approx_hours_quartiles(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def hours_outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attendance records whose hours are outliers."""
    return hours.hours_outlier_records(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def project_hours_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of worked hours and the outlier counts per project."""
    return hours.project_hours_fences(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def iterated_hours_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's mean hours after iterative outlier removal."""
    return hours.iterated_hours_fences(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def punch_hours_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose hours don't match their punches."""
    return punches.punch_hours_mismatch(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def overnight_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lateness, early departures and overtime per employee, including overnight shifts."""
    return punches.overnight_punctuality(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def overlapping_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees whose records overlap in time."""
    return punches.overlapping_attendance(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous absence spells, each with its return-to-work date."""
    return days.absence_spells(*read_tables(spark, data_dir, "attendance", "employees"))


def absence_leave_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's absent days, split into holidays, leave and unexplained days."""
    tables = read_tables(
        spark, data_dir, "attendance", "leaves", "holidays", "employees"
    )
    return days.absence_leave_coverage(*tables)


def holiday_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise headcount and hours worked on each holiday."""
    return days.holiday_work(
        *read_tables(spark, data_dir, "attendance", "employees", "holidays")
    )


def rolling_week_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hours over a rolling seven-day window."""
    return days.rolling_week_hours(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def project_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, hours and absences per project and month, with subtotals."""
    return projects.project_month_rollup(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def approx_project_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employees per project and year, with subtotals."""
    tables = read_tables(spark, data_dir, "attendance", "employees")
    return projects.approx_project_headcount(*tables)


def project_most_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three employees of each project by total lateness."""
    return projects.project_most_late(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def project_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's project assignment periods, with the previous project."""
    return projects.project_assignments(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def project_staff_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find project pairs that share at least two employees."""
    return projects.project_staff_overlap(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def attendance_correction_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert attendance records into a stored table so that corrections replace earlier versions."""
    attendance = read_table(spark, data_dir, "attendance")
    return corrections.merge_deliveries(attendance, out_dir or new_scratch_path(spark))


def attendance_upload_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest newly uploaded sheets into a typed table, quarantining invalid files and lines."""
    store = uploads.UploadStore(spark, out_dir or new_scratch_path(spark))
    store.ingest(read_table(spark, data_dir, "attendance_files"))
    return store.accepted()


def attendance_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each uploaded sheet for validity, completeness and duplicate submission."""
    return uploads.audit_uploads(read_table(spark, data_dir, "attendance_files"))
