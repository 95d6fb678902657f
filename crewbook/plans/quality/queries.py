"""Cross-table data quality checks over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.quality import checks
from crewbook.sources.inputs import read_table, read_tables

_RECORD_TABLES = ("attendance", "salary", "leaves")


def missing_marker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing-value markers in each string column of the four raw exports."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("employees", *_RECORD_TABLES)
    }
    return checks.missing_marker_profile(tables)


def date_form_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each date column is day-first or month-first, and count ambiguous dates."""
    tables = read_tables(spark, data_dir, "employees", "attendance", "leaves")
    return checks.date_form_evidence(*tables)


def unknown_employee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee keys in attendance, pay and leave that are missing from the employee master."""
    tables = {name: read_table(spark, data_dir, name) for name in _RECORD_TABLES}
    return checks.unknown_employee_keys(
        tables, read_table(spark, data_dir, "employees")
    )


def employees_without_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with no payslips and report whether they worked or took leave."""
    tables = read_tables(spark, data_dir, "employees", "salary", "attendance", "leaves")
    return checks.employees_without_pay(*tables)


def paid_employee_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted, numbered list of known employees with pay records."""
    return checks.paid_employee_roster(
        *read_tables(spark, data_dir, "salary", "employees")
    )


def activity_after_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find former employees who still clock in or are still paid."""
    tables = read_tables(spark, data_dir, "employees", "attendance", "salary")
    return checks.activity_after_leaving(*tables)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning outcomes for raw attendance, pay and leave rows."""
    return checks.cleaning_funnel(
        *read_tables(spark, data_dir, *_RECORD_TABLES, "employees")
    )
