"""Entry points that build the profile, its analyses and monthly tables from a data directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.employees.changes import apply_updates
from crewbook.plans.profile import analysis, panel, snapshots, table
from crewbook.scratch import save_step, new_scratch_path
from crewbook.sources.inputs import read_table, read_tables

_INPUTS = ("employees", "attendance", "salary", "leaves")


def employee_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned employee record with its attendance and pay summaries."""
    tables = read_tables(spark, data_dir, "employees", "attendance", "salary")
    return table.employee_profile(*tables)


def employee_profile_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the typed employee profile, including leave counts."""
    store = table.ProfileStore(spark, out_dir or new_scratch_path(spark))
    store.publish(*read_tables(spark, data_dir, *_INPUTS))
    return store.table.read()


def employee_profile_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored profile, publishing it first if it does not exist."""
    employees, *fact_tables = read_tables(spark, data_dir, *_INPUTS)
    store = table.ProfileStore(spark, out_dir or new_scratch_path(spark))
    if not store.table.exists():
        store.publish(employees, *fact_tables)
    master = apply_updates(employees, read_table(spark, data_dir, "employee_updates"))
    store.refresh(save_step(master), *fact_tables)
    return store.table.read()


def employee_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance, leave and pay per employee and month."""
    tables = read_tables(spark, data_dir, "attendance", "salary", "leaves", "employees")
    return panel.employee_month_panel(*tables)


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between age, hours, lateness, absence, pay and leave."""
    profile = table.employee_profile(*read_tables(spark, data_dir, *_INPUTS))
    return analysis.profile_correlations(profile)


def cohort_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between profile measures within each hire-year cohort."""
    profile = table.employee_profile(*read_tables(spark, data_dir, *_INPUTS))
    return analysis.cohort_correlations(profile)


def cohort_adjusted_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between profile measures, controlling for hire year."""
    profile = table.employee_profile(*read_tables(spark, data_dir, *_INPUTS))
    return analysis.cohort_adjusted_correlations(profile)


def attrition_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attrition rates and strength of association for each profile factor."""
    profile = table.employee_profile(*read_tables(spark, data_dir, *_INPUTS))
    return analysis.attrition_by_factor(profile)


def attrition_training_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Publish each employee's features as of the start of each month, with an attrition label."""
    store = snapshots.SnapshotStore(spark, out_dir or new_scratch_path(spark))
    store.backfill(*read_tables(spark, data_dir, *_INPUTS), months=months)
    return store.table.read()
