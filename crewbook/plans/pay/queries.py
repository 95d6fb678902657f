"""Entry points that run pay jobs and reports against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.pay import audit, components, payslips, publish, reports, summary
from crewbook.scratch import new_scratch_path
from crewbook.sources.inputs import read_table, read_tables


def salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's average net pay after reconciliation and repair."""
    return summary.salary_summary(*read_tables(spark, data_dir, "salary", "employees"))


def salary_summary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored totals used to compute each employee's average pay."""
    store = summary.PayTotalsStore(spark, out_dir or new_scratch_path(spark))
    store.catch_up(*read_tables(spark, data_dir, "salary", "employees"))
    return store.read()


def clean_pay_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish reconciled payslips partitioned by month, and quarantine rejected rows."""
    store = publish.CleanPayStore(spark, out_dir or new_scratch_path(spark))
    store.publish(*read_tables(spark, data_dir, "salary", "employees"))
    return store.kept.read()


def salary_numeric_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect and publish the payroll columns that contain only numeric values."""
    salary = read_table(spark, data_dir, "salary")
    return publish.publish_numeric_payroll(salary, out_dir or new_scratch_path(spark))


def payslip_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payslip totals, paid days and overtime from the ten nearest neighbours."""
    return payslips.impute_amounts(read_table(spark, data_dir, "salary"))


def pay_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payslips whose net pay is far from gross minus deductions, largest gap first."""
    return audit.pay_gap_report(read_table(spark, data_dir, "salary"))


def pay_mismatch_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reconciled payslip counts and mismatch sizes by month."""
    return audit.pay_mismatch_by_month(read_table(spark, data_dir, "salary"))


def duplicate_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips that were posted more than once."""
    return audit.duplicate_payslips(read_table(spark, data_dir, "salary"))


def pay_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pay component lookup and flag the components present in the payroll export."""
    return components.component_lookup(
        *read_tables(spark, data_dir, "salary_dictionary", "salary")
    )


def pay_component_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals for each pay component."""
    tables = read_tables(spark, data_dir, "salary", "salary_dictionary")
    return components.pay_component_totals(*tables)


def pay_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips whose totals do not match the sum of their components."""
    tables = read_tables(spark, data_dir, "salary", "salary_dictionary")
    return components.pay_component_check(*tables)


def pay_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's monthly pay progression."""
    return reports.pay_progression(*read_tables(spark, data_dir, "salary", "employees"))


def approx_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of reconciled pay per month."""
    return reports.approx_pay_percentiles(
        *read_tables(spark, data_dir, "salary", "employees")
    )


def workforce_pay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average pay by designation and gender, with all subtotals."""
    return reports.workforce_pay_cube(
        *read_tables(spark, data_dir, "employees", "salary")
    )


def pay_by_designation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly pay by each employee's designation as of month end."""
    tables = read_tables(spark, data_dir, "salary", "employees", "employee_updates")
    return reports.pay_by_designation_as_of(*tables)


def project_labour_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate monthly pay to projects in proportion to hours worked."""
    tables = read_tables(spark, data_dir, "salary", "attendance", "employees")
    return reports.project_labour_cost(*tables)
