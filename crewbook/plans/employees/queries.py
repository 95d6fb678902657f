"""Entry points for employee master jobs and reports that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.operators.profiling import find_field_conflicts
from crewbook.plans.employees import changes, demographics, organisation, repair, tenure
from crewbook.scratch import new_scratch_path
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.schemas import EMPLOYEE_KEY


def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop identifying columns from the master, repair its records and impute missing values."""
    return demographics.clean_employees(read_table(spark, data_dir, "employees"))


def employee_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair titles, status and leaving dates, and report the rule applied to each record."""
    return repair.employee_record_repair(read_table(spark, data_dir, "employees"))


def title_marital_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are inconsistent with gender and marital status."""
    return repair.title_marital_conflicts(read_table(spark, data_dir, "employees"))


def distinct_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee master with exact duplicates removed."""
    return repair.distinct_employee_rows(read_table(spark, data_dir, "employees"))


def employee_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields with conflicting values across records with the same employee number."""
    return find_field_conflicts(read_table(spark, data_dir, "employees"), EMPLOYEE_KEY)


def imputation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five numeric imputation features of each record."""
    return demographics.imputation_features(read_table(spark, data_dir, "employees"))


def knn_imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all five features from the ten nearest neighbours."""
    return demographics.knn_imputed_features(read_table(spark, data_dir, "employees"))


def marital_vote_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare imputed marital statuses under the any-married-donor and majority-vote rules."""
    return demographics.marital_vote_comparison(
        read_table(spark, data_dir, "employees")
    )


def imputation_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten donor records used to impute each missing birth year."""
    return demographics.imputation_donors(read_table(spark, data_dir, "employees"))


def approx_birth_year_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten birth-year donors per feature combination. The grid-based search is exact."""
    return demographics.birth_year_donors_by_features(
        read_table(spark, data_dir, "employees")
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate imputation on known birth years for several neighbour counts."""
    return demographics.imputation_backtest(read_table(spark, data_dir, "employees"))


def employee_master_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of upserts and deletes into the persisted employee master."""
    store = changes.EmployeeMasterStore(spark, out_dir or new_scratch_path(spark))
    store.merge(*read_tables(spark, data_dir, "employees", "employee_updates"))
    return store.table.read()


def employee_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each employee's designation, manager and statuses."""
    updates = read_table(spark, data_dir, "employee_updates")
    return changes.publish_history(updates, out_dir or new_scratch_path(spark))


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joiners, leavers, headcount and turnover for each month."""
    return tenure.monthly_headcount(read_table(spark, data_dir, "employees"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention at 30, 90, 365 and 730 days for each hire-year cohort."""
    return tenure.cohort_retention(read_table(spark, data_dir, "employees"))


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root, flagging chains with a cycle."""
    return organisation.reporting_chains(read_table(spark, data_dir, "employees"))


def manager_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount, hours and absences over each manager's direct and indirect reports."""
    return organisation.manager_rollup(
        *read_tables(spark, data_dir, "employees", "attendance")
    )


def rehire_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee numbers that belong to the same person."""
    return organisation.rehire_identity_groups(read_table(spark, data_dir, "employees"))
