"""Single-operator queries over a data directory; each entry point is named after its operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions import dates, labels, numbers, text
from crewbook.operators import (
    aggregates,
    cleaning,
    columns,
    filters,
    imputation,
    joins,
    ordering,
    quantiles,
)
from crewbook.plans.attendance.records import (
    MAX_HOURS,
    PROJECT,
    filter_valid_records,
    with_hours,
    worked_records,
)
from crewbook.plans.employees import changes, demographics, repair
from crewbook.plans.leave import records as leave
from crewbook.plans.pay.audit import flagged_payslips
from crewbook.plans.pay.payslips import (
    DEDUCTIONS,
    GROSS,
    NET,
    TOTALS,
    nullify_non_finite_amounts,
    with_gap,
)
from crewbook.scratch import new_scratch_path
from crewbook.sources import csv_files
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.schemas import EMPLOYEE_KEY


def _read_pay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return nullify_non_finite_amounts(select_columns(spark, data_dir))


def _minutes_between_columns(end: str, start: str) -> Column:
    return dates.minutes_between(
        dates.parse_clock(F.col(end)), dates.parse_clock(F.col(start))
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifying columns from the employee master."""
    employees = read_table(spark, data_dir, "employees")
    return columns.drop_columns(employees, repair.IDENTIFYING_COLUMNS)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys and the three totals of each payslip."""
    salary = read_table(spark, data_dir, "salary")
    return columns.select_columns(salary, ["pay_id", EMPLOYEE_KEY, *TOTALS])


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric payroll columns."""
    return columns.select_numeric(read_table(spark, data_dir, "salary"))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the payslip totals to `gross`, `deductions` and `net`."""
    column_mapping = {GROSS: "gross", DEDUCTIONS: "deductions", NET: "net"}
    return columns.rename_columns(select_columns(spark, data_dir), column_mapping)


def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep payslips whose net pay is nonzero or null."""
    return filters.filter_compare(_read_pay_totals(spark, data_dir), NET, "!=", 0)


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep attendance rows with 0 to 24 hours."""
    return filters.filter_range(to_number(spark, data_dir), "hours", 0, MAX_HOURS)


def filter_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep payslips whose net pay is not exactly gross minus deductions."""
    expected = F.col(GROSS) - F.col(DEDUCTIONS)
    return filters.filter_mismatch(
        _read_pay_totals(spark, data_dir), F.col(NET), expected
    )


def keep_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep leave records whose employee key exists in the employee master."""
    return joins.keep_known_keys(
        *read_tables(spark, data_dir, "leaves", "employees"), EMPLOYEE_KEY
    )


def exclude_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude payslips flagged by reconciliation."""
    flagged = reconcile_totals(spark, data_dir)
    return joins.exclude_flagged(_read_pay_totals(spark, data_dir), flagged, "pay_id")


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join absence counts to the employee master; employees with no absences get null."""
    employees = read_table(spark, data_dir, "employees").select(EMPLOYEE_KEY, "status")
    return joins.left_enrich(employees, group_count(spark, data_dir), EMPLOYEE_KEY)


def overwrite_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each employee's birth year and marital status from their latest upsert."""
    updates = changes.filter_valid_updates(
        read_table(spark, data_dir, "employee_updates")
    )
    upserts = updates.where("NOT is_delete")
    latest = aggregates.latest_per_key(upserts, EMPLOYEE_KEY, changes.UPDATE_ORDER)
    update_cols = ["year_of_birth", "marital_status"]
    return joins.update_from_source(
        drop_columns(spark, data_dir), latest, EMPLOYEE_KEY, update_cols
    )


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee keys in attendance that are missing from the employee master."""
    return joins.key_difference(
        *read_tables(spark, data_dir, "attendance", "employees"), EMPLOYEE_KEY
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct employee keys in attendance."""
    return joins.distinct_keys(read_table(spark, data_dir, "attendance"), EMPLOYEE_KEY)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of posted net pay."""
    return quantiles.exact_quantiles(
        _read_pay_totals(spark, data_dir), NET, quantiles.QUARTILES
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips whose net pay is outside the IQR fences computed over all payslips."""
    return quantiles.iqr_outliers(_read_pay_totals(spark, data_dir), NET)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid attendance rows."""
    return aggregates.row_count(
        filter_valid_records(read_table(spark, data_dir, "attendance"))
    )


def group_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct project codes per employee."""
    records = filter_valid_records(read_table(spark, data_dir, "attendance"))
    projects = aggregates.group_set(records, EMPLOYEE_KEY, PROJECT)
    return projects.select(
        EMPLOYEE_KEY, text.format_set(F.col("members")).alias("project_codes")
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absences per employee, omitting employees with none."""
    absences = filters.filter_compare(to_number(spark, data_dir), "hours", "==", 0)
    return aggregates.group_count(absences, EMPLOYEE_KEY, "hours", "absent_count")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded mean hours worked per employee."""
    worked = worked_records(read_table(spark, data_dir, "attendance"))
    return aggregates.group_mean(worked, EMPLOYEE_KEY, ["hours"])


def group_count_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count half-day and full-day leave requests per employee, regardless of application date."""
    leave_type = F.col("leave_type")
    conditions = {
        "half_day_count": leave_type == leave.HALF_DAY,
        "full_day_count": leave_type == leave.FULL_DAY,
    }
    return aggregates.group_count_if(
        read_table(spark, data_dir, "leaves"), EMPLOYEE_KEY, conditions
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the leave records."""
    return aggregates.drop_duplicate_rows(read_table(spark, data_dir, "leaves"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all payslips by reconciliation gap in descending order."""
    gaps = abs_residual(spark, data_dir)
    return ordering.sort_rows(gaps, "gap", ascending=False, then=["pay_id"])


def sorted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee keys on payslips in ascending order."""
    return ordering.sorted_keys(read_table(spark, data_dir, "salary"), EMPLOYEE_KEY)


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded hours as numbers, keeping the raw strings alongside."""
    records = with_hours(read_table(spark, data_dir, "attendance"))
    return records.select("attendance_id", EMPLOYEE_KEY, "hourly_time", "hours")


def truncate_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate net pay to an integer."""
    truncated = numbers.truncate_to_int(F.col(NET)).alias("whole_net")
    return _read_pay_totals(spark, data_dir).select("pay_id", NET, truncated)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round net pay to one decimal place using half-even rounding."""
    rounded = numbers.round_half_even(F.col(NET), 1).alias("rounded_net")
    return _read_pay_totals(spark, data_dir).select("pay_id", NET, rounded)


def abs_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payslip's absolute difference between net pay and gross minus deductions."""
    return with_gap(read_table(spark, data_dir, "salary")).select("pay_id", "gap")


def parse_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse clock-in and clock-out times as seconds since midnight."""
    return read_table(spark, data_dir, "attendance").select(
        "attendance_id",
        dates.parse_clock(F.col("in_time")).alias("in_seconds"),
        dates.parse_clock(F.col("out_time")).alias("out_seconds"),
    )


def minutes_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's late arrival and early departure in signed minutes."""
    return read_table(spark, data_dir, "attendance").select(
        "attendance_id",
        _minutes_between_columns("in_time", "shift_start").alias("late_minutes"),
        _minutes_between_columns("shift_end", "out_time").alias("leave_early_minutes"),
    )


def minutes_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's lateness from minutes to hours with two decimal places."""
    hours = dates.minutes_to_hours(F.col("late_minutes")).alias("late_hours")
    return minutes_between(spark, data_dir).select(
        "attendance_id", "late_minutes", hours
    )


def first_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date part of each leave application's timestamp."""
    applied_day = text.first_token(F.col("applied_date")).alias("applied_day")
    return read_table(spark, data_dir, "leaves").select(
        EMPLOYEE_KEY, "applied_date", applied_day
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the leave and application dates from either supported format."""
    requests = leave.with_dates(read_table(spark, data_dir, "leaves"))
    return requests.select(EMPLOYEE_KEY, "leave_date", "applied_date")


def days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed number of days from each leave date to its application date."""
    lags = leave.with_lag(read_table(spark, data_dir, "leaves"))
    return lags.selectExpr(
        EMPLOYEE_KEY, "leave_date", "applied_date", "lag AS days_between"
    )


def year_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the joining and resignation years as stored; 0 means no resignation."""
    return read_table(spark, data_dir, "employees").select(
        EMPLOYEE_KEY,
        dates.extract_year_suffix(F.col("date_joined")).alias("year_joined"),
        dates.extract_year_suffix(F.col("date_resigned"), text.NULL_MARKER, 0).alias(
            "year_resigned"
        ),
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode gender and marital status as 0 or 1."""
    encoded = demographics.with_features(read_table(spark, data_dir, "employees"))
    return encoded.select(
        EMPLOYEE_KEY, "gender", "gender_code", "marital_status", "marital_code"
    )


def decode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode one marital status per employee: married if any of their records is marked married."""
    mean_codes = aggregates.group_mean(
        encode_labels(spark, data_dir), EMPLOYEE_KEY, ["marital_code"]
    )
    status = labels.decode_binary(F.col("marital_code"), *demographics.MARITAL_CODES)
    return mean_codes.withColumn("marital_status", status)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave records as strings, with nulls filled with 0."""
    return cleaning.fill_nulls(read_table(spark, data_dir, "leaves"), "0")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel for an unknown birth year with null."""
    years = read_table(spark, data_dir, "employees").select(
        EMPLOYEE_KEY, "year_of_birth"
    )
    return cleaning.sentinel_to_null(years, "year_of_birth", text.UNKNOWN_YEAR)


def replace_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise leave category spellings and replace missing categories with 0."""
    replacements = {
        "Annual": leave.ANNUAL,
        "casual": leave.CASUAL,
        text.NULL_MARKER: "0",
        None: "0",
    }
    categories = read_table(spark, data_dir, "leaves").select(
        EMPLOYEE_KEY, "apply_type"
    )
    return cleaning.replace_values(
        categories, "apply_type", replacements, out="category"
    )


def fallback_on_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payslip's `pay` from net pay, falling back to gross when net is 0."""
    return cleaning.fallback_on_zero(
        _read_pay_totals(spark, data_dir), NET, GROSS, out="pay"
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payslips flagged by reconciliation, with their gaps."""
    return flagged_payslips(read_table(spark, data_dir, "salary"))


def repair_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct titles to match gender and marital status."""
    repaired = repair.repair_title(
        read_table(spark, data_dir, "employees"), "marital_status"
    )
    return repaired.select(EMPLOYEE_KEY, "gender", "marital_status", "title")


def repair_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve inconsistencies between employment status and leaving dates."""
    repaired = repair.repair_status(read_table(spark, data_dir, "employees"))
    return repaired.select(EMPLOYEE_KEY, "status", "date_resigned", "inactive_date")


def knn_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's features with only the birth year imputed, without rounding."""
    features = demographics.imputation_features(
        read_table(spark, data_dir, "employees")
    )
    return imputation.knn_impute(
        features, demographics.FEATURES, ["year_of_birth"], EMPLOYEE_KEY
    )


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the leave records as CSV with NA for null, and read them back as raw strings."""
    path = f"{out_dir or new_scratch_path(spark)}/leaves_csv"
    csv_files.csv_sink(read_table(spark, data_dir, "leaves"), path)
    return csv_files.read_published_csv(spark, path)
