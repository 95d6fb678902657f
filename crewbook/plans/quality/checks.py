"""Cross-table consistency checks and cleaning metrics for the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.operators.columns import union_by_name
from crewbook.operators.joins import (
    exclude_flagged,
    join_lookup,
    keep_known_keys,
    flag_known_keys,
)
from crewbook.operators.ordering import number_rows
from crewbook.operators.profiling import profile_missing_markers
from crewbook.plans.attendance.records import (
    filter_valid_dates,
    invalid_hours_reason,
    with_hours,
    worked_records,
)
from crewbook.plans.employees.repair import ACTIVE
from crewbook.plans.employees.tenure import leavers
from crewbook.plans.leave.records import MAX_LAG_DAYS, with_lag
from crewbook.plans.pay.payslips import (
    NET,
    nullify_non_finite_amounts,
    validate_payslips,
    filter_valid_months,
)
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.time_forms import (
    DAY_OR_MONTH_FIRST_FORMATS,
    EMPLOYMENT_DATE_COLS,
    LEAVE_DATE_COLS,
    WORK_DATE_COLS,
    DateTimeFormats,
)


def _union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.select(F.lit(name).alias("source_table"), "*") for name, df in tables.items()
    )


def _count_rows_per_employee(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(EMPLOYEE_KEY).agg(F.count("*").alias(count_col))


def missing_marker_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the missing-value markers in each string column of the given raw tables."""
    return _union_with_source(
        {name: profile_missing_markers(df) for name, df in tables.items()}
    )


def unknown_employee_keys(
    tables: Mapping[str, DataFrame], employees: DataFrame
) -> DataFrame:
    """Count rows per table for each employee key missing from the master, including null keys."""
    keys = _union_with_source(
        {name: df.select(EMPLOYEE_KEY) for name, df in tables.items()}
    )
    counts = keys.groupBy("source_table", EMPLOYEE_KEY).agg(
        F.count("*").alias("row_count")
    )
    return exclude_flagged(counts, employees, EMPLOYEE_KEY)


def employees_without_pay(
    employees: DataFrame, salary: DataFrame, attendance: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Return employees who have no payslips, with their attendance and leave row counts."""
    any_active = F.bool_or(F.col("status").eqNullSafe(ACTIVE)).alias("any_active")
    return (
        employees.groupBy(EMPLOYEE_KEY)
        .agg(any_active)
        .join(salary.select(EMPLOYEE_KEY).distinct(), EMPLOYEE_KEY, "left_anti")
        .join(
            _count_rows_per_employee(attendance, "attendance_rows"),
            EMPLOYEE_KEY,
            "left",
        )
        .join(_count_rows_per_employee(leaves, "leave_rows"), EMPLOYEE_KEY, "left")
        .fillna(0, ["attendance_rows", "leave_rows"])
    )


def paid_employee_roster(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Return known employees with pay records, numbered in ascending order of employee key."""
    payslip_counts = keep_known_keys(
        _count_rows_per_employee(salary, "pay_rows"), employees, EMPLOYEE_KEY
    )
    roster = number_rows(payslip_counts, [EMPLOYEE_KEY], "roster_position")
    return roster.select(EMPLOYEE_KEY, "roster_position", "pay_rows")


def activity_after_leaving(
    employees: DataFrame, attendance: DataFrame, salary: DataFrame
) -> DataFrame:
    """Find former employees with hours worked after their leaving date or pay for a later month."""
    former_employees = leavers(employees)
    # ISO dates sort lexicographically, so only the few rows after the leaving date need parsing.
    later_attendance = join_lookup(attendance, former_employees, EMPLOYEE_KEY).where(
        "work_date > string(left_on)"
    )
    payslips = filter_valid_months(
        nullify_non_finite_amounts(salary, [NET]).where(f"{NET} > 0")
    )
    later_pay = join_lookup(payslips, former_employees, EMPLOYEE_KEY).where(
        "month > left_on"
    )
    activity = [
        filter_valid_dates(worked_records(later_attendance)).select(
            EMPLOYEE_KEY, "left_on", "hours"
        ),
        later_pay.select(EMPLOYEE_KEY, "left_on", NET),
    ]
    return (
        union_by_name(activity)
        .groupBy(EMPLOYEE_KEY, "left_on")
        .agg(
            F.count("hours").alias("worked_rows_after"),
            F.count(NET).alias("payslips_after"),
            F.zeroifnull(F.sum(NET)).alias("net_paid_after"),
        )
    )


def cleaning_funnel(
    attendance: DataFrame, salary: DataFrame, leaves: DataFrame, employees: DataFrame
) -> DataFrame:
    """Count each table's raw rows by cleaning outcome: kept, repaired or the rejection reason."""
    lag = F.col("lag")
    leave_rejection_reason = first_match(
        {
            "unreadable": F.isnull(lag),
            "not_late": lag <= 0,
            "out_of_range": lag > MAX_LAG_DAYS,
        }
    )
    validated = {
        "attendance": with_hours(attendance).withColumn(
            "fate",
            F.coalesce(invalid_hours_reason(), F.expr("if(hours = 0, 'absent', NULL)")),
        ),
        "salary": validate_payslips(salary).withColumn(
            "fate", F.expr("coalesce(problem, if(repaired, 'repaired', NULL))")
        ),
        "leaves": with_lag(leaves).withColumn("fate", leave_rejection_reason),
    }
    statuses = _union_with_source(
        {name: df.select(EMPLOYEE_KEY, "fate") for name, df in validated.items()}
    )
    outcome = F.expr(
        "if(is_known, coalesce(fate, 'kept'), 'unknown_employee') AS outcome"
    )
    return (
        flag_known_keys(
            statuses.groupBy(*statuses.columns).count(),
            employees,
            EMPLOYEE_KEY,
            "is_known",
        )
        .groupBy("source_table", outcome)
        .agg(F.sum("count").alias("row_count"))
        .selectExpr(
            "*",
            "row_count / sum(row_count) OVER (PARTITION BY source_table) AS row_share",
        )
    )


def date_form_evidence(
    employees: DataFrame,
    attendance: DataFrame,
    leaves: DataFrame,
    forms: DateTimeFormats = DAY_OR_MONTH_FIRST_FORMATS,
) -> DataFrame:
    """Profile each date column against the candidate formats using `DateTimeFormats.evidence`."""
    return _union_with_source(
        {
            "employees": forms.evidence(employees, EMPLOYMENT_DATE_COLS),
            "attendance": forms.evidence(attendance, WORK_DATE_COLS),
            "leaves": forms.evidence(leaves, LEAVE_DATE_COLS),
        }
    )
