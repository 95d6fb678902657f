"""Reports on reconciled pay.

Payslips are aggregated to one row per employee and month before any window or join on the
employee key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbook.functions.dates import month_start, format_month, utc_date
from crewbook.functions.numbers import strict_sum, to_cents
from crewbook.operators.aggregates import expand_grains, latest_per_key, sums
from crewbook.operators.columns import union_by_name
from crewbook.operators.joins import join_lookup, keep_known_keys
from crewbook.operators.quantiles import exact_quantiles
from crewbook.operators.sketches import approx_quantiles
from crewbook.plans.attendance.records import (
    PROJECT,
    filter_valid_dates,
    worked_records,
)
from crewbook.plans.employees.changes import UPDATE_ORDER, filter_valid_updates
from crewbook.plans.employees.organisation import employee_groups
from crewbook.plans.pay.payslips import filter_valid_months, filter_reconciled_payslips
from crewbook.plans.pay.summary import salary_summary
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# An approximate percentile's rank error is below this fraction of the month's payslip count.
PERCENTILE_RANK_ERROR = 0.005


def _monthly_pay(salary: DataFrame) -> DataFrame:
    return (
        filter_valid_months(filter_reconciled_payslips(salary))
        .groupBy(EMPLOYEE_KEY, "month")
        .agg(
            F.count("*").alias("payslip_count"),
            F.sum("pay").alias("total_pay"),
            strict_sum(to_cents(F.col("pay"))).alias("pay_cents"),
        )
    )


def pay_progression(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute monthly pay, change since the last paid month and year-to-date pay per employee."""
    employee_window = f"OVER (PARTITION BY {EMPLOYEE_KEY} ORDER BY month)"
    ytd_window = f"OVER (PARTITION BY {EMPLOYEE_KEY}, year(month) ORDER BY month)"
    progression = _monthly_pay(salary).select(
        EMPLOYEE_KEY,
        format_month(F.col("month")).alias("pay_month"),
        "pay_cents",
        F.expr(
            f"try_subtract(pay_cents, lag(pay_cents) {employee_window}) AS change_cents"
        ),
        F.expr(
            f"int(months_between(month, lag(month) {employee_window})) AS months_since_previous"
        ),
        F.expr(f"try_sum(pay_cents) {ytd_window} AS year_to_date_cents"),
    )
    return keep_known_keys(progression, employees, EMPLOYEE_KEY)


def approx_pay_percentiles(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute approximate pay percentiles per month using mergeable quantile sketches."""
    payslips = keep_known_keys(
        filter_reconciled_payslips(salary), employees, EMPLOYEE_KEY
    )
    percentiles = approx_quantiles(
        payslips, "pay", PERCENTILES, PERCENTILE_RANK_ERROR, ["pay_month"]
    )
    return percentiles.withColumnRenamed("value_count", "payslip_count")


def workforce_pay_cube(employees: DataFrame, salary: DataFrame) -> DataFrame:
    """Compute the mean and exact median of average pay over a designation and gender cube."""
    keys = ["designation_id", "gender"]
    grains = {"both": keys, "designation": keys[:1], "gender": keys[1:], "total": []}
    employee_pay = salary_summary(salary, employees).join(
        employee_groups(employees), EMPLOYEE_KEY
    )
    cube = exact_quantiles(
        expand_grains(employee_pay, grains),
        "average_salary",
        {"median_salary": 0.5},
        ["grain", *keys],
    )
    return cube.withColumnsRenamed(
        {"value_count": "employee_count", "mean": "mean_salary"}
    )


def pay_by_designation_as_of(
    salary: DataFrame, employees: DataFrame, employee_updates: DataFrame
) -> DataFrame:
    """Aggregate monthly pay by each employee's designation as of month end.

    The as-of join unions each month's latest update with monthly pay and forward-fills per
    employee. This avoids the fan-out of joining each payslip to all of that employee's updates.
    """
    dated_changes = filter_valid_updates(employee_updates).withColumn(
        "month", month_start(utc_date(F.col("effective_at")))
    )
    # The struct distinguishes an update that sets the designation to null from no update at all.
    changes = latest_per_key(
        dated_changes, [EMPLOYEE_KEY, "month"], UPDATE_ORDER
    ).selectExpr(
        EMPLOYEE_KEY,
        "month",
        "struct(if(is_delete, NULL, designation_id) AS id) AS held",
    )
    fill_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("month", F.isnull("held"))
    designation = F.expr("if(held IS NULL, designation_id, held.id) AS designation_id")
    return (
        union_by_name([_monthly_pay(salary), changes])
        .withColumn("held", F.last("held", ignorenulls=True).over(fill_window))
        .where("payslip_count IS NOT NULL")
        .join(employee_groups(employees), EMPLOYEE_KEY)
        .groupBy(format_month(F.col("month")).alias("pay_month"), designation)
        .agg(
            *sums("payslip_count"),
            F.count("*").alias("employee_count"),
            *sums("total_pay"),
        )
    )


def project_labour_cost(
    salary: DataFrame, attendance: DataFrame, employees: DataFrame
) -> DataFrame:
    """Allocate each employee's monthly pay to projects in proportion to hours worked.

    Pay for a month with no hours is assigned to a null project, so monthly costs sum to total pay.
    """
    keys = [EMPLOYEE_KEY, "month"]
    project_hours = materialise(
        filter_valid_dates(worked_records(attendance))
        .groupBy(EMPLOYEE_KEY, month_start(F.col("day")).alias("month"), PROJECT)
        .agg(F.sum("hours").alias("hours"))
    )
    monthly_hours = project_hours.groupBy(*keys).agg(
        F.sum("hours").alias("month_hours")
    )
    monthly_pay = (
        _monthly_pay(salary)
        .select(*keys, "total_pay")
        .join(monthly_hours, keys, "left")
    )
    monthly_pay = materialise(keep_known_keys(monthly_pay, employees, EMPLOYEE_KEY))
    allocations = [
        join_lookup(project_hours, monthly_pay, keys).selectExpr(
            "month", PROJECT, "total_pay * (hours / month_hours) AS share"
        ),
        monthly_pay.where("month_hours IS NULL").selectExpr(
            "month", "total_pay AS share"
        ),
    ]
    return (
        union_by_name(allocations)
        .groupBy(format_month(F.col("month")).alias("pay_month"), PROJECT)
        .agg(F.sum("share").alias("labour_cost"), F.count("*").alias("employee_count"))
    )
