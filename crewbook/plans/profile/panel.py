"""Monthly panel of attendance, leave and pay per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import month_start, format_month
from crewbook.operators.columns import union_by_name, with_parsed
from crewbook.operators.joins import keep_known_keys
from crewbook.plans.attendance.records import filter_valid_dates, filter_valid_records
from crewbook.plans.leave.records import leave_date
from crewbook.plans.pay.payslips import filter_valid_months, filter_reconciled_payslips
from crewbook.sources.schemas import EMPLOYEE_KEY


def employee_month_panel(
    attendance: DataFrame, salary: DataFrame, leaves: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return one row per employee and month with any activity. Pay is null if there is no payslip.

    The three tables are unioned and aggregated once to avoid two full outer joins.
    """
    month = month_start(F.col("day")).alias("month")
    dated_leaves = with_parsed(leaves, day=leave_date()).where("day IS NOT NULL")
    activity = [
        filter_valid_dates(filter_valid_records(attendance)).select(
            EMPLOYEE_KEY, month, "hours"
        ),
        dated_leaves.select(EMPLOYEE_KEY, month, F.lit(True).alias("is_leave")),
        filter_valid_months(filter_reconciled_payslips(salary)).select(
            EMPLOYEE_KEY, "month", "pay"
        ),
    ]
    panel = (
        union_by_name(activity)
        .groupBy(EMPLOYEE_KEY, F.col("month").alias("panel_month"))
        .agg(
            F.expr("count_if(hours > 0) AS worked_rows"),
            F.expr("count_if(hours = 0) AS absent_rows"),
            F.expr("zeroifnull(sum(hours)) AS total_hours"),
            F.expr("count(is_leave) AS leave_rows"),
            F.expr("sum(pay) AS total_pay"),
        )
    )
    matched = keep_known_keys(panel, employees, EMPLOYEE_KEY)
    return matched.withColumn("panel_month", format_month(F.col("panel_month")))
