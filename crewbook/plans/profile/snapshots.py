"""Point-in-time training data: each employee's features as known at the start of each month.

Re-aggregating the full history for every month would scan each record many times. Instead, each
record contributes exact deltas once, in the first month it is available, and a correction retracts
the version it supersedes. A cumulative sum per employee then produces all snapshots.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewbook.functions.dates import days_between, month_start, format_month, utc_date
from crewbook.operators.aggregates import latest_per_key, sums
from crewbook.operators.columns import select_columns, union_by_name
from crewbook.plans.attendance import summary as attendance_summary
from crewbook.plans.employees.tenure import employment_spans
from crewbook.plans.leave.summary import backdated_leave, leave_count_conditions
from crewbook.plans.pay.payslips import filter_reconciled_payslips
from crewbook.plans.pay.summary import average_salary, pay_cents
from crewbook.scratch import save_step
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table

_ID, _ARRIVAL = "attendance_id", "received_at"


def training_snapshots(
    employees: DataFrame,
    attendance: DataFrame,
    salary: DataFrame,
    leaves: DataFrame,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per `snapshot_month` and employee active at its start, with `left_in_month`.

    Snapshots cover the months in which attendance was received, between the first hire and the
    last hire or departure. Pass `months` (`yyyy-MM`) to select a subset. Features match the
    attendance, pay and leave summaries, and are null until the summary has a row for the employee.
    Attendance and payslips are available from their arrival time, leave from its application date.
    """
    spans = save_step(employment_spans(employees))
    snapshot_dates = [
        day
        for day in _get_snapshot_months(spans, attendance)
        if months is None or str(day)[:7] in months
    ]
    employee_months = spans.withColumn(
        "month", F.explode(F.lit(snapshot_dates).cast("array<date>"))
    ).where("joined_on < month AND (left_on IS NULL OR left_on >= month)")
    deltas = union_by_name(
        [_attendance_deltas(attendance), _pay_deltas(salary), _leave_deltas(leaves)]
    )
    cumulative_window = Window.partitionBy(EMPLOYEE_KEY).orderBy("month")
    running_totals = (
        union_by_name([employee_months, deltas])
        .withColumns(
            {
                c: F.sum(c).over(cumulative_window)
                for c in deltas.drop(EMPLOYEE_KEY, "month").columns
            }
        )
        .where("joined_on IS NOT NULL")
    )
    attendance_features = {
        **attendance_summary.averages(),
        "absent_count": F.col("absent_count"),
    }
    return running_totals.select(
        format_month(F.col("month")).alias("snapshot_month"),
        EMPLOYEE_KEY,
        days_between(F.col("month"), F.col("joined_on")).alias("tenure_days"),
        *(
            F.when(F.col("worked_rows") > 0, value).alias(name)
            for name, value in attendance_features.items()
        ),
        average_salary(
            F.expr("if(summed_rows = pay_rows, cents, NULL)"), F.col("pay_rows")
        ),
        *leave_count_conditions(),
        month_start(F.col("left_on")).eqNullSafe(F.col("month")).alias("left_in_month"),
    )


class SnapshotStore:
    """Stored training snapshots, partitioned by month."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.table = Table(
            spark, f"{out_dir}/training_snapshots", partition_by="snapshot_month"
        )

    def backfill(
        self, *inputs: DataFrame, months: Collection[str] | None = None
    ) -> None:
        """Publish all `training_snapshots`, or overwrite only the partitions in `months`."""
        self.table.replace(training_snapshots(*inputs, months), months)


def _get_snapshot_months(spans: DataFrame, attendance: DataFrame) -> list[date]:
    """Return each snapshot month's first day. Safe to collect: at most one row per month."""
    start_date = spans.select(month_start(F.min("joined_on"))).scalar()
    end_date = spans.select(F.max(F.greatest("joined_on", "left_on"))).scalar()
    arrival_months = attendance.select(
        month_start(utc_date(F.col(_ARRIVAL))).alias("month")
    ).distinct()
    return [
        month
        for (month,) in arrival_months.where(
            F.col("month").between(start_date, end_date)
        ).collect()
    ]


def _month_after(day: Column) -> Column:
    return F.add_months(month_start(day), 1).alias("month")


def _attendance_deltas(attendance: DataFrame) -> DataFrame:
    """Compute per-employee attendance metric deltas, effective at the start of each `month`."""
    records = select_columns(
        attendance, [_ID, _ARRIVAL, *attendance_summary.REQUIRED_COLUMNS]
    )
    dated_records = records.select("*", _month_after(utc_date(F.col(_ARRIVAL))))
    # A record can arrive multiple times, so deduplicate to its latest version per month.
    versions = latest_per_key(dated_records, [_ID, "month"], [_ARRIVAL])
    valid_to = F.lead("month").over(Window.partitionBy(_ID).orderBy("month"))
    validity_cols = ["month", "replaced_in"]
    row_metrics = attendance_summary.compute_row_metrics(
        versions.withColumn(validity_cols[1], valid_to), *validity_cols
    )
    return (
        row_metrics.groupBy(EMPLOYEE_KEY, *validity_cols)
        .agg(*sums(*attendance_summary.ADDITIVE_METRICS))
        .select(
            "*", F.posexplode(F.array(*validity_cols)).alias("is_end", "changed_in")
        )
        .where("changed_in IS NOT NULL")
        .selectExpr(
            EMPLOYEE_KEY,
            "changed_in AS month",
            *(
                f"if(is_end = 1, -{metric}, {metric}) AS {metric}"
                for metric in attendance_summary.ADDITIVE_METRICS
            ),
        )
    )


def _pay_deltas(salary: DataFrame) -> DataFrame:
    return (
        filter_reconciled_payslips(salary)
        .groupBy(EMPLOYEE_KEY, _month_after(utc_date(F.col(_ARRIVAL))))
        .agg(
            F.count("*").alias("pay_rows"),
            F.count(pay_cents()).alias("summed_rows"),
            F.sum(pay_cents()).alias("cents"),
        )
    )


def _leave_deltas(leaves: DataFrame) -> DataFrame:
    grouped = backdated_leave(leaves).groupBy(
        EMPLOYEE_KEY, _month_after(F.col("applied_date"))
    )
    return grouped.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in leave_count_conditions().items()
        )
    )
