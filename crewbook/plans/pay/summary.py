"""Average pay per employee, computed in full or maintained incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.numbers import (
    strict_sum,
    to_cents,
    truncate_to_int,
    divide_truncate,
)
from crewbook.operators.joins import keep_known_groups
from crewbook.plans.pay.payslips import filter_reconciled_payslips
from crewbook.sources.arrivals import iter_pending_loads
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table, key_range_partition


def pay_cents() -> Column:
    """Return `pay` in cents, as a decimal so that sums of 64-bit amounts cannot overflow."""
    pay = F.col("pay")
    return F.coalesce(to_cents(pay), truncate_to_int(pay).cast("decimal(19, 0)") * 100)


def average_salary(total_cents: Column, payslip_count: Column) -> Column:
    """Compute the exact mean pay per payslip, truncated to whole currency units."""
    return divide_truncate(total_cents, payslip_count * 100).alias("average_salary")


def salary_summary(salary: DataFrame, employees: DataFrame | None) -> DataFrame:
    """Compute each known employee's exact mean reconciled pay, truncated to an integer."""
    average = average_salary(strict_sum(pay_cents()), F.count("*"))
    return keep_known_groups(
        filter_reconciled_payslips(salary).groupBy(EMPLOYEE_KEY).agg(average),
        employees,
        EMPLOYEE_KEY,
    )


class PayTotalsStore:
    """Stored running totals for computing average pay without rescanning processed payslips."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._table = Table(
            spark, f"{out_dir}/pay_totals", key_range_partition(EMPLOYEE_KEY)
        )

    def catch_up(
        self, salary: DataFrame, employees: DataFrame, batches: int = 3
    ) -> None:
        """Add unprocessed payslips to the totals, split into the given number of `batches`.

        `salary` may be the full table or any partial load, in any order. The update is idempotent:
        replayed payslips are skipped even if their arrival time differs.
        """
        for batch_id, payslips in iter_pending_loads(
            salary, ["pay_id"], self._table, batches
        ):
            row_metrics = filter_reconciled_payslips(payslips).select(
                EMPLOYEE_KEY,
                F.lit(1).alias("pay_rows"),
                to_cents(F.col("pay")).alias("total_cents"),
                F.col("received_at").alias("last_received_at"),
            )
            totals = keep_known_groups(
                _aggregate_totals(row_metrics), employees, EMPLOYEE_KEY
            )
            self._table.append(totals, batch=batch_id)
            self._table.compact(_aggregate_totals)

    def read(self) -> DataFrame:
        """Return the totals and average pay for each employee."""
        average = average_salary(F.col("total_cents"), F.col("pay_rows"))
        return _aggregate_totals(self._table.read()).select(
            EMPLOYEE_KEY, "pay_rows", "total_cents", average, "last_received_at"
        )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals per employee. `total_cents` is null if any of its inputs is null."""
    return totals.groupBy(EMPLOYEE_KEY).agg(
        F.sum("pay_rows").alias("pay_rows"),
        strict_sum(F.col("total_cents")).alias("total_cents"),
        F.max("last_received_at").alias("last_received_at"),
    )
