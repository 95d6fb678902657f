"""Publish tables derived from the payroll export."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_month
from crewbook.operators.joins import flag_known_keys
from crewbook.operators.profiling import keep_numeric_columns, profile_numeric_columns
from crewbook.plans.pay.payslips import TOTALS, validate_payslips
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.sources.store import Table

UNKNOWN_MONTH = "unknown"


def month_partition() -> Column:
    """Return a payslip's partition value: `pay_month` if valid, otherwise `UNKNOWN_MONTH`."""
    month = F.col("pay_month")
    return F.when(F.isnotnull(parse_month(month)), month.cast("string")).otherwise(
        UNKNOWN_MONTH
    )


class CleanPayStore:
    """Reconciled payslips partitioned by month, with a quarantine table for rejected rows."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.kept = Table(spark, f"{out_dir}/clean_pay", partition_by="pay_month")
        self.quarantine = Table(
            spark, f"{out_dir}/pay_quarantine", partition_by="pay_month"
        )

    def publish(
        self,
        salary: DataFrame,
        employees: DataFrame,
        months: Collection[str] | None = None,
    ) -> None:
        """Publish all of `salary`, or overwrite only the partitions in `months`.

        Valid rows are committed only if their count plus the stored quarantine count equals the
        input row count.
        """
        payslips = salary.withColumns(
            {"posted_month": F.col("pay_month"), "pay_month": month_partition()}
        )
        if months is not None:
            payslips = payslips.where(F.col("pay_month").isin(list(months)))
        validated = flag_known_keys(
            validate_payslips(payslips), employees, EMPLOYEE_KEY, "is_known"
        ).selectExpr(
            "pay_id",
            EMPLOYEE_KEY,
            "pay_month",
            "pay",
            "repaired",
            "posted_month",
            *TOTALS,
            "if(is_known, problem, 'unknown_employee') AS reason",
        )
        self.quarantine.replace(
            validated.where("reason IS NOT NULL").drop("pay", "repaired"), months
        )
        expected_count = payslips.count() - self.quarantine.read(months).count()
        valid_payslips = validated.where("reason IS NULL").drop(
            "posted_month", *TOTALS, "reason"
        )
        self.kept.replace(valid_payslips, months, expect_rows=expected_count)


def publish_numeric_payroll(salary: DataFrame, out_dir: str) -> DataFrame:
    """Publish the all-numeric payroll columns and return the column profile used to select them."""
    payroll = salary.drop("received_at")
    column_profile = materialise(profile_numeric_columns(payroll))
    table = Table(salary.sparkSession, f"{out_dir}/numeric_payroll")
    table.replace(keep_numeric_columns(payroll, column_profile))
    return column_profile.drop("is_whole")
