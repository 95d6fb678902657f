"""Data quality alerts for the payslip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.functions.numbers import truncate_to_int
from crewbook.operators.joins import flag_known_keys
from crewbook.plans.pay.payslips import NET, validate_payslips
from crewbook.sources.schemas import EMPLOYEE_KEY
from crewbook.streaming.feeds import run_stream


def pay_alerts(salary: DataFrame, employees: DataFrame) -> DataFrame:
    """Return alerts for payslips with an unknown employee, no net pay or a reconciliation gap.

    Supports both batch and streaming input.
    """
    alert_rules = {
        "unknown_employee": ~F.col("is_known"),
        "no_net": F.expr(f"{NET} IS NULL OR {NET} = 0"),
        "gap": F.expr("problem = 'gap'"),
    }
    return (
        flag_known_keys(validate_payslips(salary), employees, EMPLOYEE_KEY, "is_known")
        .select(
            "pay_id",
            EMPLOYEE_KEY,
            "received_at",
            first_match(alert_rules).alias("alert"),
            truncate_to_int(F.col("gap")).alias("difference"),
        )
        .where("alert IS NOT NULL")
    )


def raise_pay_alerts(
    salary: DataFrame, employees: DataFrame, out_dir: str, every: str | None = None
) -> DataFrame:
    """Append `pay_alerts` to a table. The file sink's commit log ensures exactly-once output."""
    alerts_df = pay_alerts(salary, employees)
    path = f"{out_dir}/pay_alerts"
    writer = alerts_df.writeStream.format("parquet").option("path", f"{path}/data")
    run_stream(writer, f"{path}/checkpoint", every)
    return employees.sparkSession.read.schema(alerts_df.schema).parquet(f"{path}/data")
