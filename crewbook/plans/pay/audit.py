"""Audit reports for unreconciled and duplicate payslips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.functions.numbers import strict_sum, truncate_to_int
from crewbook.operators.ordering import number_rows
from crewbook.operators.reconciliation import reconcile_totals
from crewbook.plans.pay.payslips import (
    DEDUCTIONS,
    GAP_TOLERANCE,
    GROSS,
    NET,
    TOTALS,
    nullify_non_finite_amounts,
    with_gap,
)
from crewbook.sources.schemas import EMPLOYEE_KEY


def flagged_payslips(salary: DataFrame) -> DataFrame:
    """Return payslips that do not reconcile within tolerance, with the gap as `difference`."""
    totals = nullify_non_finite_amounts(salary).select("pay_id", EMPLOYEE_KEY, *TOTALS)
    return reconcile_totals(totals, NET, GROSS, DEDUCTIONS, GAP_TOLERANCE)


def pay_gap_report(salary: DataFrame) -> DataFrame:
    """Rank the flagged payslips by reconciliation gap in descending order."""
    flagged = flagged_payslips(salary).withColumn(
        "largest_first", F.negative("difference")
    )
    return number_rows(flagged, ["largest_first", "pay_id"], "gap_rank").drop(
        "largest_first"
    )


def pay_mismatch_by_month(salary: DataFrame) -> DataFrame:
    """Count each month's payslips by reconciliation status."""
    conditions = {
        "incomplete_rows": F.expr("gap IS NULL"),
        "exact_rows": F.expr("gap = 0"),
        "zero_amount_rows": F.expr(f"{NET} = 0 OR {GROSS} = 0"),
        "under_one_rows": F.expr("gap < 1"),
        "tolerated_rows": F.expr(f"gap < {GAP_TOLERANCE}"),
        "flagged_rows": F.lit(True),
    }
    status = F.col("kind")
    flagged_gap = F.when(
        status == "flagged_rows", truncate_to_int(F.col("gap"))
    ).otherwise(0)
    return (
        with_gap(salary)
        .withColumn("kind", first_match(conditions))
        .groupBy("pay_month")
        .agg(
            F.count("*").alias("pay_rows"),
            *(F.count_if(status == name).alias(name) for name in conditions),
            strict_sum(flagged_gap).alias("flagged_gap_total"),
        )
    )


def duplicate_payslips(salary: DataFrame) -> DataFrame:
    """Find duplicate payslips posted under different ids and compute the excess net pay."""
    return (
        nullify_non_finite_amounts(salary.where(F.isnotnull(EMPLOYEE_KEY)))
        .groupBy(EMPLOYEE_KEY, "pay_month", *TOTALS)
        .agg(
            F.min("pay_id").alias("first_pay_id"),
            F.max("pay_id").alias("last_pay_id"),
            F.count("*").alias("postings"),
        )
        .where("postings > 1")
        .selectExpr(
            "first_pay_id",
            "last_pay_id",
            EMPLOYEE_KEY,
            "pay_month",
            "postings",
            f"(postings - 1) * {NET} AS excess_net",
        )
    )
