"""Payslip validation, reconciliation and imputation rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_month
from crewbook.functions.labels import first_match
from crewbook.functions.numbers import abs_residual, finite_or_null
from crewbook.operators.cleaning import fallback_on_zero
from crewbook.operators.columns import quoted, require_numeric, with_parsed
from crewbook.operators.imputation import knn_impute
from crewbook.operators.reconciliation import is_unreconciled
from crewbook.sources.schemas import EMPLOYEE_KEY

NET = "net_salary"
GROSS = "total_earnings_2"
DEDUCTIONS = "total_deduction"
TOTALS = (GROSS, DEDUCTIONS, NET)
IMPUTED_AMOUNTS = (*TOTALS, "days_paid", "overtime_hours")

# Reconciliation fails if net pay differs from gross minus deductions by at least this amount.
GAP_TOLERANCE = 1000


def nullify_non_finite_amounts(
    salary: DataFrame, columns: Iterable[str] = TOTALS
) -> DataFrame:
    """Replace NaN and infinite amounts with null."""
    return salary.withColumns(
        {name: finite_or_null(F.col(quoted(name))) for name in columns}
    )


def with_gap(salary: DataFrame) -> DataFrame:
    """Add `gap`, computed as `abs(net - (gross - deductions))`; null if any total is null."""
    require_numeric(salary, [EMPLOYEE_KEY, *TOTALS], "salary")
    gap = abs_residual(F.col(NET), F.col(GROSS), F.col(DEDUCTIONS))
    return nullify_non_finite_amounts(salary).withColumn("gap", gap)


def validate_payslips(salary: DataFrame) -> DataFrame:
    """Add `pay`, a `repaired` flag and `problem` (the rejection reason, null if valid).

    A net pay of 0 is treated as missing and falls back to gross pay. Reconciliation uses the
    original amounts, because the fallback ignores deductions and would itself cause a mismatch.
    """
    rejection_rules = {
        "gap": is_unreconciled(NET, GROSS, DEDUCTIONS, GAP_TOLERANCE),
        "no_pay": F.expr("pay IS NULL OR pay = 0"),
    }
    payslips = fallback_on_zero(with_gap(salary), NET, GROSS, out="pay")
    return with_parsed(
        payslips, repaired=F.expr(f"{NET} = 0"), problem=first_match(rejection_rules)
    )


def filter_reconciled_payslips(salary: DataFrame) -> DataFrame:
    """Return valid payslips with their `pay`, without checking against the employee master."""
    return validate_payslips(salary).where("problem IS NULL")


def filter_valid_months(payslips: DataFrame) -> DataFrame:
    """Keep payslips with a valid `pay_month`, and add its first day as `month`."""
    return with_parsed(payslips, month=parse_month(F.col("pay_month"))).where(
        "month IS NOT NULL"
    )


def impute_amounts(salary: DataFrame, n_neighbours: int = 10) -> DataFrame:
    """Fill missing `IMPUTED_AMOUNTS` by KNN imputation, using the other amounts as features.

    Features are not scaled, and 0 is not treated as missing. `missing_count` is the number of null,
    NaN or infinite amounts before imputation. Distance ties are broken by the lowest `pay_id`.
    """
    require_numeric(salary, ["pay_id", *IMPUTED_AMOUNTS], "salary")
    missing_count = sum(
        F.isnull(finite_or_null(F.col(name))).cast("int") for name in IMPUTED_AMOUNTS
    )
    amounts = salary.select(
        "pay_id", *IMPUTED_AMOUNTS, missing_count.alias("missing_count")
    )
    return knn_impute(amounts, IMPUTED_AMOUNTS, IMPUTED_AMOUNTS, "pay_id", n_neighbours)
