"""Check that a net amount equals its gross amount minus deductions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.numbers import abs_residual, truncate_to_int


def is_unreconciled(net: str, gross: str, deductions: str, tolerance: float) -> Column:
    """Check if the residual is at least `tolerance`. A net or gross of 0 means missing and is exempt."""
    residual = abs_residual(F.col(net), F.col(gross), F.col(deductions))
    return (F.col(net) != 0) & (F.col(gross) != 0) & (residual >= tolerance)


def reconcile_totals(
    df: DataFrame, net: str, gross: str, deductions: str, tolerance: float
) -> DataFrame:
    """Return the unreconciled rows, with the residual truncated to an integer as `difference`."""
    residual = abs_residual(F.col(net), F.col(gross), F.col(deductions))
    unreconciled = df.where(is_unreconciled(net, gross, deductions, tolerance))
    return unreconciled.withColumn("difference", truncate_to_int(residual))
