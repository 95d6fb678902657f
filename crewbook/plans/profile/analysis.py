"""Correlation and attrition analysis of the employee profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import extract_year_suffix
from crewbook.operators.association import (
    adjusted_correlations,
    outcome_by_factor,
    pairwise_correlations,
)
from crewbook.plans.employees.repair import ACTIVE

LABELS = ("gender", "marital_status")
MEASURES = (
    "year_of_birth",
    "average_work_time",
    "average_late_hours",
    "average_leave_early_hours",
    "absent_count",
    "average_salary",
    "half_day_count",
    "full_day_count",
    "anual_count",
    "casual_count",
)


def profile_correlations(profile: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between `MEASURES` on pairwise-complete rows."""
    return pairwise_correlations(profile, MEASURES)


def cohort_correlations(profile: DataFrame) -> DataFrame:
    """Compute pairwise correlations per hire-year cohort; unparseable years form a null cohort."""
    return pairwise_correlations(_with_cohort(profile), MEASURES, by=["year_joined"])


def cohort_adjusted_correlations(profile: DataFrame) -> DataFrame:
    """Compute pairwise correlations of `MEASURES`, with and without controlling for hire year.

    Absence and leave counts all grow with tenure, which can create spurious correlations.
    """
    return adjusted_correlations(_with_cohort(profile), MEASURES, by=["year_joined"])


def _with_cohort(profile: DataFrame) -> DataFrame:
    return profile.withColumn("year_joined", extract_year_suffix(F.col("date_joined")))


def attrition_by_factor(profile: DataFrame) -> DataFrame:
    """Compute the attrition rate per category and per quartile of each measure, with Cramér's V.

    Any status other than `Active`, including null, counts as attrition.
    """
    has_left = ~F.col("status").eqNullSafe(ACTIVE)
    return outcome_by_factor(profile, has_left, LABELS, MEASURES).selectExpr(
        "factor",
        "band",
        "row_count",
        "outcome_count AS left_count",
        "outcome_count / row_count AS left_share",
        "cramers_v",
    )
