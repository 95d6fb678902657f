"""Employee tenure, headcount, turnover and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import US_DATE, month_start, format_month, parse_date
from crewbook.operators.aggregates import sums
from crewbook.operators.columns import with_parsed
from crewbook.operators.ordering import SortedBlocks
from crewbook.plans.employees.repair import is_employed
from crewbook.sources.schemas import EMPLOYEE_KEY


def _with_employment_dates(employees: DataFrame) -> DataFrame:
    joined, resigned, inactive = (
        parse_date(F.col(name), [US_DATE])
        for name in ("date_joined", "date_resigned", "inactive_date")
    )
    return with_parsed(
        employees,
        is_open=is_employed(),
        joined_on=joined,
        left_on=F.coalesce(resigned, inactive),
    )


def _aggregate_employment_dates(records: DataFrame) -> DataFrame:
    return records.groupBy(EMPLOYEE_KEY).agg(
        F.expr("min(joined_on) AS joined_on"),
        F.expr("if(bool_or(is_open), NULL, max(left_on)) AS left_on"),
    )


def leavers(employees: DataFrame) -> DataFrame:
    """Return employees with no active record, with their latest leaving date as `left_on`."""
    return (
        _aggregate_employment_dates(_with_employment_dates(employees))
        .where("left_on IS NOT NULL")
        .drop("joined_on")
    )


def employment_spans(employees: DataFrame) -> DataFrame:
    """Return one span per employee from records with valid dates; `left_on` is null if employed."""
    has_valid_dates = "joined_on IS NOT NULL AND (is_open OR left_on >= joined_on)"
    return _aggregate_employment_dates(
        _with_employment_dates(employees).where(has_valid_dates)
    )


def monthly_headcount(employees: DataFrame) -> DataFrame:
    """Return joiners, leavers, closing headcount and turnover for each month.

    Months with no joiners or leavers are included.
    """
    monthly_changes = (
        employment_spans(employees)
        .selectExpr("stack(2, joined_on, 1, 0, left_on, 0, 1) AS (day, joined, gone)")
        .where("day IS NOT NULL")
        .groupBy(month_start(F.col("day")).alias("moved_in"))
        .agg(*sums("joined", "gone"))
    )
    # Fill gaps in the series: each month with activity also generates the empty months after it.
    gap_end = "coalesce(add_months(next_move, -1), moved_in)"
    months = (
        SortedBlocks.of(monthly_changes, [], ["moved_in"])
        .running_sum("headcount", F.expr("joined - gone"))
        .lead("next_move", F.col("moved_in"))
        .rows()
        .selectExpr(
            "*", f"explode(sequence(moved_in, {gap_end}, INTERVAL 1 MONTH)) AS month"
        )
    )
    return months.select(
        format_month(F.col("month")).alias("calendar_month"),
        F.expr("if(month = moved_in, joined, 0) AS joiners"),
        F.expr("if(month = moved_in, gone, 0) AS leavers"),
        "headcount",
    ).selectExpr("*", "try_divide(leavers, headcount - joiners + leavers) AS turnover")


def cohort_retention(
    employees: DataFrame, after_days: Sequence[int] = (30, 90, 365, 730)
) -> DataFrame:
    """Compute the retention rate of each hire-year cohort at each milestone in `after_days`.

    Employees count only toward milestones within the observation window, which ends at the latest
    joining or leaving date in the data.
    """
    spans = employment_spans(employees)
    observation_end = spans.select(F.max(F.greatest("joined_on", "left_on"))).scalar()
    return (
        spans.withColumn("after_days", F.explode(F.lit(list(after_days))))
        .withColumn("milestone", F.date_add("joined_on", "after_days"))
        .where(F.col("milestone") <= observation_end)
        .groupBy(F.year("joined_on").alias("year_joined"), "after_days")
        .agg(
            F.expr("count(*) AS observed_count"),
            F.expr(
                "count_if(left_on IS NULL OR left_on >= milestone) AS retained_count"
            ),
        )
        .selectExpr("*", "retained_count / observed_count AS retention")
    )
