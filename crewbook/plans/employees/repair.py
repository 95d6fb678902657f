"""Rule-based repair of titles, status and leaving dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.functions.text import NULL_MARKER, UNKNOWN_YEAR, UNSET_DATE
from crewbook.operators.aggregates import drop_duplicate_rows
from crewbook.operators.cleaning import sentinel_to_null
from crewbook.operators.columns import drop_columns, require_columns, select_columns
from crewbook.operators.filters import differs
from crewbook.sources.schemas import EMPLOYEE_KEY, EMPLOYEES

ACTIVE = "Active"

# Columns that identify a person or their position in the company; excluded from analysis tables.
IDENTIFYING_COLUMNS = (
    "employee_code",
    "full_name",
    "religion_id",
    "designation_id",
    "reporting_emp_1",
    "reporting_emp_2",
)


def drop_identifying_columns(
    employees: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the master's non-identifying standard columns, plus any extra columns in `keep`."""
    columns = [*EMPLOYEES.names, *keep]
    require_columns(employees, columns, "employees")
    return drop_columns(select_columns(employees, columns), IDENTIFYING_COLUMNS)


def _expected_title(marital_column: str) -> Column:
    gender = F.col("gender")
    marital = F.col(marital_column)
    female_title = first_match(
        {"Miss": marital == "Single", "Ms": marital == "Married"}
    )
    return F.when(gender == "Male", "Mr").when(gender == "Female", female_title)


def repair_title(employees: DataFrame, marital_column: str = "title") -> DataFrame:
    """Set titles to `Mr` for men, and `Miss` (Single) or `Ms` (Married) for women.

    Marital status is read from `marital_column`. By default, a woman's title is corrected only if
    her marital status was entered in it. Pass `marital_status` to align all titles with that column.
    """
    return employees.withColumn(
        "title", F.coalesce(_expected_title(marital_column), "title")
    )


def status_rule() -> Column:
    """Return the name of the rule that `repair_status` applies to a row."""
    resigned_date_unset = F.col("date_resigned") == UNSET_DATE
    inactive_date_unset = F.col("inactive_date") == UNSET_DATE
    rules = {
        "active": F.col("status") == ACTIVE,
        "reactivated": resigned_date_unset & inactive_date_unset,
        "resigned_filled": resigned_date_unset,
        "inactive_filled": inactive_date_unset,
    }
    return first_match(rules, "none")


def is_employed() -> Column:
    """Return whether a row is marked active or has both leaving dates unset. Never null."""
    return status_rule().isin("active", "reactivated")


def repair_status(employees: DataFrame) -> DataFrame:
    """Mark current employees as active and clear their leaving dates.

    For leavers, fill an unset resignation or inactive date from the other date.
    """
    employed = is_employed()

    def resolve_leaving_date(primary: Column, fallback: Column) -> Column:
        return (
            F.when(employed, NULL_MARKER)
            .when(primary == UNSET_DATE, fallback)
            .otherwise(primary)
        )

    resigned = F.col("date_resigned")
    inactive = F.col("inactive_date")
    return employees.withColumns(
        {
            "status": F.when(employed, ACTIVE).otherwise(F.col("status")),
            "date_resigned": resolve_leaving_date(resigned, inactive),
            "inactive_date": resolve_leaving_date(inactive, resigned),
        }
    )


def employee_record_repair(employees: DataFrame) -> DataFrame:
    """Repair title and status, adding the `title_changed` and `status_rule` audit columns."""
    annotated = employees.withColumns(
        {"old_title": F.col("title"), "status_rule": status_rule()}
    )
    return repair_status(repair_title(annotated)).select(
        EMPLOYEE_KEY,
        "gender",
        "title",
        "status",
        "date_resigned",
        "inactive_date",
        differs(F.col("title"), F.col("old_title")).alias("title_changed"),
        "status_rule",
    )


def title_marital_conflicts(employees: DataFrame) -> DataFrame:
    """Find titles inconsistent with gender and marital status, with the default repair's result."""
    return employees.select(
        EMPLOYEE_KEY,
        "gender",
        "marital_status",
        "title",
        F.coalesce(_expected_title("title"), "title").alias("standard_title"),
        _expected_title("marital_status").alias("expected_title"),
    ).where("expected_title IS NOT NULL AND title IS DISTINCT FROM expected_title")


def distinct_employee_rows(employees: DataFrame) -> DataFrame:
    """Drop identifying columns and deduplicate, counting each record's occurrences in `copies`."""
    records = sentinel_to_null(
        drop_identifying_columns(employees), "year_of_birth", UNKNOWN_YEAR
    )
    return drop_duplicate_rows(records, count_as="copies")
