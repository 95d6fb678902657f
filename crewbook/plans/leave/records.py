"""Parsing and loading of leave records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.dates import ISO_DATE, US_DATE, days_between, parse_date
from crewbook.functions.text import first_token
from crewbook.operators.columns import with_parsed
from crewbook.sources.csv_files import read_export
from crewbook.sources.store import Table

# Leave durations and categories, as spelled in the HR system.
HALF_DAY, FULL_DAY = "Half Day", "Full Day"
ANNUAL, CASUAL = "Anual", "Casual"

# An application dated more than this many days after the leave is treated as a data entry error.
MAX_LAG_DAYS = 600

_DATE_FORMATS = (ISO_DATE, US_DATE)


def leave_date() -> Column:
    """Parse the `leave_date` column as a date."""
    return parse_date(F.col("leave_date"), _DATE_FORMATS)


def with_dates(leaves: DataFrame) -> DataFrame:
    """Parse `leave_date` and `applied_date` as dates, ignoring any time part in `applied_date`."""
    return leaves.withColumn(
        "applied_date", first_token(F.col("applied_date"))
    ).withColumns(
        {
            "leave_date": leave_date(),
            "applied_date": parse_date(F.col("applied_date"), _DATE_FORMATS),
        }
    )


def with_lag(leaves: DataFrame) -> DataFrame:
    """Parse dates and add `lag`: days from leave to application, negative for advance requests."""
    lag = days_between(F.col("applied_date"), F.col("leave_date"))
    return with_parsed(with_dates(leaves), lag=lag)


def leave_days(leaves: DataFrame) -> DataFrame:
    """Add `day` and `length` (1 or 0.5 days), dropping rows where either cannot be parsed."""
    leave_type = F.col("leave_type")
    length = F.when(leave_type == FULL_DAY, 1.0).when(leave_type == HALF_DAY, 0.5)
    return with_parsed(leaves, day=leave_date(), length=length).dropna(
        subset=["day", "length"]
    )


def load_leave_export(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Overwrite the typed leaves table with the CSV export. Unparseable dates become null."""
    table = Table(spark, f"{out_dir}/leaves")
    table.replace(with_dates(read_export(spark, csv_path, "leaves")))
    return table.read()
