"""Company holiday calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_date
from crewbook.sources.csv_files import holiday_scan
from crewbook.sources.store import Table


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return each distinct valid holiday date with its occurrence count and ISO weekday."""
    return (
        holidays.groupBy(parse_date(F.col("holiday_date")).alias("holiday_date"))
        .agg(F.count("*").alias("listed_times"))
        .where("holiday_date IS NOT NULL")
        .withColumn("iso_weekday", F.expr("weekday(holiday_date) + 1"))
    )


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Return the distinct holiday dates as `day`.

    Safe to broadcast, since four-digit years limit the result to 3.7 million rows.
    """
    return holiday_calendar(holidays).selectExpr("holiday_date AS day")


def flag_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add an `is_holiday` flag based on the `day` column."""
    holiday_lookup = F.broadcast(
        holiday_days(holidays).withColumn("is_holiday", F.lit(True))
    )
    return df.join(holiday_lookup, "day", "left").withColumn(
        "is_holiday", F.isnotnull("is_holiday")
    )


def load_holiday_list(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Publish the headerless holiday CSV as a calendar table."""
    table = Table(spark, f"{out_dir}/holiday_calendar")
    table.replace(holiday_calendar(holiday_scan(spark, csv_path)))
    return table.read()
