"""Entry points for leave reports that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.leave import remarks, summary, topics
from crewbook.sources.inputs import read_table, read_tables


def leave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each employee's retroactively requested leave by duration and category."""
    return summary.leave_summary(*read_tables(spark, data_dir, "leaves", "employees"))


def leave_days_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual, casual and other leave days per employee and year."""
    return summary.leave_days_by_year(
        *read_tables(spark, data_dir, "leaves", "employees")
    )


def leave_notice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how early or late leave is requested, per category."""
    return summary.leave_notice_profile(
        *read_tables(spark, data_dir, "leaves", "employees")
    )


def leave_reason_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each leave record has a recognised reason, and how late it was filed."""
    tables = read_tables(spark, data_dir, "leaves", "employees", "reason_phrases")
    return remarks.leave_reason_flags(*tables)


def unlisted_remark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unrecognised remarks to accepted phrases to find likely misspellings."""
    tables = read_tables(spark, data_dir, "leaves", "reason_phrases")
    return remarks.unlisted_remark_matches(*tables)


def approx_frequent_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent remarks with approximate counts."""
    tables = read_tables(spark, data_dir, "leaves", "reason_phrases")
    return remarks.approx_frequent_remarks(*tables)


def leave_remark_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct remark with a normalised reason and a topic such as illness."""
    return topics.leave_remark_topics(read_table(spark, data_dir, "leaves"))
