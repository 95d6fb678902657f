"""Entry points that run each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewbook.plans.models import anomalies, forecast, net_pay, remark_tags, workforce
from crewbook.sources.inputs import read_table, read_tables


def attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each employee's probability of having left from their attendance features."""
    return workforce.attrition_risk(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def employee_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into five segments by hours, absence and lateness."""
    return workforce.employee_segments(
        *read_tables(spark, data_dir, "attendance", "employees")
    )


def net_pay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payroll amount columns by their importance in predicting net pay."""
    return net_pay.net_pay_feature_importance(read_table(spark, data_dir, "salary"))


def net_pay_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every payslip's net pay with a model trained on reconciled payslips."""
    return net_pay.net_pay_estimate(read_table(spark, data_dir, "salary"))


def payslip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reconciled payslip against the baselines for its employee and their designation."""
    return anomalies.payslip_anomaly_scores(
        *read_tables(spark, data_dir, "salary", "employees")
    )


def project_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's forecast and actual daily hours for the latest two weeks."""
    tables = read_tables(spark, data_dir, "attendance", "employees", "holidays")
    return forecast.project_hours_forecast(*tables)


def leave_remark_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the topic of each distinct leave remark from manually labelled examples."""
    return remark_tags.leave_remark_tags(
        *read_tables(spark, data_dir, "leaves", "remark_labels")
    )


def remark_tag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the remark classifier's precision and recall per topic on a holdout set."""
    return remark_tags.remark_tag_backtest(read_table(spark, data_dir, "remark_labels"))
