"""Two-week forecast of daily working hours per project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.joins import keep_known_keys
from crewbook.plans.attendance.records import (
    PROJECT,
    filter_valid_dates,
    filter_has_project,
    worked_records,
)
from crewbook.plans.leave.holidays import flag_holidays
from crewbook.scratch import materialise, save_step
from crewbook.sources.schemas import EMPLOYEE_KEY

# Half-life of a day's weight in a project's level. Short because crews often move between sites.
HALF_LIFE_DAYS = 3.0


def project_hours_forecast(
    attendance: DataFrame,
    employees: DataFrame,
    holidays: DataFrame,
    horizon_days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast the last `horizon_days` from earlier data, returning forecast and actual hours.

    The forecast is a project's level times a seasonal factor for the day of the week, or for
    holidays. Factors are estimated from the full history and pooled across projects, since a small
    site is too noisy on its own. The level is the ratio of the project's hours to the factors, both
    exponentially weighted toward recent days.
    """
    worked = keep_known_keys(
        filter_valid_dates(worked_records(filter_has_project(attendance))),
        employees,
        EMPLOYEE_KEY,
    )
    daily_hours = materialise(
        worked.groupBy(PROJECT, "day").agg(F.sum("hours").alias("hours"))
    )
    calendar = save_step(
        _build_calendar(daily_hours, holidays, horizon_days, half_life_days)
    )
    test_days = calendar.where("age < 0")

    levels = (
        daily_hours.join(calendar.where("age >= 0"), "day")
        .groupBy(PROJECT)
        .agg(
            F.expr(
                "zeroifnull(try_divide(sum(weight * hours), max(factors_since))) AS level"
            )
        )
    )
    seasonal_factors = test_days.selectExpr(
        "collect_list(struct(day, factor))"
    ).scalar()
    return (
        levels.withColumn("factors", seasonal_factors)
        .selectExpr(PROJECT, "level", "inline(factors)")
        .join(daily_hours.join(test_days, "day", "left_semi"), [PROJECT, "day"], "left")
        .selectExpr(
            PROJECT,
            "day AS work_date",
            "zeroifnull(hours) AS actual_hours",
            "level * factor AS forecast_hours",
        )
    )


def _build_calendar(
    daily_hours: DataFrame, holidays: DataFrame, horizon: int, half_life: float
) -> DataFrame:
    """Build a calendar with each day's seasonal `factor` and `age` (negative in the test period).

    Training weeks with no activity are dropped, so that an outlier date doesn't add a long run of
    empty days. `factors_since` is the cumulative sum of weighted factors from that day up to the
    test period, so that a new project is not averaged over the days before it began.
    """
    totals = daily_hours.groupBy("day").agg(F.sum("hours").alias("total"))
    date_spine = (
        totals.selectExpr("min(day) AS first", "max(day) AS last")
        .selectExpr("last", "explode(sequence(first, last)) AS day")
        .selectExpr("*", f"datediff(last, day) - {horizon} AS age")
        .join(totals, "day", "left")
        .selectExpr("*", "count(total) OVER (PARTITION BY floor(age / 7)) AS busy_days")
        .where("age < 0 OR busy_days > 0")
    )
    train_mean_sql = "avg(if(age >= 0, zeroifnull(total), NULL))"
    seasonal_mean_sql = (
        f"{train_mean_sql} OVER (PARTITION BY last, if(is_holiday, -1, weekday(day)))"
    )
    return (
        flag_holidays(date_spine, holidays)
        .selectExpr(
            "last",
            "day",
            "age",
            f"coalesce({seasonal_mean_sql}, {train_mean_sql} OVER (PARTITION BY last)) AS factor",
            f"if(age >= 0, pow(0.5, age / {half_life}), 0) AS weight",
        )
        .selectExpr(
            "*",
            "sum(weight * factor) OVER (PARTITION BY last ORDER BY age) AS factors_since",
        )
    )
