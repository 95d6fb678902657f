"""Tests for model accuracy on held-out data and model behaviour on degenerate inputs."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewbook.plans.attendance.summary import (
    ATTENDANCE_FEATURES,
    build_attendance_features,
)
from crewbook.plans.models import anomalies, forecast, net_pay, queries, workforce
from crewbook.plans.plain_sql import with_shared_ctes
from crewbook.sources.inputs import read_table, read_tables
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.rows import make_table_df


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def make_attendance_and_employees(spark, hours):
    employee_rows = [{"employee_no": n, "status": "Active"} for n in range(len(hours))]
    attendance_rows = [
        {"employee_no": n, "hourly_time": str(h)} for n, h in enumerate(hours)
    ]
    return make_table_df(spark, "attendance", attendance_rows), make_table_df(
        spark, "employees", employee_rows
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (~labels).sum()


def test_attendance_features_match_sql(spark, messy_dir):
    features = build_attendance_features(
        *read_tables(spark, messy_dir, "attendance", "employees")
    )
    sql = """SELECT employee_no, avg(hours) FILTER (hours > 0) AS mean_hours,
            avg((hours = 0)::INTEGER) AS absent_share,
            avg(if(late_minutes > 0, 1, 0)) FILTER (hours > 0) AS late_share
        FROM valid GROUP BY employee_no HAVING max(hours) > 0"""
    assert_matches_sql(features, connect_duckdb(messy_dir), with_shared_ctes(sql))


def test_attrition_risk_holdout_auc_is_comparable_to_absence_baseline(spark, large_dir):
    features = build_attendance_features(
        *read_tables(spark, large_dir, "attendance", "employees")
    )
    scored = (
        queries.attrition_risk(spark, large_dir)
        .join(features, "employee_no")
        .toPandas()
    )
    holdout = scored[scored.is_test]
    assert scored.risk.between(0, 1).all() and (holdout.employee_no % 5 == 0).all()
    baseline = area_under_curve(holdout.absent_share, holdout.has_left)
    assert area_under_curve(holdout.risk, holdout.has_left) >= max(
        baseline - 0.03, 0.55
    )


def test_attrition_risk_without_leavers_or_without_training_rows(spark):
    assert_rows_equal(
        workforce.attrition_risk(*make_attendance_and_employees(spark, [8, 9])),
        [(0, False, True, 0.0), (1, False, False, 0.0)],
    )
    assert_rows_equal(
        workforce.attrition_risk(*make_attendance_and_employees(spark, [8])),
        [(0, False, True, None)],
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact(spark, data_root, size):
    segments = queries.employee_segments(spark, str(data_root / size)).toPandas()
    features = segments[list(ATTENDANCE_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(segments.segment).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (sq_distances.argmin(axis=1) + 1 == segments.segment).mean() >= 0.95
    assigned_sq_distances = sq_distances[np.arange(len(segments)), segments.segment - 1]
    assert assigned_sq_distances.sum() <= 0.6 * (scaled**2).sum().sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6, 8])
def test_segment_count_is_five_unless_fewer_distinct_points(spark, distinct):
    hours = [8] * 500 + [8 + 2.0**-n for n in range(distinct - 1)]
    segments = workforce.employee_segments(
        *make_attendance_and_employees(spark, hours)
    ).toPandas()
    assert set(segments.segment) == set(range(1, min(distinct, 5) + 1))
    assert segments.groupby("mean_hours").segment.nunique().max() == 1


def test_top_ranked_feature_correlates_with_net_pay(spark, data_root):
    salary = read_table(spark, str(data_root / "sf0.01"), "salary")
    salary = salary.withColumn("back_pay", F.lit(5.0))
    ranking = (
        net_pay.net_pay_feature_importance(salary).orderBy("importance_rank").collect()
    )
    importances = {row.feature_name: row.importance for row in ranking}
    assert [row.importance_rank for row in ranking] == list(range(1, 16))
    assert list(importances) == sorted(
        importances, key=lambda name: (-importances[name], name)
    )
    assert (
        sum(importances.values()) == pytest.approx(1) and importances["back_pay"] == 0
    )
    payslips = salary.dropna(subset="net_salary").fillna(0)
    assert payslips.corr("net_salary", ranking[0].feature_name) > 0.8


def test_net_pay_estimate_is_accurate_on_held_out_payslips(spark, data_root):
    salary = read_table(spark, str(data_root / "sf0.01"), "salary")
    masked_salary = salary.withColumn(
        "total_earnings_2", F.expr("if(pay_id % 7 = 0, NULL, total_earnings_2)")
    )
    estimates = (
        net_pay.net_pay_estimate(masked_salary).join(salary, "pay_id").toPandas()
    )
    errors = (estimates.estimated_net - estimates.net_salary).abs()
    assert errors[estimates.row_role == "test"].mean() < 100
    assert errors[estimates.pay_id % 7 == 0].median() < 1000


def test_pay_models_handle_messy_amounts(spark, messy_dir, messy):
    estimates = queries.net_pay_estimate(spark, messy_dir)
    roles_sql = """SELECT pay_id, if(net <> 0 AND gross <> 0 AND gap < 1000,
        if(pay_id % 5 = 0, 'test', 'train'), 'suspect') AS row_role FROM payslips"""
    assert_matches_sql(
        estimates.drop("estimated_net"),
        connect_duckdb(messy_dir),
        with_shared_ctes(roles_sql),
    )
    assert np.isfinite(estimates.toPandas().estimated_net).all()
    scores = queries.payslip_anomaly_scores(spark, messy_dir).toPandas()
    assert np.isfinite(scores.anomaly_score).all()
    ranking = queries.net_pay_feature_importance(spark, messy_dir).toPandas()
    assert ranking.importance.sum() == pytest.approx(1)


def test_pay_models_with_a_single_payslip(spark):
    payslip = {
        "pay_id": 1,
        "total_earnings_2": 900.0,
        "total_deduction": 100.0,
        "net_salary": 800.0,
    }
    salary = make_table_df(spark, "salary", [payslip, {"pay_id": 2}])
    assert_rows_equal(
        net_pay.net_pay_estimate(salary), [(1, "train", 800.0), (2, "suspect", 800.0)]
    )
    assert {
        row.importance for row in net_pay.net_pay_feature_importance(salary).collect()
    } == {0}


def test_audit_flags_only_outliers_for_both_employee_and_peer_group(spark):
    pay = {
        (n, month): 30_000.0 + 400 * n + 90 * month
        for n in range(20)
        for month in range(12)
    }
    pay |= {(0, month): 90_000.0 for month in range(12)}
    pay |= {(1, month): 12_000.0 for month in range(10)}
    pay |= {(2, 5): 95_000.0, (3, 7): 2_000.0}
    payslips = [
        {
            "pay_id": 100 * n + month,
            "employee_no": n,
            "net_salary": net,
            "total_earnings_2": net,
            "total_deduction": 0.0,
        }
        for (n, month), net in pay.items()
    ]
    employees = make_table_df(
        spark,
        "employees",
        [{"employee_no": n, "designation_id": 1} for n in range(20)] * 2,
    )
    overrides = [
        {"net_salary": 0.0},
        {"total_earnings_2": 0.0},
        {"total_deduction": None},
    ]
    invalid_rows = [{**payslips[29], **override} for override in overrides] * 9
    scores = anomalies.payslip_anomaly_scores(
        make_table_df(spark, "salary", payslips + invalid_rows), employees
    )
    assert scores.count() == len(payslips)
    assert_rows_equal(scores.where("needs_audit").select("pay_id"), [(205,), (307,)])


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    daily_hours_sql = """SELECT (project_code, work_day), sum(hours) FROM worked
        WHERE project_code IS NOT NULL AND work_day IS NOT NULL GROUP BY 1"""
    hours = dict(
        connect_duckdb(large_dir).sql(with_shared_ctes(daily_hours_sql)).fetchall()
    )
    start = max(day for _, day in hours) - timedelta(13)
    rows = queries.project_hours_forecast(spark, large_dir).collect()
    assert len(rows) == 14 * len({project for project, day in hours if day < start})
    assert [r.actual_hours for r in rows] == pytest.approx(
        [hours.get(r[:2], 0) for r in rows]
    )

    def predict_naive(project, day):
        return hours.get((project, start + timedelta((day - start).days % 7 - 7)), 0)

    naive_error = sum(abs(r.actual_hours - predict_naive(*r[:2])) for r in rows)
    assert sum(abs(r.actual_hours - r.forecast_hours) for r in rows) < naive_error


def test_forecast_uses_calendar_without_test_data_leakage(spark):
    days = [date(2022, 1, 4) + timedelta(n) for n in range(56)]
    holidays = {days[9], days[50]}
    base_hours = {
        day: 0.0 if day in holidays or day.isoweekday() == 7 else 8.0 for day in days
    }
    records = [
        {
            "employee_no": 1,
            "project_code": "7",
            "work_date": str(day),
            "hourly_time": str(hours * (1 + (day > days[41]))),
        }
        for day, hours in base_hours.items()
    ]
    actual = forecast.project_hours_forecast(
        make_table_df(spark, "attendance", records),
        make_table_df(spark, "employees", [{"employee_no": 1}]),
        make_table_df(
            spark, "holidays", [{"holiday_date": str(day)} for day in holidays]
        ),
    )
    assert_rows_equal(
        actual, [("7", day, 2 * base_hours[day], base_hours[day]) for day in days[42:]]
    )


def test_forecast_learns_holiday_effect_from_distant_history(spark):
    days = [date(2021, 1, 4) + timedelta(n) for n in range(430)]
    holidays = {days[10], days[425]}
    records = [
        {
            "employee_no": 1,
            "project_code": "7",
            "work_date": str(day),
            "hourly_time": "8",
        }
        for day in days
        if day not in holidays
    ]
    actual = forecast.project_hours_forecast(
        make_table_df(spark, "attendance", records),
        make_table_df(spark, "employees", [{"employee_no": 1}]),
        make_table_df(
            spark, "holidays", [{"holiday_date": str(day)} for day in holidays]
        ),
    )
    assert_rows_equal(
        actual, [("7", day, *[8.0 * (day not in holidays)] * 2) for day in days[-14:]]
    )
