"""Tests for streaming jobs with out-of-order input, crashes and restarts."""

import os
import time
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from crewbook.plans.attendance.summary import attendance_summary
from crewbook.plans.employees.demographics import (
    FEATURES,
    imputation_features,
    with_features,
)
from crewbook.plans.leave.records import leave_days
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.schemas import ATTENDANCE
from crewbook.sources.store import Table
from crewbook.streaming.attendance import landing_tables
from crewbook.streaming.catalog import STREAM_JOBS
from crewbook.streaming.pay import pay_alerts
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import make_timestamp, write_file
from tests.stops import crash_at_commit


@pytest.fixture
def follow(spark, messy, messy_dir, tmp_path):
    """Run a job over three input batches, crashing once before a commit and once after."""

    def run_job(name, stops=(False, True)):
        job = STREAM_JOBS[name]

        def write_batch(part):
            for table in job.feeds:
                write_file(
                    tmp_path / "feeds" / table / f"{part}.parquet",
                    table,
                    messy[table][part::3],
                )

        def run_stream():
            return job.run(
                spark,
                str(tmp_path / "feeds"),
                messy_dir,
                str(tmp_path),
                files_per_batch=1,
            )

        write_batch(0)
        run_stream()
        write_batch(1)
        write_batch(2)
        for after_commit in stops:
            with pytest.raises(
                StreamingQueryException, match="stopped"
            ), crash_at_commit(1, after_commit):
                run_stream()
        return run_stream()

    return run_job


@pytest.fixture(scope="module")
def records(messy):
    """Return attendance rows with parsed hours, parsed work date and any rejection reason."""
    employee_ids = {employee["employee_no"] for employee in messy["employees"]}
    parsed_rows = []
    for row in messy["attendance"]:
        hours = brute_force.number(row["hourly_time"])
        reason = (
            "unreadable"
            if hours is None
            else None if 0 <= hours <= 24 else "out_of_range"
        )
        reason = reason if row["employee_no"] in employee_ids else "unknown_employee"
        parsed_rows.append(
            {
                **row,
                "hours": hours,
                "day": brute_force.iso_date(row["work_date"]),
                "reason": reason,
            }
        )
    return parsed_rows


@pytest.fixture(scope="module")
def worked(records):
    return [
        row for row in records if not row["reason"] and row["day"] and row["hours"] > 0
    ]


@pytest.fixture(scope="module")
def updates(messy):
    valid_kinds = ("upsert", "delete")
    return [
        u
        for u in messy["employee_updates"]
        if u["employee_no"] is not None and u["change_kind"] in valid_kinds
    ]


def test_streaming_summary_matches_batch_summary(spark, messy_dir, follow):
    batch = attendance_summary(
        *read_tables(spark, messy_dir, "attendance", "employees")
    )
    assert_rows_equal(follow("attendance_summary"), batch)


def test_landing_writes_each_distinct_record_exactly_once(
    spark, follow, records, tmp_path
):
    raw_cols = ATTENDANCE.names[:-1]
    typed_cols = ["hours" if name == "hourly_time" else name for name in raw_cols]
    accepted = {
        tuple(map(r.get, raw_cols)): tuple(map(r.get, typed_cols))
        for r in records
        if not r["reason"]
    }
    assert_rows_equal(follow("attendance_landing"), accepted.values())
    rejected = {
        tuple(map(r.get, [*raw_cols, "reason"])) for r in records if r["reason"]
    }
    assert_rows_equal(landing_tables(spark, str(tmp_path))[1].read(), rejected)


def test_late_records_update_daily_aggregates(follow, records):
    groups = defaultdict(list)
    for row in records:
        if not row["reason"] and row["day"]:
            is_late = (row["received_at"].date() - row["day"]).days > 7
            groups[row["project_code"], row["day"]].append(
                (row["hours"] > 0, row["hours"] == 0, row["hours"], is_late)
            )
    assert_rows_equal(
        follow("project_daily_hours"),
        [(*key, *map(sum, zip(*rows))) for key, rows in groups.items()],
    )


def test_late_records_extend_and_merge_work_runs(follow, worked):
    hours = Counter()
    for row in worked:
        hours[row["employee_no"], row["day"]] += row["hours"]
    expected = []
    for employee, start_day in hours:
        run = [start_day]
        while (employee, run[-1] + timedelta(1)) in hours:
            run.append(run[-1] + timedelta(1))
        if len(run) >= 7 and (employee, start_day - timedelta(1)) not in hours:
            expected.append(
                (
                    employee,
                    start_day,
                    run[-1],
                    len(run),
                    sum(hours[employee, day] for day in run),
                )
            )
    assert len(expected) > 3
    assert_rows_equal(follow("work_runs"), expected)


def test_backdated_file_merges_work_runs_across_periods(spark, messy_dir, tmp_path):
    def make_date(n):
        return date(2022, 1, 1) + timedelta(n)

    def ingest(name, days, mtime):
        file = tmp_path / "attendance" / f"{name}.parquet"
        rows = [
            {"employee_no": 1, "work_date": str(make_date(n)), "hourly_time": "8"}
            for n in days
        ]
        write_file(file, "attendance", rows)
        os.utime(file, (mtime, mtime))
        return STREAM_JOBS["work_runs"].run(
            spark, str(tmp_path), messy_dir, str(tmp_path / "out")
        )

    # Day 15 starts a new period, so the preceding run falls in the previous period.
    split_runs = ingest("recent", set(range(200)) - {15}, time.time())
    assert_rows_equal(split_runs.select("run_days"), [(15,), (184,)])
    assert_rows_equal(
        ingest("late", [15], 1e9), [(1, make_date(0), make_date(199), 200, 1600.0)]
    )


def test_resuming_table_without_checkpoint_raises(spark, messy_dir, tmp_path):
    (tmp_path / "attendance").mkdir()
    Table(spark, str(tmp_path / "work_runs")).replace(spark.range(1), batch=3)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        STREAM_JOBS["work_runs"].run(spark, str(tmp_path), messy_dir, str(tmp_path))


def test_leave_conflict_is_emitted_once_in_any_arrival_order(
    spark, messy_dir, follow, worked
):
    full_days = leave_days(read_table(spark, messy_dir, "leaves")).where(
        "leave_type = 'Full Day'"
    )
    leave_keys = set(full_days.select("employee_no", "day").collect())
    work_rows = {
        (row["employee_no"], row["day"], row["attendance_id"]) for row in worked
    }
    assert_rows_equal(
        follow("leave_work_clashes"), [r for r in work_rows if r[:2] in leave_keys]
    )


def test_streaming_alerts_match_batch_alerts(spark, messy_dir, follow):
    batch = pay_alerts(*read_tables(spark, messy_dir, "salary", "employees"))
    assert batch.select("alert").distinct().count() == 3
    assert_rows_equal(follow("pay_gap_alerts", stops=()), batch)


def test_alerts_are_emitted_exactly_once_after_mid_batch_failure(
    spark, messy_dir, tmp_path
):
    def write_payslips(name, *payslips):
        columns = [
            "pay_id",
            "employee_no",
            "total_earnings_2",
            "total_deduction",
            "net_salary",
        ]
        rows = [
            {**dict(zip(columns, slip)), "received_at": make_timestamp(0)}
            for slip in payslips
        ]
        write_file(tmp_path / "salary" / name, "salary", rows)

    def run_stream():
        return STREAM_JOBS["pay_gap_alerts"].run(
            spark, str(tmp_path), messy_dir, str(tmp_path)
        )

    write_payslips("a", (1, 1, 5000.0, 500.0, 4500.0), (2, 1, 5000.0, 500.0, 5500.0))
    run_stream()
    write_payslips("b", (3, 1, 5000.0, 500.0, 5499.5), (4, 1, 5000.0, 500.0, 0.0))
    # Write a corrupt file to make the batch fail.
    (tmp_path / "salary" / "c").write_text("half an upload")
    with pytest.raises(StreamingQueryException):
        run_stream()
    write_payslips("c", (5, None, 10.0, 0.0, 7.5), (6, 1, 10.0, 0.0, None))
    assert_rows_equal(
        run_stream().select("pay_id", "alert", "difference"),
        [
            (2, "gap", 1000),
            (4, "no_net", 4500),
            (5, "unknown_employee", 2),
            (6, "no_net", None),
        ],
    )


def test_stale_update_does_not_overwrite_newer_state(follow, updates):
    latest = {}
    for u in sorted(updates, key=lambda u: (u["effective_at"], u["update_id"])):
        deleted = u["change_kind"] == "delete"
        fields = [
            None if deleted else u[name]
            for name in ("designation_id", "reporting_emp_1", "status")
        ]
        latest[u["employee_no"]] = (
            u["employee_no"],
            u["update_id"],
            u["effective_at"],
            deleted,
            *fields,
        )
    assert_rows_equal(follow("employee_state"), latest.values())


def test_incoming_updates_are_imputed_from_employee_master(
    spark, messy_dir, follow, updates
):
    employees, feed = read_tables(spark, messy_dir, "employees", "employee_updates")
    donors = [(row[0], row[1:]) for row in imputation_features(employees).collect()]
    vectors = {
        row[0]: row[1:]
        for row in with_features(feed).select("update_id", *FEATURES).collect()
    }
    expected = set()
    for u in (u for u in updates if u["change_kind"] == "upsert"):
        vector = vectors[u["update_id"]]
        married, year = (
            brute_force.impute_value(vector, donors, target, 10) for target in (1, 4)
        )
        status = "Married" if married else "Single"
        expected.add(
            (
                u["update_id"],
                u["employee_no"],
                round(year),
                status,
                None in (vector[1], vector[4]),
            )
        )
    assert_rows_equal(follow("update_imputation", stops=[True]), expected)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_empty_feed_returns_empty_result(spark, messy_dir, tmp_path, name):
    for table in STREAM_JOBS[name].feeds:
        (tmp_path / table).mkdir()
    assert (
        STREAM_JOBS[name]
        .run(spark, str(tmp_path), messy_dir, str(tmp_path / "out"))
        .isEmpty()
    )
