"""Tests for training snapshots: point-in-time correctness and monthly backfills."""

from pyspark.sql import functions as F

from crewbook.cli import main
from crewbook.plans.profile.queries import attrition_training_snapshots
from crewbook.plans.profile.snapshots import SnapshotStore
from tests.compare import assert_rows_equal
from tests.rows import make_timestamp, write_tables

EMPLOYEES = [
    {"employee_no": 1, "date_joined": "12/31/2021", "date_resigned": "5/1/2022"},
    {"employee_no": 2, "date_joined": "3/1/2022", "status": "Active"},
]


def record(attendance_id, employee_no, hours, day):
    values = attendance_id, employee_no, hours, make_timestamp(day)
    return dict(
        zip(("attendance_id", "employee_no", "hourly_time", "received_at"), values)
    )


# No attendance records arrive in April, and June is after the last hire or resignation.
ATTENDANCE = [
    record(1, 1, "8", 3),
    record(2, 1, "0", 4),
    record(2, 1, "4", 30.99),
    record(2, 1, "junk", 31),
    record(1, 2, "6.00499999999999999999", 70),
    record(3, 1, "1", 125),
    record(4, 2, "1", 160),
]
SALARY = [
    {
        "pay_id": 1,
        "employee_no": 1,
        "net_salary": 100.0,
        "received_at": make_timestamp(31),
    },
    {
        "pay_id": 2,
        "employee_no": 1,
        "net_salary": 301.0,
        "received_at": make_timestamp(100),
    },
]
LEAVES = [
    {"employee_no": 1, "leave_date": "1/5/2022", "applied_date": "2022-02-28 23:59"}
]


def test_monthly_snapshots_are_point_in_time_correct(strained, tmp_path):
    data_dir = write_tables(
        tmp_path,
        employees=EMPLOYEES,
        attendance=ATTENDANCE,
        salary=SALARY,
        leaves=LEAVES,
    )
    columns = [
        "tenure_days",
        "average_work_time",
        "average_salary",
        "anual_count",
        "left_in_month",
    ]
    snapshots = attrition_training_snapshots(strained, data_dir)
    assert_rows_equal(
        snapshots.select("snapshot_month", "employee_no", *columns),
        [
            ("2022-01", 1, 1, None, None, None, False),
            ("2022-02", 1, 32, 6.0, None, None, False),
            ("2022-03", 1, 60, 8.0, 100, 0, False),
            ("2022-05", 1, 121, None, 200, 0, True),
            ("2022-05", 2, 61, 6.0, None, None, False),
        ],
    )


def test_backfill_overwrites_only_target_month(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    tables = {"employees": EMPLOYEES, "attendance": ATTENDANCE}
    initial_dir = write_tables(tmp_path / "before", **tables)
    updated_dir = write_tables(tmp_path / "after", **tables, salary=SALARY)
    attrition_training_snapshots(spark, initial_dir, output_dir)
    table = SnapshotStore(spark, output_dir).table
    folders = set(table.folders())
    main(
        ["backfill", "--months", "2022-03", "--data", updated_dir, "--out", output_dir]
    )
    assert [folder.rpartition("=")[2] for folder in folders - set(table.folders())] == [
        "2022-03"
    ]
    salaries = table.read().groupBy("snapshot_month").agg(F.max("average_salary"))
    assert_rows_equal(
        salaries,
        [("2022-01", None), ("2022-02", None), ("2022-03", 100), ("2022-05", None)],
    )
