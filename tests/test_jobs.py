"""Tests for jobs that maintain tables: quarantining, crash recovery and idempotency."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewbook.cli import main
from crewbook.operators.columns import SchemaError
from crewbook.plans.attendance import corrections
from crewbook.plans.attendance.queries import attendance_shift_offsets
from crewbook.plans.attendance.uploads import UploadStore, audit_uploads
from crewbook.plans.catalog import discover_queries
from crewbook.plans.employees.changes import EmployeeMasterStore
from crewbook.plans.pay.publish import CleanPayStore, publish_numeric_payroll
from crewbook.plans.pay.summary import PayTotalsStore
from crewbook.plans.plain_sql import load_sql_statements
from crewbook.plans.profile.queries import employee_profile_refresh
from crewbook.plans.profile.table import ProfileStore
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.schemas import ATTENDANCE
from crewbook.sources.store import Table
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.costs import task_costs
from tests.stops import SimulatedCrash, crash_at_commit

SQL = load_sql_statements()


@pytest.fixture
def duck(messy_dir):
    return connect_duckdb(messy_dir)


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("employees", "religion_id"),
        ("attendance", "shift_end"),
        ("salary", "net_salary"),
        ("leaves", "apply_type"),
    ],
)
def test_profile_reports_missing_column(spark, messy_dir, tmp_path, table, column):
    inputs = {
        name: read_table(spark, messy_dir, name)
        for name in ("employees", "attendance", "salary", "leaves")
    }
    inputs[table] = inputs[table].drop(column)
    with pytest.raises(SchemaError, match=f"{table} lacks required columns: {column}"):
        ProfileStore(spark, str(tmp_path)).publish(**inputs)


def test_pay_totals_must_be_numeric(spark, messy_dir, tmp_path):
    salary, employees = read_tables(spark, messy_dir, "salary", "employees")
    with pytest.raises(SchemaError, match="non-numeric columns: net_salary"):
        CleanPayStore(spark, str(tmp_path)).publish(
            salary.withColumn("net_salary", F.lit("1")), employees
        )


def test_change_feed_merge_is_idempotent(spark, messy_dir, messy, tmp_path):
    store = EmployeeMasterStore(spark, str(tmp_path))
    tables = read_tables(spark, messy_dir, "employees", "employee_updates")
    store.merge(*tables)
    first_run_df = store.table.read()
    store.merge(*tables)
    assert_rows_equal(store.table.read(), first_run_df)
    rejected = {
        (
            u["update_id"],
            "no_employee_no" if u["employee_no"] is None else "unknown_change_kind",
        )
        for u in messy["employee_updates"]
        if u["employee_no"] is None or u["change_kind"] not in ("upsert", "delete")
    }
    assert_rows_equal(store.quarantine.read().select("update_id", "reason"), rejected)


def test_corrections_resume_after_crash(spark, messy_dir, duck, tmp_path):
    attendance = read_table(spark, messy_dir, "attendance")
    with pytest.raises(SimulatedCrash), crash_at_commit(3):
        corrections.merge_deliveries(attendance, str(tmp_path), loads=4)
    merged = corrections.merge_deliveries(attendance, str(tmp_path), loads=1)
    assert_matches_sql(merged, duck, SQL["attendance_correction_merge"])
    stored_df = spark.read.parquet(
        *corrections.get_deliveries_table(spark, str(tmp_path)).folders()
    )
    assert stored_df.count() == attendance.count()
    assert len(list(tmp_path.glob("*/commits/*.json"))) == 4


def test_rerun_ingests_late_arriving_rows(spark, messy_dir, duck, tmp_path):
    attendance, salary, employees = read_tables(
        spark, messy_dir, "attendance", "salary", "employees"
    )
    corrections.merge_deliveries(
        attendance.where("attendance_id % 3 = 0"), str(tmp_path)
    )
    merged = corrections.merge_deliveries(attendance, str(tmp_path))
    assert_matches_sql(merged, duck, SQL["attendance_correction_merge"])

    store = PayTotalsStore(spark, str(tmp_path))
    for batch_filter in ("pay_id % 3 = 0", "pay_id % 2 = 0", "pay_id % 2 != 0"):
        store.catch_up(salary.where(batch_filter), employees, batches=1)
    assert_matches_sql(store.read(), duck, SQL["salary_summary_refresh"])


def test_upsert_handles_replayed_and_out_of_order_batches(
    spark, messy_dir, duck, tmp_path
):
    attendance = read_table(spark, messy_dir, "attendance")
    table = corrections.get_deliveries_table(spark, str(tmp_path))
    for month in (3, 1, 2, 1):
        corrections.upsert_batch(
            table, attendance.where(F.month("received_at") == month)
        )
    merged = corrections.latest_deliveries(table.read())
    assert_matches_sql(merged, duck, SQL["attendance_correction_merge"])


def test_only_corrected_records_are_shuffled(strained, tmp_path):
    deliveries = strained.range(5010, numPartitions=2).selectExpr(
        "id % 5000 AS attendance_id",
        "id AS employee_no",
        *(f"string(id) AS {name}" for name in ATTENDANCE.names[2:-1]),
        "timestamp_seconds(id) AS received_at",
    )
    with task_costs(strained) as metrics:
        merged = corrections.merge_deliveries(deliveries, str(tmp_path)).collect()
    # Each ID is shuffled once to detect duplicates.
    assert metrics["shuffled"] < 5500
    assert sorted(record.employee_no for record in merged) == list(range(10, 5010))
    assert sum(record.first_received_at < record.received_at for record in merged) == 10


def test_pay_totals_do_not_double_count_batches(spark, messy_dir, duck, tmp_path):
    tables = read_tables(spark, messy_dir, "salary", "employees")
    with pytest.raises(SimulatedCrash), crash_at_commit(3):
        PayTotalsStore(spark, str(tmp_path)).catch_up(*tables, batches=5)
    store = PayTotalsStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="unfinished load 2"):
        store.catch_up(tables[0].limit(0), tables[1])
    store.catch_up(*tables, batches=2)
    store.catch_up(*tables)
    assert_matches_sql(store.read(), duck, SQL["salary_summary_refresh"])


def test_republishing_month_overwrites_only_its_partition(spark, messy_dir, tmp_path):
    salary, employees = read_tables(spark, messy_dir, "salary", "employees")
    store = CleanPayStore(spark, str(tmp_path))
    store.publish(salary, employees)
    other_partitions = [
        path for path in store.kept.folders() if not path.endswith("pay_month=2022-01")
    ]
    assert len(other_partitions) == len(store.kept.folders()) - 1
    reasons = store.quarantine.read().select("reason").distinct()
    assert_rows_equal(reasons, zip(["gap", "no_pay", "unknown_employee"]))

    store.publish(salary, employees.limit(0), months=["2022-01"])
    assert store.kept.folders() == other_partitions
    stored_df = (
        store.kept.read()
        .select("pay_id")
        .union(store.quarantine.read().select("pay_id"))
    )
    assert_rows_equal(stored_df, salary.select("pay_id"))


def test_numeric_text_columns_are_published_as_numbers(
    spark, messy_dir, messy, tmp_path
):
    publish_numeric_payroll(read_table(spark, messy_dir, "salary"), str(tmp_path))
    stored_df = Table(spark, str(tmp_path / "numeric_payroll")).read()
    assert not {"pay_month", "day_wage", "pay_note"} & set(stored_df.columns)
    expected = [
        (row["pay_id"], {"1": 1, " 2 ": 2}.get(row["pay_grade"]))
        for row in messy["salary"]
    ]
    assert_rows_equal(stored_df.select("pay_id", "pay_grade"), expected)


def test_shift_offsets_are_stored_in_employee_order(strained, messy_dir, tmp_path):
    attendance_shift_offsets(strained, messy_dir, str(tmp_path))
    (folder,) = Table(strained, str(tmp_path / "shift_offsets")).folders()
    files = sorted(Path(folder).glob("*.parquet"))
    emp_nos = [
        n
        for file in files
        for n in pq.ParquetFile(file).read()["employee_no"].to_pylist()
    ]
    assert len(files) > 1 and emp_nos == sorted(emp_nos)


def test_uploads_are_ingested_once_and_rejects_quarantined(
    spark, messy_dir, messy, tmp_path
):
    files = read_table(spark, messy_dir, "attendance_files")
    UploadStore(spark, str(tmp_path)).ingest(files.where("file_id < 30"))
    with pytest.raises(SimulatedCrash), crash_at_commit(1):
        UploadStore(spark, str(tmp_path)).ingest(files)
    store = UploadStore(spark, str(tmp_path))
    store.ingest(files)
    store.ingest(files)

    accepted, rejected = [], []
    for file in messy["attendance_files"]:
        file_status, _, lines = brute_force.read_sheet(file["csv_text"])
        if file_status != "accepted":
            rejected.append((file["file_id"], None, file["csv_text"], file_status))
        for line_no, line, line_status, record in lines:
            if line_status == "accepted":
                accepted.append((file["file_id"], line_no, *record))
            elif line_status:
                rejected.append((file["file_id"], line_no, line, line_status))
    assert {row[3] for row in rejected} == {"empty", "bad_header", "ragged", "bad_key"}
    assert any(isinstance(row[5], date) for row in accepted)
    assert_rows_equal(store.accepted(), accepted)
    assert_rows_equal(store.quarantined(), rejected)


def test_upload_audit(spark, messy_dir, messy):
    expected, first_id_by_content = [], {}
    for file in messy["attendance_files"]:
        file_status, missing, lines = brute_force.read_sheet(file["csv_text"])
        line_statuses = [line[2] for line in lines]
        counts = [
            len(lines),
            *map(line_statuses.count, ("ragged", "bad_key", "accepted")),
        ]
        duplicate_of = (
            None
            if file_status == "empty"
            else first_id_by_content.get(file["csv_text"])
        )
        expected.append(
            (
                file["file_id"],
                file_status,
                ",".join(missing) or None,
                *counts,
                duplicate_of,
            )
        )
        first_id_by_content.setdefault(file["csv_text"], file["file_id"])
    assert_rows_equal(
        audit_uploads(read_table(spark, messy_dir, "attendance_files")), expected
    )


def test_cli_lists_and_runs_queries(spark, messy_dir, duck, tmp_path, capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"run {name} " in listing for name in discover_queries())
    for name in ("salary_summary", "employee_history"):
        main(["run", name, "--data", messy_dir, "--out", str(tmp_path)])
        assert_matches_sql(Table(spark, str(tmp_path / name)).read(), duck, SQL[name])
