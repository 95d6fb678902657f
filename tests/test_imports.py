"""Tests for importing and reimporting full CSV exports. All people and amounts are synthetic."""

import csv
import math
import random
from collections import Counter
from datetime import datetime
from functools import reduce
from operator import or_

import pytest
from pyspark.sql import functions as F

from crewbook.cli import main
from crewbook.functions.text import MISSING_TOKENS
from crewbook.operators import copies
from crewbook.operators.columns import SchemaError
from crewbook.plans.pay.imports import PayrollImportStore
from crewbook.plans.pay.queries import salary_summary_refresh
from crewbook.plans.pay.summary import salary_summary
from crewbook.sources.csv_records import MalformedCsvError
from crewbook.sources.exports import (
    EXPORT_TABLES,
    QUARANTINE,
    LossyImportError,
    audit_exports,
    import_exports,
)
from crewbook.sources.inputs import publish_tables, read_table, read_tables, table_paths
from crewbook.sources.schemas import SCHEMAS
from crewbook.sources.store import Table
from tests.compare import assert_rows_equal
from tests.costs import task_costs
from tests.rows import make_table_df, make_timestamp, write_file
from tests.stops import SimulatedCrash, crash_at_commit

EXPORTED_COLS = [
    name for name in SCHEMAS["salary"].names if name not in ("pay_id", "received_at")
]


def write_csv(path, columns, rows, seed=0):
    """Write a CSV with shuffled columns and rows and mixed line endings.

    A single-column file has no header, and all of its values are quoted.
    """
    rng = random.Random(seed)
    columns = rng.sample(columns, len(columns))
    records = [
        [row.get(name) for name in columns] for row in rng.sample(rows, len(rows))
    ]
    with open(path, "w", newline="", encoding="utf-8") as file:
        for record in [columns, *records] if len(columns) > 1 else records:
            values = [
                v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in record
            ]
            quoting = csv.QUOTE_ALL if len(columns) == 1 else csv.QUOTE_MINIMAL
            line_ending = rng.choice(["\n", "\r\n"])
            csv.writer(file, lineterminator=line_ending, quoting=quoting).writerow(
                values
            )
    return str(path)


def expected_loaded_value(value):
    is_missing = value in MISSING_TOKENS or (
        isinstance(value, float) and not math.isfinite(value)
    )
    return None if is_missing else value


@pytest.fixture
def exports(messy, tmp_path):
    (tmp_path / "in").mkdir()
    for table in EXPORT_TABLES:
        write_csv(tmp_path / "in" / f"{table}.csv", SCHEMAS[table].names, messy[table])
    return tmp_path / "in"


def test_import_preserves_values_and_computes_control_totals(
    strained, messy, exports, tmp_path
):
    totals = import_exports(strained, str(exports), str(tmp_path)).collect()
    measures = {
        "string": len,
        "timestamp": datetime.timestamp,
        "bigint": int,
        "double": float,
    }
    for table, stored_df in zip(
        EXPORT_TABLES, read_tables(strained, str(tmp_path), *EXPORT_TABLES)
    ):
        types = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
        columns = {
            name: [expected_loaded_value(row.get(name)) for row in messy[table]]
            for name in types
        }
        if table == "salary":
            types["pay_grade"] = "double"
            columns["pay_grade"] = [
                grade and float(grade) for grade in columns["pay_grade"]
            ]
        assert stored_df.dtypes == list(types.items())
        assert_rows_equal(stored_df, list(zip(*columns.values())))
        expected = [
            (table, name, types[name], len(values), values.count(None))
            + (
                float(
                    sum(
                        measures[types[name]](value)
                        for value in values
                        if value is not None
                    )
                ),
            )
            for name, values in columns.items()
        ]
        assert_rows_equal(
            [tuple(row) for row in totals if row.source_table == table], expected
        )


@pytest.mark.parametrize(
    ("table", "addition", "fault"),
    [
        (
            "holidays",
            '"2022-05-01","extra"\n',
            "holidays.csv has a record that doesn't have 1",
        ),
        ("leaves", "1,2022-05-01\r\n", "leaves.csv has a record that doesn't have 6"),
        ("salary", '1,"never closed\n', "salary.csv has a quote that is not closed"),
    ],
)
def test_malformed_file_is_reported_before_writing(
    spark, exports, table, addition, fault
):
    with open(exports / f"{table}.csv", "a", newline="") as file:
        file.write(addition)
    with pytest.raises(MalformedCsvError, match=fault):
        import_exports(spark, str(exports), str(exports / "out"))
    assert not (exports / "out").exists()


@pytest.mark.parametrize("quarantine", [False, True])
def test_valid_export_is_scanned_once_to_validate_and_once_to_load(
    spark, tmp_path, quarantine
):
    records = [
        {"attendance_id": n // 2, "project_code": [None, "a,b"][n % 2]}
        for n in range(2000)
    ]
    for table in EXPORT_TABLES:
        rows = records if table == "attendance" else []
        write_csv(tmp_path / f"{table}.csv", SCHEMAS[table].names, rows)
    with task_costs(spark) as metrics:
        import_exports(
            spark, str(tmp_path), str(tmp_path / "out"), quarantine=quarantine
        )
    assert metrics["read"] < 2.1 * len(records)
    stored_df = read_table(spark, str(tmp_path / "out"), "attendance")
    assert_rows_equal(
        stored_df.select(*records[0]), [tuple(row.values()) for row in records]
    )


def test_missing_file_or_column_is_reported_before_writing(spark, messy, exports):
    with pytest.raises(FileNotFoundError, match="employees.csv"):
        import_exports(spark, str(exports.parent), str(exports / "out"))
    write_csv(exports / "leaves.csv", SCHEMAS["leaves"].names[:-1], messy["leaves"])
    with pytest.raises(SchemaError, match="leaves.csv lacks required columns: Remarks"):
        import_exports(spark, str(exports), str(exports / "out"))
    assert not (exports / "out").exists()


def test_rerun_overwrites_tables_and_quarantine(spark, messy, exports, tmp_path):
    command = ["import", "--input", str(exports), "--out", str(tmp_path)]
    with open(exports / "leaves.csv", "a", newline="") as file:
        file.write('short\r\n1,2,3,4,5,"six\nlines",7\n')
    main([*command, "--quarantine"])
    leaves, quarantine_df = read_tables(spark, str(tmp_path), "leaves", QUARANTINE)
    assert leaves.count() == len(messy["leaves"])
    malformed_rows = [("short", 1, "leaves"), ('1,2,3,4,5,"six\nlines",7', 7, "leaves")]
    assert_rows_equal(quarantine_df.drop("file"), malformed_rows)

    write_csv(exports / "leaves.csv", SCHEMAS["leaves"].names, messy["leaves"][:9])
    main(command)
    assert [
        t.count() for t in read_tables(spark, str(tmp_path), "leaves", QUARANTINE)
    ] == [9, 0]
    totals = Table(spark, f"{tmp_path}/control_totals").read()
    assert_rows_equal(
        totals.where("column_name = 'remarks'").select("row_count"), [(9,)]
    )


def test_lossy_export_is_audited_and_rejected(spark, tmp_path, capsys):
    exports = tmp_path
    input_dir = str(tmp_path)
    data_dir = str(tmp_path / "data")
    payslips = [
        {"employee_no": n, "net_salary": 1000.0 + n, "pay_grade": "3"}
        for n in range(10)
    ]
    leaves = [{"employee_no": n} for n in range(10)]
    stored_rows = [
        row | {"pay_id": n, "received_at": make_timestamp(n)}
        for n, row in enumerate(payslips)
    ]
    write_file(tmp_path / "data" / "salary.parquet", "salary", stored_rows)
    write_file(tmp_path / "data" / "leaves.parquet", "leaves", leaves)
    for table in EXPORT_TABLES:
        write_csv(exports / f"{table}.csv", SCHEMAS[table].names, [])
    write_csv(
        exports / "employees.csv", SCHEMAS["employees"].names, [{"employee_no": 1}]
    )
    original_paths = table_paths(spark, data_dir, *EXPORT_TABLES)

    # Add a thousands separator to three amounts and truncate the leaves file.
    reformatted = [
        row | {"net_salary": f"{row['net_salary']:,}"} for row in payslips[:3]
    ]
    write_csv(exports / "salary.csv", EXPORTED_COLS, reformatted + payslips[3:], seed=1)
    write_csv(exports / "leaves.csv", SCHEMAS["leaves"].names, leaves[:6])
    with open(exports / "leaves.csv", "a") as file:
        file.write("6,2022")

    main(
        [
            "audit-import",
            "--input",
            input_dir,
            "--data",
            data_dir,
            "--out",
            str(tmp_path),
        ]
    )
    audit = Table(spark, f"{tmp_path}/import_audit").read().where("removed + added > 0")
    assert_rows_equal(
        audit.where("source_table = 'salary' OR column_name = '*'"),
        [
            ("employees", "*", 0, 0, 1, 0, None),
            ("leaves", "*", 6, 4, 0, 1, "6,2022"),
            ("salary", "*", 7, 3, 3, 0, None),
            ("salary", "net_salary", 7, 3, 3, 3, "1,000.0"),
        ],
    )

    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "import",
                "--input",
                input_dir,
                "--out",
                data_dir,
                "--quarantine",
                "--most-lost",
                "0.3",
            ]
        )
    assert isinstance(exc_info.value.__context__, LossyImportError)
    assert capsys.readouterr().err.endswith(
        "crewbook: leaves.csv lacks 4 of the 10 stored rows\n"
    )
    assert table_paths(spark, data_dir, *EXPORT_TABLES) == original_paths

    import_exports(spark, input_dir, data_dir, quarantine=True, most_lost=0.4)
    assert read_table(spark, data_dir, "leaves").count() == 6


def test_loss_threshold_must_be_fraction_not_percentage(spark, exports):
    with pytest.raises(ValueError, match="from 0 to 1"):
        import_exports(spark, str(exports), str(exports / "out"), most_lost=5)


def test_publish_tables_is_atomic(spark, tmp_path):
    data_dir = str(tmp_path)
    spark.range(1).write.parquet(f"{data_dir}/c.parquet")
    publish_tables(data_dir, {"a": spark.range(2), "b": spark.range(3)})
    failing_df = spark.range(9).where("assert_true(id < 5, 'stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        publish_tables(data_dir, {"a": spark.range(7), "b": failing_df})
    assert len(list(tmp_path.glob("releases/*"))) == 1
    with pytest.raises(SimulatedCrash), crash_at_commit(1):
        publish_tables(data_dir, {"a": spark.range(7), "b": spark.range(8)})
    assert [table.count() for table in read_tables(spark, data_dir, *"abc")] == [
        2,
        3,
        1,
    ]
    publish_tables(data_dir, {"b": spark.range(4), "c": spark.range(5)})
    paths = table_paths(spark, data_dir, *"abc")
    assert [spark.read.parquet(path).count() for path in paths] == [2, 4, 5]


def test_reimported_payslip_is_not_double_counted(spark, exports, tmp_path):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")

    def import_and_refresh(amounts):
        payslips = [{"employee_no": 1, "net_salary": amount} for amount in amounts]
        write_csv(
            exports / "salary.csv", EXPORTED_COLS[:5], payslips, seed=len(amounts)
        )
        import_exports(spark, str(exports), data_dir)
        return salary_summary_refresh(spark, data_dir, out_dir).select(
            "pay_rows", "average_salary"
        )

    assert_rows_equal(import_and_refresh([1000]), [(1, 1000)])
    # Commit 3 is the first write to the totals table, after the import and ledger commits.
    with pytest.raises(SimulatedCrash), crash_at_commit(3):
        import_and_refresh([1000, 4000])
    assert_rows_equal(import_and_refresh([1000, 4000]), [(2, 2500)])
    assert_rows_equal(import_and_refresh([1000, 4000, 1000]), [(3, 2000)])


def test_skewed_duplicates_are_numbered_across_partitions(strained, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BUNDLE", 7)
    df = strained.range(103).selectExpr("if(id < 3, id, NULL) AS content")
    numbered = copies.number_duplicates(
        df, "copy", stored=df.where("content IS NULL").limit(10)
    )
    assert_rows_equal(
        numbered, [(0, 1), (1, 1), (2, 1), *((None, n) for n in range(11, 101))]
    )
    assert (
        numbered.where("content IS NULL")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.fixture
def payrolls(messy, tmp_path):
    """Return paths to three overlapping exports and each record's expected count after merging."""
    payslips = messy["salary"] + messy["salary"][:30] * 3
    samples = [random.Random(seed).sample(payslips, 300) for seed in range(3)]
    paths = [
        write_csv(tmp_path / f"{n}.csv", EXPORTED_COLS, rows, n)
        for n, rows in enumerate(samples)
    ]
    counts = (
        Counter(
            tuple(expected_loaded_value(r.get(name)) for name in EXPORTED_COLS)
            for r in s
        )
        for s in samples
    )
    return paths, reduce(or_, counts)


def assert_merged(store, expected, employees):
    assert (
        Counter(map(tuple, store.payslips.read().select(EXPORTED_COLS).collect()))
        == expected
    )
    payslips = [dict(zip(EXPORTED_COLS, record)) for record in expected.elements()]
    salary = make_table_df(employees.sparkSession, "salary", payslips)
    means = dict(salary_summary(salary, employees).collect())
    counts, distinct_counts = (
        Counter(r[0] for r in rows) for rows in (expected.elements(), expected)
    )
    expected_rows = [
        (emp_no, counts[emp_no], distinct_counts[emp_no], means.get(emp_no))
        for emp_no in counts
    ]
    assert_rows_equal(store.averages(employees), expected_rows)


def test_merge_deduplicates_across_overlapping_exports(
    strained, messy_dir, payrolls, tmp_path
):
    paths, expected = payrolls
    store = PayrollImportStore(strained, str(tmp_path / "out"))
    for path in [*paths[::-1], paths[1]]:
        store.merge(path)
    assert_merged(store, expected, read_table(strained, messy_dir, "employees"))
    assert store.payslips.read().where("import_no = 4").isEmpty()


@pytest.mark.parametrize("commit", [1, 2])
def test_merge_is_exactly_once_after_crash(
    spark, messy_dir, payrolls, tmp_path, commit
):
    paths, expected = payrolls
    out_dir = str(tmp_path / "out")
    PayrollImportStore(spark, out_dir).merge(paths[0])
    with pytest.raises(SimulatedCrash), crash_at_commit(commit):
        PayrollImportStore(spark, out_dir).merge(paths[1])
    for path in (paths[2], paths[1]):
        main(["merge-payroll", "--csv", path, "--data", messy_dir, "--out", out_dir])
    store = PayrollImportStore(spark, out_dir)
    employees = read_table(spark, messy_dir, "employees")
    assert_merged(store, expected, employees)
    assert_rows_equal(
        Table(spark, f"{out_dir}/average_pay").read(), store.averages(employees)
    )


def test_merge_rejects_schema_mismatch(spark, messy, tmp_path):
    store = PayrollImportStore(spark, str(tmp_path / "out"))

    def merge_without(excluded_cols):
        columns = [name for name in EXPORTED_COLS if name not in excluded_cols]
        store.merge(write_csv(tmp_path / "pay.csv", columns, messy["salary"][:5]))

    with pytest.raises(SchemaError, match="pay.csv lacks required columns: Net Salary"):
        merge_without(["net_salary"])
    assert not (tmp_path / "out").exists()
    merge_without(["pay_note"])
    for excluded_cols, reported_col in [
        (["pay_note", "back_pay"], "back_pay"),
        ([], "pay_note"),
    ]:
        with pytest.raises(SchemaError, match=reported_col):
            merge_without(excluded_cols)
    assert store.payslips.last_batch() == 1
