"""Tests for reading and writing CSV files. All people and remarks are synthetic."""

import csv
import logging
import random
from datetime import date
from pathlib import Path

import pytest

from crewbook.cli import main
from crewbook.functions.text import MISSING_TOKENS
from crewbook.operators.columns import SchemaError
from crewbook.plans.leave.holidays import load_holiday_list
from crewbook.plans.leave.records import load_leave_export
from crewbook.plans.profile.export import export_profile
from crewbook.plans.profile.queries import employee_profile_table
from crewbook.sources.csv_files import csv_sink, read_export, read_published_csv
from crewbook.sources.csv_records import MalformedCsvError, read_fields, read_records
from crewbook.sources.inputs import read_table
from crewbook.sources.schemas import SCHEMAS
from tests.compare import assert_rows_equal
from tests.costs import task_costs
from tests.messy import REMARKS
from tests.rows import make_df

# These rows cover boundary cases: 0 and 24 hours, a pay discrepancy of 1000, lags of 0 and 600
# days, each status rule, and means that are exact rounding ties.
EXPORTS = {
    "employees": r"""
Employee_No,Title,Gender,Marital_Status,Year_of_Birth,Date_Joined,Date_Resigned,Inactive_Date,Status
1,Ms,Male,Married,1980,1/5/2015,3/1/2020,3/1/2020,Active
2,Mr,Female,Single,1995,2/6/2018,0000-00-00,6/30/2021,Inactive
3,Single,Female,Single,1990,3/7/2019,7/15/2022,0000-00-00,Inactive
4,Mr,Male,,1981,4/8/2016,0000-00-00,0000-00-00,Inactive
5,Married,Female,Single,'0000',5/9/2017,\N,0000-00-00,Inactive
""",
    "attendance": r"""
Employee_No,project_code,Hourly_Time,in_time,out_time,Shift_Start,Shift_End
1,10,8.5,08:30:00,17:00:00,08:00:00,17:00:00
1,11,8.0,07:45:00,15:45:00,08:00:00,17:00:00
1,N/A,0,00:00:00,00:00:00,08:00:00,17:00:00
1,13,25,08:00:00,17:00:00,08:00:00,17:00:00
2.0,10,24,08:07:30,01:00:00,08:00:00,17:00:00
2,14,-1,08:00:00,17:00:00,08:00:00,17:00:00
2,15,\N,08:00:00,17:00:00,08:00:00,17:00:00
3,10,0,00:00:00,00:00:00,08:00:00,17:00:00
99,10,8,08:00:00,17:00:00,08:00:00,17:00:00
""",
    "salary": """
Employee_No,Total Earnings_2,Net Salary,Total Deduction
1,50000,45000,5000
1,50000,45999.5,5000
1,50000,46000,5000
2,30000,0,2000
2,0,0,0
3,0,7000,0
4,0,0,500
99,1000,1000,0
""",
    "leaves": r"""
Employee_No,leave_date,Applied Date,Type,apply_type,Remarks
1,2022-01-10,2022-01-11 09:00:00,Half Day,Anual,Errand
1,2022-01-10,2022-01-10 23:59:00,Full Day,Casual,Cold
1,2022-01-10,2022-01-03 09:00:00,Full Day,Anual,\N
2,2021-01-01,2022-08-24 09:00:00,Full Day,Casual,
2,2021-01-01,2022-08-25 09:00:00,Full Day,Casual,-
2,3/1/2022,3/5/2022,Full Day,Annual,Not listed
""",
}
UNREAD_COLUMNS = {
    "employees": "Employee_Code,Name,Religion_ID,Designation_ID,Reporting_emp_1,Reporting_emp_2,",
    "attendance": "id,date,out_date,",
    "salary": "OT 1.5,",
    "leaves": "",
}
PROFILE_CSV = r"""
1,Mr,Male,Married,1980,1/5/2015,\N,\N,Active,8.25,0.12,0.62,"{10, 11, nan}",1,45499
2,Mr,Female,Single,1995,2/6/2018,6/30/2021,6/30/2021,Inactive,24.0,0.12,16.0,{10},0,30000
3,Miss,Female,Single,1990,3/7/2019,7/15/2022,7/15/2022,Inactive,NA,NA,NA,NA,NA,7000
4,Mr,Male,Married,1981,4/8/2016,\N,\N,Active,NA,NA,NA,NA,NA,NA
5,Ms,Female,Single,1986,5/9/2017,\N,\N,Inactive,NA,NA,NA,NA,NA,NA
""".strip().splitlines()


@pytest.fixture
def exports(tmp_path) -> Path:
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    for table, content in EXPORTS.items():
        lines = [UNREAD_COLUMNS[table] + line for line in content.strip().splitlines()]
        (export_dir / f"{table}.csv").write_text("\n".join(lines))
    (export_dir / "holidays.csv").write_text(
        '"2022-01-02"\n"0000-00-00"\n"2022-01-03"\n"2022-01-03"\n'
    )
    return export_dir


def read_published_lines(path) -> list[str]:
    parts = [part.read_text().splitlines() for part in path.glob("current/*.csv")]
    assert all(part[0].startswith("employee_no,title,") for part in parts)
    return sorted(line for part in parts for line in part[1:])


def test_export_end_to_end(spark, exports, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "crewbook"):
        main(
            ["export", "--input", str(exports), "--out", str(tmp_path), "--with-leave"]
        )
    completed_stages = {
        m.split()[0] for m in caplog.messages if m.endswith("stage complete")
    }
    assert completed_stages == {"attendance", "salary", "leave", "employee"}
    leave_counts = [",1,0,1,0", ",0,2,0,1", *[",NA,NA,NA,NA"] * 3]
    output_dir = tmp_path / "employee_profile_csv"
    assert read_published_lines(output_dir) == [
        a + b for a, b in zip(PROFILE_CSV, leave_counts)
    ]

    profile_df = export_profile(spark, str(exports), str(tmp_path))
    assert read_published_lines(output_dir) == PROFILE_CSV
    assert_rows_equal(
        profile_df, [(int(row[0]), *row[1:]) for row in csv.reader(PROFILE_CSV)]
    )


def test_export_with_extra_columns_and_export_headers(spark, exports, tmp_path):
    header, *lines = (exports / "employees.csv").read_text().splitlines()
    lines_with_grade = [f"{header},Grade 1.5", *(f"{line},07" for line in lines)]
    (exports / "employees.csv").write_text("\n".join(lines_with_grade))
    options = {"keep": ["Grade 1.5"], "export_headers": True}
    profile_df = export_profile(spark, str(exports), str(tmp_path), **options)
    assert ",".join(profile_df.columns) == (
        f"{EXPORTS['employees'].split()[0]},Grade 1.5,Average_work_Time,Average_late_hours,"
        "Average_leave_early_hours,Project_Codes,absent count,Average Salary"
    )
    assert_rows_equal(
        profile_df,
        [(int(r[0]), *r[1:9], "07", *r[9:]) for r in csv.reader(PROFILE_CSV)],
    )


def test_missing_file_or_column_raises_before_writing(spark, exports, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(FileNotFoundError, match="employees.csv"):
        export_profile(spark, str(tmp_path), str(output_dir))
    (exports / "leaves.csv").write_text(
        "Employee_No,leave_date,Type,apply_type,Remarks\n"
    )
    with pytest.raises(
        SchemaError, match="leaves.csv lacks required columns: Applied Date"
    ):
        export_profile(spark, str(exports), str(output_dir))
    assert not output_dir.exists()


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_load_leave_export_preserves_free_text(spark, tmp_path, line_end, encoding):
    with open(tmp_path / "leaves.csv", "w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(
            [
                "Remarks",
                "Applied Date",
                "Type",
                "apply_type",
                "leave_date",
                "Employee_No",
            ]
        )
        writer.writerows(
            [text, " 1/2/2022 9:00", "NA", "\\N", "2022-02-30", n]
            for n, text in enumerate(REMARKS)
        )
    expected = [
        (
            n,
            None,
            date(2022, 1, 2),
            None,
            "\\N",
            None if text in MISSING_TOKENS else text,
        )
        for n, text in enumerate(REMARKS)
    ]
    assert_rows_equal(
        load_leave_export(spark, str(tmp_path / "leaves.csv"), str(tmp_path)), expected
    )


@pytest.fixture(scope="module")
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    return session


@pytest.mark.parametrize("breaks", [[], ["\n", "\r\n", "\n\n"]])
def test_reads_all_records_across_file_splits(small_splits, tmp_path, breaks):
    rng = random.Random(2)
    fragments = ["x", " ", ",", '"', "\r", "é", *breaks]
    rows = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(4))) for _ in "ab")
        for _ in range(900)
    ]
    rows[400] = "long", "".join(["line", *breaks] * 500)
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in row) for row in rows
    ]
    lines[::50], rows[::50] = ['5" pipe,bare'] * 18, [('5" pipe', "bare")] * 18
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\n  \n"]) for line in ["a,b", *lines]
    )
    (tmp_path / "file.csv").write_bytes(text.encode("utf-8-sig"))
    assert small_splits.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
    assert_rows_equal(read_fields(small_splits, str(tmp_path)), rows)


@pytest.mark.parametrize("later_line", ["2,plain", '2,"quoted"'])
def test_unclosed_quote_raises(small_splits, tmp_path, later_line):
    (tmp_path / "broken.csv").write_text(
        "\n".join(["a,b", '1,"oops', *[later_line] * 200])
    )
    with pytest.raises(
        MalformedCsvError, match="broken.csv has a quote that is not closed"
    ):
        read_fields(small_splits, str(tmp_path))


def test_multiline_records_need_only_one_extra_scan(spark, tmp_path):
    rows = [(str(n // 2), "two\nlines" if n % 100 == 0 else "") for n in range(1000)]
    (tmp_path / "file.csv").write_text(
        "\n".join(["a,b", *(f'{a},"{b}"' for a, b in rows)])
    )
    with task_costs(spark) as metrics:
        actual = read_fields(spark, str(tmp_path)).collect()
    assert metrics["read"] < 3.1 * len(rows)
    assert_rows_equal([tuple(row) for row in actual], rows)


def test_blank_splits_preserve_header_and_quote_state(small_splits, tmp_path):
    newlines = "\n" * 2000
    (tmp_path / "file.csv").write_text(
        f'{newlines}a,b\n1,"x{newlines}y"\n,\n,\n{newlines}'
    )
    (tmp_path / "blank.csv").write_text(newlines)
    (tmp_path / "empty.csv").write_text("")
    records = read_records(small_splits, str(tmp_path), check_widths=True)
    assert records.names == ["a", "b"] and records.known_to_fit
    assert_rows_equal(records.fitting(), [("1", f"x{newlines}y"), ("", ""), ("", "")])


@pytest.mark.parametrize("lines_between", [0, 200])
def test_quote_closed_by_later_record_raises(small_splits, tmp_path, lines_between):
    lines = ["a,b", '1,"oops', *["2,plain"] * lines_between, '3,"quoted"']
    (tmp_path / "broken.csv").write_text("\n".join(lines))
    with pytest.raises(
        MalformedCsvError, match="broken.csv has a quote that is not closed"
    ):
        read_fields(small_splits, str(tmp_path))


def test_missing_fields_are_null_and_extra_fields_raise(spark, tmp_path):
    (tmp_path / "short.csv").write_text("a,b\n1\n")
    assert_rows_equal(read_fields(spark, str(tmp_path)), [("1", None)])
    (tmp_path / "long.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="long.csv has a record with more fields"):
        read_fields(spark, str(tmp_path)).select("a").collect()


@pytest.mark.parametrize("note", ["plain", '"a,""b"""', '"two,\nlines"'])
@pytest.mark.parametrize("misfit", [None, "1", '"1,2"', "1,2,", '5",",",x'])
def test_field_count_validation_respects_quoting(spark, tmp_path, note, misfit):
    lines = [
        "a,b",
        f"1,{note}\r",
        "",
        "  \r",
        ",",
        ",",
        '5" pipe,6"',
        "a,b",
        misfit or "",
    ]
    (tmp_path / "file.csv").write_bytes("\n".join(lines).encode())
    records = read_records(spark, str(tmp_path), check_widths=True)
    assert records.known_to_fit == (misfit is None)
    assert [row.record for row in records.misfits().collect()] == (
        [misfit] if misfit else []
    )
    assert records.fitting().count() == 4


def test_import_supports_custom_date_and_time_formats(spark, exports, tmp_path):
    def replace_in_export(file_name, replacements):
        text = (exports / file_name).read_text()
        for old, new in replacements.items():
            text = text.replace(old, new)
        (exports / file_name).write_text(text)

    replace_in_export(
        "attendance.csv", {"08:30:00": "8:30 AM", "15:45:00": "2022-01-03 15:45:00"}
    )
    replace_in_export("leaves.csv", {"2022-01-11": "11.1.2022"})
    replace_in_export("salary.csv", {"OT 1.5,1,": "2.5,1,", "\nOT 1.5": "\nNA"})
    data_dir = str(tmp_path / "data")
    format_args = ["--clocks", "h:mm a", "yyyy-MM-dd H:mm:ss", "--dates", "d.M.yyyy"]
    main(["import", "--input", str(exports), "--out", data_dir, *format_args])

    for table in [*EXPORTS, "holidays"]:
        assert set(SCHEMAS[table]) <= set(read_table(spark, data_dir, table).schema)
    assert ("OT 1.5", "double") in read_table(spark, data_dir, "salary").dtypes
    profile_df = employee_profile_table(spark, data_dir).where("employee_no = 1")
    measures_df = profile_df.select(
        "average_late_hours", "average_leave_early_hours", "half_day_count"
    )
    assert_rows_equal(measures_df, [(0.12, 0.62, 1)])


def test_part_file_with_different_column_order_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "employee_no,Total Earnings_2,Total Deduction,Net Salary\n1,9,2,7"
    )
    assert_rows_equal(read_export(spark, str(tmp_path), "salary"), [(1, 9.0, 2.0, 7.0)])
    (tmp_path / "b.csv").write_text(
        "Net Salary,employee_no,Total Deduction,Total Earnings_2\n5,2,3,8"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_export(spark, str(tmp_path), "salary").collect()


def test_first_holiday_is_not_parsed_as_header(spark, exports, tmp_path):
    holidays_df = load_holiday_list(spark, str(exports / "holidays.csv"), str(tmp_path))
    assert_rows_equal(holidays_df, [(date(2022, 1, 2), 1, 7), (date(2022, 1, 3), 2, 1)])


def test_sink_writes_standard_csv(spark, tmp_path):
    df = make_df(
        spark, "note string, codes array<string>", [(t, ["1", None]) for t in REMARKS]
    )
    written = []
    for part in Path(csv_sink(df, str(tmp_path))).glob("*.csv"):
        with open(part, newline="", encoding="utf-8") as file:
            written += [tuple(row.values()) for row in csv.DictReader(file)]
    assert_rows_equal(
        written, [("NA" if text is None else text, "{1, nan}") for text in REMARKS]
    )
    assert_rows_equal(read_published_csv(spark, str(tmp_path)), written)


def test_sink_overwrites_same_path_only_on_success(spark, tmp_path):
    output_dir = csv_sink(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        csv_sink(
            spark.range(9).selectExpr("if(id = 5, raise_error('stopped'), id)"),
            str(tmp_path),
        )
    assert_rows_equal(spark.read.csv(output_dir, header=True), zip("012"))
    assert csv_sink(spark.range(7, 9), str(tmp_path)) == output_dir
    assert_rows_equal(spark.read.csv(output_dir, header=True), zip("78"))
