"""Tests for detecting and standardising time and date formats."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crewbook.cli import main
from crewbook.functions.dates import parse_clock
from crewbook.functions.time_forms import (
    clock_text,
    date_text,
    recognise_clock,
    recognise_date,
)
from crewbook.operators.columns import SchemaError
from crewbook.plans.attendance.queries import attendance_summary
from crewbook.plans.leave.queries import leave_summary
from crewbook.sources.inputs import read_table, read_tables
from crewbook.sources.store import Table
from crewbook.sources.time_forms import (
    CLOCK_COLS,
    COMMON_FORMATS,
    DAY_OR_MONTH_FIRST_FORMATS,
    LEAVE_DATE_COLS,
    DateTimeFormats,
    standardise_exports,
)
from tests.brute_force import iso_date
from tests.compare import assert_rows_equal
from tests.messy import BAD_CLOCKS, BAD_DATES
from tests.rows import make_table_df, make_df, write_tables

PLAIN, HALVES, STAMP = COMMON_FORMATS.clocks
ISO, NAMED, SLASHED, US = COMMON_FORMATS.dates
READABLE_CLOCKS = [
    ("0:05", PLAIN, "00:05:00"),
    ("23:59:59", PLAIN, "23:59:59"),
    ("12:05 AM", HALVES, "00:05:00"),
    ("12:05:07 PM", HALVES, "12:05:07"),
    ("01:00 PM", HALVES, "13:00:00"),
    ("2020-02-29 8:30", STAMP, "08:30:00"),
    ("1500-01-01 08:30:01", STAMP, "08:30:01"),
    # This hour falls in a daylight saving time gap in the session time zone.
    ("2022-09-25 3:00", STAMP, "03:00:00"),
]
UNREADABLE_CLOCKS = [
    *BAD_CLOCKS,
    "8:30 am",
    "8:30 Pm",
    "8:30AM",
    "0:30 AM",
    "13:00 PM",
    "8:30 AM ",
    "8:60 AM",
    "2021-02-29 8:30",
    "0000-01-01 8:30",
    "2022-01-05T08:30",
    "2022-01-05 24:00",
    "2022-1-5 8:30",
    "+12022-01-05 8:30",
    "2022-01-05 8:30:60",
]
READABLE_DATES = [
    ("2022-01-03", ISO, "2022-01-03"),
    ("3-Jan-2022", NAMED, "2022-01-03"),
    ("09-Sep-0900", NAMED, "0900-09-09"),
    ("1969/12/31", SLASHED, "1969-12-31"),
    ("1582/10/10", SLASHED, "1582-10-10"),
    ("2/29/2020", US, "2020-02-29"),
]
UNREADABLE_DATES = [
    *BAD_DATES,
    "3-JAN-2022",
    "3-jan-2022",
    "3-Sept-2022",
    "3-Foo-2022",
    "31-Apr-2022",
    "3-Jan-22",
    "0-Jan-2022",
    "3-Jan-0000",
    "2022/1/3",
    "2022/13/01",
    "2021/02/29",
]


@pytest.mark.parametrize(
    ("recognise", "forms", "printed", "readable", "unreadable"),
    [
        (
            recognise_clock,
            COMMON_FORMATS.clocks,
            clock_text,
            READABLE_CLOCKS,
            UNREADABLE_CLOCKS,
        ),
        (
            recognise_date,
            COMMON_FORMATS.dates,
            date_text,
            READABLE_DATES,
            UNREADABLE_DATES,
        ),
    ],
)
def test_parsing_requires_full_match(
    strained, recognise, forms, printed, readable, unreadable
):
    expected = readable + [(text, None, None) for text in unreadable]
    parsed = recognise(F.col("text"), forms)
    input_df = make_df(strained, "text string", [row[:1] for row in expected])
    assert_rows_equal(
        input_df.select("text", parsed["form"], printed(parsed["value"])), expected
    )


@pytest.mark.parametrize("form", [HALVES, STAMP])
def test_common_time_formats_match_spark_parser(spark, form):
    hours = [*map(str, range(25)), "00", "07"]
    times = [
        hour + suffix for hour in hours for suffix in (":00", ":59:59", ":60", ":07:60")
    ]
    days = [
        "2020-02-29",
        "1900-02-29",
        "1582-10-10",
        "2021-04-31",
        "2021-13-01",
        "2021-01-00",
    ]
    texts = [f"{time} {am_pm}" for time in times for am_pm in ("AM", "PM")]
    texts += [f"{day} {time}" for day in days for time in times]
    input_df = make_df(spark, "text string", list(zip(texts)))
    text_col = F.col("text")
    parsed_df = input_df.select(text_col, recognise_clock(text_col, [form])["value"])
    assert_rows_equal(parsed_df, input_df.select(text_col, parse_clock(text_col, form)))


def test_time_standardisation_codegen_stays_under_jit_method_size_limit(spark):
    punches = spark.range(9).selectExpr(
        *(f"id || '{name}' AS {name}" for name in CLOCK_COLS)
    )
    standardised_df = COMMON_FORMATS.standardise(punches.localCheckpoint(), CLOCK_COLS)
    stages = standardised_df._jdf.queryExecution().debug().codegenToSeq()
    assert 0 < stages.head()._3().maxMethodCodeSize() < 8000


def test_reformatting_can_ignore_case_and_preserve_unparseable_text(spark):
    rows = [{"in_time": "12:05 am", "out_time": "noon", "work_date": "03-JAN-2022"}]
    result_df = replace(COMMON_FORMATS, any_case=True).respell(
        make_table_df(spark, "attendance", rows)
    )
    assert_rows_equal(result_df.select(*rows[0]), [("00:05:00", "noon", "2022-01-03")])


def test_only_configured_formats_are_accepted_and_counted(spark, tmp_path):
    punches = ["8.30", "9.00", "2022-01-03T07:15", "8:30", "8x30", None]
    attendance = make_table_df(
        spark, "attendance", [{"in_time": text} for text in punches]
    )
    dates = ["2.1.1970", "4.1.1970", " 3.1.1970 9:00", "1970-01-02", "5 January 1970"]
    leaves = make_table_df(
        spark, "leaves", [dict.fromkeys(LEAVE_DATE_COLS, text) for text in dates]
    )
    formats = DateTimeFormats(
        ["H.mm", "yyyy-MM-dd'T'HH:mm"], ["d.M.yyyy", "d MMMM yyyy"]
    )
    assert_rows_equal(
        standardise_exports(attendance, leaves, str(tmp_path), formats),
        [
            ("in_time", "H.mm", 2, "08:30:00", "09:00:00", 63_000),
            ("in_time", "yyyy-MM-dd'T'HH:mm", 1, "07:15:00", "07:15:00", 26_100),
            ("in_time", "unreadable", 3, None, None, None),
            *((name, "unreadable", 6, None, None, None) for name in CLOCK_COLS[1:]),
            ("leave_date", "d.M.yyyy", 2, "1970-01-02", "1970-01-04", 4),
            ("leave_date", "unreadable", 2, None, None, None),
            ("applied_date", "d.M.yyyy", 3, "1970-01-02", "1970-01-04", 6),
            ("applied_date", "unreadable", 1, None, None, None),
            *(
                (name, "d MMMM yyyy", 1, "1970-01-05", "1970-01-05", 4)
                for name in LEAVE_DATE_COLS
            ),
        ],
    )
    written_df = read_table(spark, str(tmp_path), "attendance").select("in_time")
    assert_rows_equal(
        written_df, zip(["08:30:00", "09:00:00", "07:15:00", None, None, None])
    )


def reformat_datetimes(rows, columns):
    """Yield rows with valid times and ISO dates reformatted, alternating formats by row."""
    for index, row in enumerate(rows):
        row = dict(row)
        for name in columns:
            if name in CLOCK_COLS and row[name] not in BAD_CLOCKS:
                time = datetime(2022, 1, 3, *map(int, row[name].split(":")))
                row[name] = time.strftime(
                    ["%I:%M:%S %p", "%Y-%m-%d %H:%M:%S"][index % 2]
                )
            elif isinstance(day := iso_date((row[name] or "")[:10]), date):
                row[name] = (
                    day.strftime(["%d-%b-%Y", "%Y/%m/%d"][index % 2]) + row[name][10:]
                )
        yield row


def test_standardised_tables_produce_same_summaries(spark, messy, messy_dir, tmp_path):
    datetime_cols = {"attendance": CLOCK_COLS, "leaves": LEAVE_DATE_COLS}
    exports = {
        table: list(reformat_datetimes(messy[table], columns))
        for table, columns in datetime_cols.items()
    }
    data_dir = write_tables(tmp_path, employees=messy["employees"], **exports)
    assert (
        attendance_summary(spark, data_dir)
        .where("average_late_hours IS NOT NULL")
        .isEmpty()
    )

    main(["standardise", "--data", data_dir, "--out", data_dir])
    for summary in (attendance_summary, leave_summary):
        assert_rows_equal(summary(spark, data_dir), summary(spark, messy_dir))
    for table, columns in datetime_cols.items():
        written_df, original_df = (
            read_table(spark, path, table) for path in (data_dir, messy_dir)
        )
        assert written_df.dtypes == original_df.dtypes
        assert_rows_equal(written_df.drop(*columns), original_df.drop(*columns))
    formats_df = (
        Table(spark, f"{data_dir}/time_forms").read().select("source_form").distinct()
    )
    assert {HALVES, STAMP, NAMED, SLASHED, US, "unreadable"} <= {
        f for (f,) in formats_df.collect()
    }


def test_missing_column_raises_schema_error_before_writing(spark, messy_dir, tmp_path):
    attendance, leaves = read_tables(spark, messy_dir, "attendance", "leaves")
    with pytest.raises(
        SchemaError, match="leaves lacks required columns: applied_date"
    ):
        standardise_exports(attendance, leaves.drop("applied_date"), str(tmp_path))
    assert not any(tmp_path.iterdir())


DAY_FIRST_FORMAT = DAY_OR_MONTH_FIRST_FORMATS.dates[-1]
# leave_date is mostly day-first, while the applied_date timestamps are month-first.
MIXED_DATE_ORDER_ROWS = [
    dict(zip(LEAVE_DATE_COLS, dates))
    for dates in [
        *[("3/4/2022", "3/4/2022 9:15")] * 3,
        *[("25/4/2022", " 4/25/2022 17:00")] * 2,
        ("4/26/2022", "2022-04-26"),
        ("5/5/2022", None),
        ("31/2/2022", "soon"),
    ]
]


def test_evidence_distinguishes_unique_from_ambiguous_matches(strained):
    assert_rows_equal(
        DAY_OR_MONTH_FIRST_FORMATS.evidence(
            make_table_df(strained, "leaves", MIXED_DATE_ORDER_ROWS), LEAVE_DATE_COLS
        ),
        [
            ("leave_date", DAY_FIRST_FORMAT, 6, 2, 3, 1),
            ("leave_date", US, 5, 1, 3, 2),
            ("applied_date", US, 5, 2, 3, 1),
            ("applied_date", ISO, 1, 1, 0, 2),
            ("applied_date", DAY_FIRST_FORMAT, 3, 0, 3, 3),
        ],
    )


@pytest.mark.parametrize("rows", [MIXED_DATE_ORDER_ROWS[:3], []])
def test_format_order_is_preserved_for_ambiguous_or_empty_input(spark, rows):
    formats = DAY_OR_MONTH_FIRST_FORMATS.ranked(
        make_table_df(spark, "leaves", rows), LEAVE_DATE_COLS
    )
    assert formats.by_column == dict.fromkeys(
        LEAVE_DATE_COLS, list(DAY_OR_MONTH_FIRST_FORMATS.dates)
    )


def test_day_month_order_is_inferred_per_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, leaves=MIXED_DATE_ORDER_ROWS)
    main(["standardise", "--data", data_dir, "--out", data_dir, "--by-evidence"])
    assert_rows_equal(
        read_table(spark, data_dir, "leaves").select(*LEAVE_DATE_COLS),
        [
            *[("2022-04-03", "2022-03-04")] * 3,
            *[("2022-04-25", "2022-04-25")] * 2,
            ("2022-04-26", "2022-04-26"),
            ("2022-05-05", None),
            (None, None),
        ],
    )
