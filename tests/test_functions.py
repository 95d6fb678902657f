"""Tests for column expressions, checked against plain Python equivalents."""

import csv
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crewbook.functions import csv_text, dates, labels, numbers, text
from tests import brute_force
from tests.rows import make_timestamp, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_to_number_parses_only_finite_decimals(spark):
    texts = [
        *enumerate_strings("1.e+- d\t", 4),
        "1e999",
        "-1e999",
        "Infinity",
        "NaN",
        "0x1p3",
        "٨",
        None,
    ]
    assert evaluate(spark, numbers.to_number, texts) == [
        brute_force.number(t) for t in texts
    ]


def test_to_integer_returns_null_for_overflow_whitespace_and_decimals(spark):
    texts = ["+7", "-007", str(2**63 - 1), str(2**63), " 7", "7.0", "7\n", ""]
    assert evaluate(spark, numbers.to_integer, texts) == [7, -7, 2**63 - 1, *[None] * 5]


def test_truncate_to_int_rounds_toward_zero_or_returns_null(spark):
    values = [999.9, -999.9, 1e30, math.nan, None]
    actual = evaluate(spark, numbers.truncate_to_int, values, "double")
    assert actual == [999, -999, None, None, None]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(-1e15, 1e15), min_size=50))
def test_round_to_int_rounds_half_away_from_zero(spark, values):
    values = [*values, 0.5, -0.5, 2.5, 0.49999999999999994, 3.4999999999999996]
    expected = [
        int(Decimal(value).to_integral_value(ROUND_HALF_UP)) for value in values
    ]
    assert evaluate(spark, numbers.round_to_int, values, "double") == expected


def test_round_half_even_does_not_return_negative_zero(spark):
    rounded = evaluate(
        spark, lambda c: numbers.round_half_even(c, 2), [0.125, 0.375, -0.001], "double"
    )
    assert list(map(repr, rounded)) == ["0.12", "0.38", "0.0"]


def test_integer_division_is_exact(spark):
    pairs = [*product(range(-30, 31), range(9)), (10**18 + 5, 10)]
    total, divisor = F.col("total"), F.col("divisor")
    actual = make_df(spark, "total long, divisor long", pairs).select(
        numbers.divide_half_even(total, divisor),
        numbers.divide_truncate(total, divisor),
    )
    expected = [
        (round(Fraction(t, d)), int(Fraction(t, d))) if d else (None, None)
        for t, d in pairs
    ]
    assert list(map(tuple, actual.collect())) == expected


def test_parse_clock_requires_full_format_match(spark):
    valid = {
        "0:00": 0,
        "8:05": 29100,
        "08:05": 29100,
        "8:05:07": 29107,
        "23:59:59": 86399,
    }
    invalid = [
        "24:00:00",
        "8:5",
        "8:60",
        "8:05:60",
        "008:05",
        "8:05\n",
        " 8:05",
        "8:05:07.1",
        "",
    ]
    actual = evaluate(spark, dates.parse_clock, [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_clock_with_custom_format(strained):
    def parse_12_hour(time_col):
        return dates.parse_clock(time_col, "h:mm a")

    assert evaluate(strained, parse_12_hour, ["12:01 AM", "1:30 PM", "13:30"]) == [
        60,
        48600,
        None,
    ]


def test_offset_rounding_matches_double_arithmetic_within_one_day(spark):
    hours = dates.minutes_to_hours(dates.minutes_between(F.col("id"), F.lit(0)))
    actual = spark.range(-86400, 86401).select(hours, hours.cast("string")).toArrow()
    expected = [
        round(seconds / 60 / 60 * 100) / 100 for seconds in range(-86400, 86401)
    ]
    assert actual.column(0).to_pylist() == expected
    assert actual.column(1).to_pylist() == list(map(repr, expected))


@pytest.mark.parametrize(
    ("formats", "readable", "unreadable"),
    [
        (
            [dates.ISO_DATE],
            ["2020-02-29"],
            ["2021-02-29", "2020-2-29", "2020-02-29 ", "0000-01-01"],
        ),
        (
            [dates.US_DATE],
            ["2/29/2020", "02/29/2020"],
            ["29/2/2020", "2/29/20", "2020-02-29"],
        ),
        (
            [dates.ISO_DATE, "dd.MM.yyyy"],
            ["2020-02-29", "29.02.2020"],
            ["0000-00-00", ""],
        ),
    ],
)
def test_parse_date_requires_valid_date_in_given_format(
    spark, formats, readable, unreadable
):
    actual = evaluate(
        spark, lambda c: dates.parse_date(c, formats), readable + unreadable
    )
    assert actual == [date(2020, 2, 29)] * len(readable) + [None] * len(unreadable)


def test_utc_date_ignores_session_time_zone(strained):
    actual = evaluate(
        strained,
        dates.utc_date,
        [make_timestamp(0.99), make_timestamp(-20000.01)],
        "timestamp",
    )
    assert actual == [date(2022, 1, 1), make_timestamp(-20001).date()]


def test_extract_year_suffix(spark):
    texts = ["2/30/2020", "\\N", "0000-00-00", "123", None]
    actual = evaluate(
        spark, lambda c: dates.extract_year_suffix(c, text.NULL_MARKER, 0), texts
    )
    assert actual == [2020, 0, None, None, None]


def test_missing_tokens_match_exactly(spark):
    non_tokens = ["na", " NA", "NA,N/A", "\\N"]
    actual = evaluate(spark, text.missing_to_null, [*text.MISSING_TOKENS, *non_tokens])
    assert actual == [None] * len(text.MISSING_TOKENS) + non_tokens


def test_whitespace_is_limited_to_space_tab_and_line_endings(spark):
    assert evaluate(spark, text.first_token, [" \ta\r\nb", "a\xa0b", " "]) == [
        "a",
        "a\xa0b",
        None,
    ]
    assert evaluate(spark, text.fold_text, ["\tCafé \n AU\x0blait "]) == [
        "café au\x0blait"
    ]


def test_labels_round_trip(spark):
    def round_trip(label):
        return labels.decode_binary(
            labels.encode_labels(label, {"no": 0, "yes": 1}), "no", "yes"
        )

    assert evaluate(spark, round_trip, ["no", "yes", "Yes", None]) == [
        "no",
        "yes",
        None,
        None,
    ]


def test_split_fields_matches_csv_reader(spark):
    lines = enumerate_strings('a," ', 6)[1:]
    assert evaluate(spark, csv_text.split_fields, lines) == [
        next(csv.reader([t])) for t in lines
    ]


def test_unclosed_quote_detection_matches_csv_reader(spark):
    lines = enumerate_strings('a,"', 7)
    expected = [len(list(csv.reader([line, "next"]))) == 1 for line in lines]
    assert evaluate(spark, csv_text.ends_inside_quotes, lines) == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    (fields,) = evaluate(spark, csv_text.split_fields, ['"' + 'x"",' * 50_000 + '",b'])
    assert fields == ['x",' * 50_000, "b"]
