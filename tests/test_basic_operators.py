"""Tests for projection, filter, join, aggregation and data cleaning operators."""

import pytest

from crewbook.operators import (
    aggregates,
    cleaning,
    columns,
    filters,
    joins,
    ordering,
    profiling,
)
from crewbook.operators.columns import SchemaError
from tests.compare import assert_rows_equal
from tests.rows import make_df


@pytest.fixture
def values(spark):
    return make_df(spark, "k long, v long", [(1, 0), (1, 5), (2, None), (None, 9)])


@pytest.mark.parametrize("operator", [columns.drop_columns, columns.select_columns])
def test_schema_error_lists_unknown_columns(values, operator):
    with pytest.raises(SchemaError, match="x, y"):
        operator(values, ["k", "x", "y"])


def test_rename_columns_supports_positional_names_and_swaps(values):
    assert columns.rename_columns(values, ["a", "b"]).columns == ["a", "b"]
    assert columns.rename_columns(values, {"k": "v", "v": "k"}).columns == ["v", "k"]
    with pytest.raises(SchemaError):
        columns.rename_columns(values, ["a"])


def test_dots_and_backticks_in_column_names_are_literal(spark):
    df = make_df(
        spark, "`OT 1.5` string, `a``b` double, note string", [("2.5", None, "x")]
    )
    numeric_df = profiling.keep_numeric_columns(
        df, profiling.profile_numeric_columns(df)
    )
    assert numeric_df.dtypes == [("OT 1.5", "double"), ("a`b", "double")]
    assert_rows_equal(cleaning.fill_nulls(numeric_df, "NA"), [("2.5", "NA")])


def test_only_not_equal_filter_keeps_nulls(values):
    assert_rows_equal(
        filters.filter_compare(values, "v", "!=", 0).select("v"), [(5,), (None,), (9,)]
    )
    assert_rows_equal(
        filters.filter_compare(values, "v", ">=", 5).select("v"), [(5,), (9,)]
    )


@pytest.mark.parametrize(
    ("closed", "kept"),
    [("both", [0, 5, 9]), ("left", [0, 5]), ("right", [5, 9]), ("neither", [5])],
)
def test_filter_range_bounds(values, closed, kept):
    assert_rows_equal(
        filters.filter_range(values, "v", 0, 9, closed).select("v"), zip(kept)
    )


def test_key_lookups_ignore_duplicates_and_never_match_null(spark, values):
    lookup_df = make_df(spark, "k long", [(1,), (1,), (None,)])
    assert_rows_equal(joins.keep_known_keys(values, lookup_df, "k"), [(1, 0), (1, 5)])
    assert_rows_equal(
        joins.exclude_flagged(values, lookup_df, "k"), [(2, None), (None, 9)]
    )
    assert_rows_equal(joins.key_difference(values, lookup_df, "k"), [(2,), (None,)])
    flagged_df = joins.flag_known_keys(values, lookup_df, "k", "known").drop("v")
    assert_rows_equal(flagged_df, [(1, True), (1, True), (2, False), (None, False)])


def test_update_from_source_preserves_rows_and_column_order(spark, values):
    source_df = make_df(spark, "v long, k long, extra long", [(None, 1, 0), (7, 2, 0)])
    assert_rows_equal(
        joins.update_from_source(values, source_df, "k", ["v"]),
        [(1, 0), (1, 5), (2, 7), (None, 9)],
    )


def test_aggregates_drop_null_keys_and_sets_keep_null_values(values):
    assert_rows_equal(
        aggregates.group_set(values.union(values), "k", "v"), [(1, [0, 5]), (2, [None])]
    )
    assert_rows_equal(aggregates.group_count(values, "k", "v"), [(1, 2), (2, 0)])
    assert_rows_equal(aggregates.group_mean(values, "k", ["v"]), [(1, 2.5), (2, None)])


def test_sorts_put_nulls_last(values):
    assert [row.v for row in ordering.sort_rows(values, "v").collect()] == [
        0,
        5,
        9,
        None,
    ]
    assert [row.v for row in ordering.sort_rows(values, "v", False).collect()] == [
        9,
        5,
        0,
        None,
    ]
    assert [row.k for row in ordering.sorted_keys(values, "k").collect()] == [
        1,
        2,
        None,
    ]


def test_replacements_do_not_chain(spark):
    df = make_df(spark, "t string", [("a",), ("b",), ("A",), (None,)])
    replaced_df = cleaning.replace_values(
        df, "t", {"a": "b", "b": "c", None: "a"}, out="u"
    )
    assert_rows_equal(replaced_df, [("a", "b"), ("b", "c"), ("A", "A"), (None, "a")])


def test_cleaning_distinguishes_null_from_zero(values):
    assert_rows_equal(
        cleaning.fallback_on_zero(values, "v", "k"),
        [(1, 1), (1, 5), (2, None), (None, 9)],
    )
    assert_rows_equal(
        cleaning.fill_nulls(values, 0, ["v"]), [(1, 0), (1, 5), (2, 0), (None, 9)]
    )
