"""Tests for diffing two versions of a table, checked against a Counter-based reference."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from crewbook.operators import differences
from crewbook.operators.differences import WHOLE_ROW, diff_tables
from tests.compare import assert_rows_equal
from tests.costs import task_costs
from tests.rows import make_df

COLUMNS = ["cells", "a.b", "value"]
SCHEMA = "cells string, `a.b` string, value double"


def make_table_version(seed, num_rows):
    """Generate rows where a third are duplicates and the rest vary in nulls and comma placement."""
    rng = random.Random(seed)
    texts = [None, "", "null", "a", "a,", ",a", '","']
    numbers = [None, 0.0, -0.0, 1.5]
    rows = (
        (rng.choice(texts), rng.choice(texts), rng.choice(numbers))
        for _ in range(num_rows)
    )
    return [("hot", None, 1.0) if n % 3 == 0 else row for n, row in enumerate(rows)]


def reference_diff_counts(before, after):
    old, new = Counter(before), Counter(after)
    return (old & new).total(), (old - new).total(), (new - old).total()


@pytest.mark.parametrize(("old_rows", "new_rows"), [(300, 240), (0, 5), (0, 0)])
def test_diff_counts_match_reference(strained, old_rows, new_rows):
    old = make_table_version(1, old_rows)
    new = make_table_version(2, new_rows)
    before = make_df(strained, SCHEMA, old).repartition(3)
    after = make_df(strained, SCHEMA, new).select("value", "`a.b`", "cells")
    row_diff = (WHOLE_ROW, *reference_diff_counts(old, new))
    col_diffs = [
        (name, *reference_diff_counts((row[i] for row in old), (row[i] for row in new)))
        for i, name in enumerate(COLUMNS)
    ]
    assert_rows_equal(diff_tables(before, after), [row_diff, *col_diffs])
    assert_rows_equal(diff_tables(before, after, by_column=False), [row_diff])


def test_diff_handles_added_dropped_and_retyped_columns(spark):
    before = make_df(
        spark, "grade double, gone int", [(3.0, None), (4.0, 1), (5.0, None)]
    )
    after = make_df(
        spark, "grade string, new int", [(" 3", None), ("4", None), ("A", 7)]
    )
    assert_rows_equal(
        diff_tables(before, after),
        [(WHOLE_ROW, 1, 2, 2), ("grade", 2, 1, 1), ("gone", 2, 1, 1), ("new", 2, 1, 1)],
    )


def test_diff_distinguishes_timestamps_in_dst_overlap(strained):
    timestamps = (datetime(2022, 4, 2, hour, 30, tzinfo=UTC) for hour in (13, 14))
    before, after = (make_df(strained, "at timestamp", [(ts,)]) for ts in timestamps)
    assert (
        before.selectExpr("string(at)").first()
        == after.selectExpr("string(at)").first()
    )
    assert_rows_equal(
        diff_tables(before, after), [(WHOLE_ROW, 0, 1, 1), ("at", 0, 1, 1)]
    )


def test_unchanged_rows_are_not_unpivoted(spark):
    before = spark.range(5000).selectExpr(
        "id", "-id AS a", "string(id) AS b", "id / 2 AS c"
    )
    after = before.replace("7", "seven", "b")
    expected = [(WHOLE_ROW, 4999, 1, 1), ("b", 4999, 1, 1)]
    expected += [(name, 5000, 0, 0) for name in ("id", "a", "c")]
    with task_costs(spark) as metrics:
        assert_rows_equal(diff_tables(before, after), expected)
    assert 10_000 <= metrics["shuffled"] < 11_000


def test_diff_handles_changed_and_unchanged_rows_in_same_bucket(spark, monkeypatch):
    monkeypatch.setattr(differences, "LOTS", 4)
    old = make_table_version(1, 200)
    new = [*old[2:], ("new", None, 2.5)]
    col_diffs = [
        (name, *reference_diff_counts(a, b))
        for name, a, b in zip(COLUMNS, zip(*old), zip(*new))
    ]
    diff_df = diff_tables(make_df(spark, SCHEMA, old), make_df(spark, SCHEMA, new))
    assert_rows_equal(
        diff_df, [(WHOLE_ROW, *reference_diff_counts(old, new)), *col_diffs]
    )
