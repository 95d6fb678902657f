"""Tests for pairing each document with the next document's text."""

import pytest

from crewbook.llm.successors import with_next_text
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows

LARGE_IDS = [(2**60 + 3 * n, f"text {n}") for n in range(300)]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(5, "alone")],
        LARGE_IDS,
        [*edge_case_rows(), (None, "b"), (None, "a"), *LARGE_IDS],
    ],
)
def test_pairs_each_text_with_next_and_wraps_around(spark, rows):
    ordered = sorted((n is not None, n or 0, text or "", n) for n, text in rows)
    next_rows = ordered[1:] + ordered[:1]
    expected = [
        (n, text, next_row[2]) for (*_, text, n), next_row in zip(ordered, next_rows)
    ]
    assert_rows_equal(with_next_text(documents(spark, rows)), expected)


def test_plan_has_a_single_shuffle(spark, sample_dir):
    paired_df = with_next_text(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert (
        paired_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
