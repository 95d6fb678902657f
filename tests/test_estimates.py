"""Tests for approximate reports, checked against exact results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewbook.functions.text import MISSING_TOKENS, NULL_MARKER
from crewbook.operators.sketches import approx_quantiles
from crewbook.plans.attendance.projects import approx_project_headcount
from crewbook.plans.attendance.queries import approx_hours_quartiles
from crewbook.plans.leave import queries as leave
from crewbook.plans.leave.remarks import approx_frequent_remarks
from crewbook.plans.pay.queries import approx_pay_percentiles
from crewbook.plans.plain_sql import with_shared_ctes
from crewbook.sources.inputs import read_tables
from tests.compare import assert_rows_equal, connect_duckdb
from tests.rows import make_table_df


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.01")


def run_exact_query(data_dir, query):
    return connect_duckdb(data_dir).sql(with_shared_ctes(query)).fetchall()


def assert_rank_within_error(values, estimate, probability, rank_error):
    assert (
        sum(v < estimate for v in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(v <= estimate for v in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_hours_quartiles(strained, data_dir):
    ((values,),) = run_exact_query(
        data_dir, "SELECT list(hours) FROM records WHERE is_known AND hours NOT NULL"
    )
    row = approx_hours_quartiles(strained, data_dir).first()
    assert row.value_count == len(values)
    assert_rank_within_error(values, row.q1, 0.25, 0.001)
    assert_rank_within_error(values, row.q3, 0.75, 0.001)
    assert row.upper_fence == row.q3 + 3 * (row.q3 - row.q1)


def test_quantile_sketches_stay_within_rank_error_across_many_partitions(spark):
    df = spark.range(3_000_000, numPartitions=300)
    row = approx_quantiles(df, "id", {"q1": 0.25, "q3": 0.75}, rank_error=0.001).first()
    assert tuple(row) == pytest.approx((3_000_000, 750_000, 2_250_000), abs=3_000)


def test_pay_percentiles(spark, data_dir):
    pay_by_month = dict(
        run_exact_query(data_dir, "SELECT pay_month, list(pay) FROM paid GROUP BY 1")
    )
    rows = approx_pay_percentiles(spark, data_dir).collect()
    assert {r.pay_month: r.payslip_count for r in rows} == {
        m: len(v) for m, v in pay_by_month.items()
    }
    for row in rows:
        assert list(row[2:]) == sorted(row[2:])
        for estimate, probability in zip(row[2:], (0.1, 0.5, 0.9, 0.99)):
            assert_rank_within_error(
                pay_by_month[row.pay_month], estimate, probability, 0.005
            )


def test_project_headcount(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT ['year', 'project', '', 'total'][grouping(project_code, work_year) + 1],
            project_code, work_year, count(*), count(DISTINCT employee_no)
        FROM (SELECT *, year(work_day) AS work_year FROM worked WHERE work_day IS NOT NULL)
        GROUP BY ROLLUP (project_code, work_year)""",
    )
    tables = read_tables(spark, data_dir, "attendance", "employees")
    rows = approx_project_headcount(*tables).collect()
    assert {r[:4]: r[4] for r in rows} == pytest.approx(
        {r[:4]: r[4] for r in expected}, rel=0.05, abs=2
    )


def test_project_headcount_at_high_cardinality(spark):
    employees = spark.range(200_000).toDF("employee_no")
    literals = {"project_code": "7", "work_date": "2022-01-03", "hourly_time": "8"}
    headcount_df = approx_project_headcount(
        employees.withColumns({k: F.lit(v) for k, v in literals.items()}), employees
    )
    estimates = [row.employee_estimate for row in headcount_df.collect()]
    assert estimates == pytest.approx([200_000] * 3, rel=0.05)


def test_frequent_remarks_are_exact_at_low_cardinality(strained, messy_dir, messy):
    null_values = {None, NULL_MARKER, *MISSING_TOKENS}
    counts = Counter(
        row["remarks"] for row in messy["leaves"] if row["remarks"] not in null_values
    )
    phrases = {row["phrase"] for row in messy["reason_phrases"]}
    expected = [
        (text, n, text in phrases)
        for text, n in counts.items()
        if n >= 0.005 * counts.total()
    ]
    assert_rows_equal(leave.approx_frequent_remarks(strained, messy_dir), expected)


def test_frequent_remarks_when_cardinality_exceeds_sketch_capacity(spark):
    remarks_expr = """CASE WHEN id % 1000 < 300 THEN 'hot' WHEN id % 1000 < 305 THEN 'just frequent'
        WHEN id % 1000 < 308 THEN 'too rare' ELSE string(id) END AS remarks"""
    actual = approx_frequent_remarks(
        spark.range(400_000).selectExpr(remarks_expr),
        make_table_df(spark, "reason_phrases", []),
    )
    estimates = {row.remarks: row.use_estimate for row in actual.collect()}
    assert estimates == pytest.approx({"hot": 120_000, "just frequent": 2_000}, abs=400)
