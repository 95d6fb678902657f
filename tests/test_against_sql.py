"""Test that every query with a reference SQL statement matches that statement's result."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from crewbook.plans.catalog import discover_queries
from crewbook.plans.plain_sql import load_sql_statements
from tests.compare import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()
CASES = [(name, data) for data in ("sample", "messy") for name in STATEMENTS]
CASES += [(name, "empty") for name in QUERIES]

EMPTY_INPUT_ROW_COUNTS = {"approx_hours_quartiles": 1, "net_pay_feature_importance": 15}


def check(name, session, data_dir):
    result_df = QUERIES[name](session, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    if name in STATEMENTS:
        assert_matches_sql(result_df, connect_duckdb(data_dir), STATEMENTS[name])
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(request, spark, strained, data_root, messy_dir, empty_dir):
    """Run the selected cases concurrently, since a query on small tables uses only one core."""
    inputs = {
        "sample": (spark, str(data_root / "sf0.001")),
        "messy": (strained, messy_dir),
        "empty": (spark, empty_dir),
    }
    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, data): pool.submit(check, name, *inputs[data]) for name, data in selected
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query(checks, name, data):
    checks[name, data].result()
