"""Test k-nearest-neighbour imputation of payslip amounts against a brute-force reference."""

import math
import random
from functools import reduce
from operator import add

import pytest

from crewbook.operators import blocks, neighbours
from crewbook.plans.pay.payslips import IMPUTED_AMOUNTS, impute_amounts
from tests.compare import assert_rows_equal
from tests.costs import task_costs
from tests.rows import make_table_df, make_df

MISSING_VALUES = [None, math.nan, -math.inf]
INCOMPARABLE_ROWS = [[1.5, None, None, None, None], [None, 0.0, None, None, None]]


def payslips():
    """Yield payslips with rounding-sensitive ties, a heavily duplicated row and varied magnitudes."""
    rng = random.Random(9)
    for _ in range(900):
        scale = rng.choice([0.1, 0.1, 0.1, 1e-7, 1234.56, 1e15, 0])
        amounts = [scale * rng.randrange(-4, 5) for _ in IMPUTED_AMOUNTS]
        yield [
            rng.choice(MISSING_VALUES) if rng.random() < 0.1 else amount
            for amount in amounts
        ]
    yield [None] * 5


def reference_imputed_value(row, donors, target_idx):
    candidates = []
    for pay_id, donor in enumerate(donors):
        squared_diffs = [
            (a - b) * (a - b) for a, b in zip(row, donor) if None not in (a, b)
        ]
        if squared_diffs and donor[target_idx] is not None:
            candidates.append(
                (
                    reduce(add, squared_diffs) * 5 / len(squared_diffs),
                    pay_id,
                    donor[target_idx],
                )
            )
    donor_values = [value for *_, value in sorted(candidates)[:10]]
    donor_values = donor_values or [
        donor[target_idx] for donor in donors if donor[target_idx] is not None
    ]
    return reduce(add, donor_values) / len(donor_values) if donor_values else None


@pytest.mark.parametrize("slips", [list(payslips()), INCOMPARABLE_ROWS])
def test_gaps_are_filled_from_the_ten_nearest(spark, slips):
    cleaned_rows = [
        [x if x is not None and math.isfinite(x) else None for x in slip]
        for slip in slips
    ]
    expected = [
        (
            pay_id,
            *(
                reference_imputed_value(row, cleaned_rows, i) if x is None else x
                for i, x in enumerate(row)
            ),
        )
        + (row.count(None),)
        for pay_id, row in enumerate(cleaned_rows)
    ]
    rows = [
        {"pay_id": pay_id, **dict(zip(IMPUTED_AMOUNTS, slip))}
        for pay_id, slip in enumerate(slips)
    ]
    assert_rows_equal(impute_amounts(make_table_df(spark, "salary", rows)), expected)


@pytest.mark.parametrize("slips", [list(payslips()), INCOMPARABLE_ROWS])
def test_block_search_imputation_matches_reference(spark, monkeypatch, slips):
    monkeypatch.setattr(neighbours, "GRID_VECTORS", 0)
    monkeypatch.setattr(blocks, "TILE_QUESTIONS", 100)
    test_gaps_are_filled_from_the_ten_nearest(spark, slips)


def test_block_and_grid_search_agree_on_ties_groups_and_null_keys(spark, monkeypatch):
    rng = random.Random(4)
    values = [None, *range(7)]
    rows = [
        (rng.randrange(2), *(rng.choice(values) for _ in range(4))) for _ in range(400)
    ]
    df = make_df(spark, "site int, key long, a int, b int, c int", rows)

    def find_neighbours():
        return neighbours.DonorIndex(
            df, "abc", "ab", "key", 3, within=["site"]
        ).nearest(df)

    grid_df = find_neighbours()
    monkeypatch.setattr(neighbours, "GRID_VECTORS", 0)
    block_df = find_neighbours()
    assert block_df.dtypes == grid_df.dtypes
    assert_rows_equal(block_df, grid_df)


def test_large_donor_set_is_not_replicated_per_null_pattern(spark):
    amount_exprs = (
        f"if(id < 31 AND getbit(id, {i}) = 1, NULL, id * {i + 1}D) AS {col_name}"
        for i, col_name in enumerate(IMPUTED_AMOUNTS)
    )
    with task_costs(spark) as metrics:
        imputed_df = impute_amounts(
            spark.range(30_000).selectExpr("id AS pay_id", *amount_exprs)
        ).dropna()
        assert imputed_df.count() == 30_000
    assert metrics["shuffled"] < 6 * 30_000
