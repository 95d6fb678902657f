"""Tests for correlations and factor tables against pure Python reference implementations."""

import itertools
import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crewbook.operators.association import (
    adjusted_correlations,
    outcome_by_factor,
    pairwise_correlations,
)
from tests.compare import assert_rows_equal
from tests.rows import make_df

MEASURES = ["value", "row", "a.b", "far", "constant", "rare", "absent"]
SCHEMA = (
    ", ".join(f"`{name}` double" for name in MEASURES)
    + ", label string, outcome boolean"
)


def table():
    """Yield rows with ties, skew, per-column missing values and a measure constant in one pair."""
    rng = random.Random(6)
    for n in range(400):
        x = 3.0 if n % 3 == 0 else rng.choice([-0.0, 0.0, *range(-5, 9)])
        missing_values = [None, None, math.nan, math.inf]
        values = [
            x,
            x**3 + rng.randrange(99),
            rng.random() - x,
            1e6 + x + rng.randrange(3),
        ]
        values = [
            rng.choice(missing_values) if rng.random() < 0.2 else float(v)
            for v in values
        ]
        sparse_value = float(n) if n % 90 == 0 else None
        outcome = rng.choice([x > 2, x > 2, False, None])
        yield *values, 0.1, sparse_value, None, rng.choice(
            ["a", "A", "", None, f"x{x > 0}"]
        ), outcome


def known(number):
    return number is not None and math.isfinite(number)


def iter_measure_pairs(rows):
    """Yield each pair of measures with the values and labels of rows where both are finite."""
    for (a, a_index), (b, b_index) in itertools.combinations(
        sorted(zip(MEASURES, range(7))), 2
    ):
        complete_rows = [
            row for row in rows if known(row[a_index]) and known(row[b_index])
        ]
        yield a, b, *([row[i] for row in complete_rows] for i in (a_index, b_index, -2))


def correlation(x, y, method="linear"):
    return (
        statistics.correlation(x, y, method=method)
        if len(set(x)) > 1 < len(set(y))
        else None
    )


def reference_correlations(rows):
    for a, b, x, y, _ in iter_measure_pairs(rows):
        yield a, b, len(x), correlation(x, y), correlation(x, y, "ranked")


@pytest.mark.parametrize("count", [400, 1, 0])
def test_ranks_use_pairwise_complete_rows(strained, count):
    rows = list(table())[:count]
    df = make_df(strained, SCHEMA, rows).repartition(5)
    assert_rows_equal(pairwise_correlations(df, MEASURES), reference_correlations(rows))


@pytest.mark.parametrize("count", [400, 0])
def test_ranks_are_computed_per_group(strained, count):
    rows = list(table())[:count]
    expected = [
        (*group, *stats)
        for group in {row[-2:] for row in rows}
        for stats in reference_correlations([row for row in rows if row[-2:] == group])
    ]
    df = (
        make_df(strained, SCHEMA, rows)
        .withColumnRenamed("label", "pair.x")
        .repartition(5)
    )
    assert_rows_equal(
        pairwise_correlations(df, MEASURES, by=["pair.x", "outcome"]), expected
    )


def centre_by_label(values, labels):
    groups = {
        label: [v for v, key in zip(values, labels) if key == label]
        for label in {*labels}
    }
    means = {
        label: statistics.mean(group_values) for label, group_values in groups.items()
    }
    return [value - means[label] for value, label in zip(values, labels)]


@pytest.mark.parametrize("count", [400, 1, 0])
def test_adjusted_correlations_use_group_mean_residuals(strained, count):
    rows, expected = list(table())[:count], []
    for a, b, x, y, labels in iter_measure_pairs(rows):
        within_groups = correlation(
            centre_by_label(x, labels), centre_by_label(y, labels)
        )
        expected.append(
            (a, b, len(x), len(set(labels)), correlation(x, y), within_groups)
        )
    df = make_df(strained, SCHEMA, rows).repartition(5)
    assert_rows_equal(adjusted_correlations(df, MEASURES, ["label"]), expected)


def test_adjusted_correlations_reveal_simpsons_paradox(spark):
    rows = [
        (site, 100 * site + n, 100 * site - n, site / 10)
        for site in range(3)
        for n in (1, 2)
    ]
    df = make_df(spark, "site int, x int, y int, z double", rows)
    actual = {
        row[:2]: row for row in adjusted_correlations(df, [*"xyz"], ["site"]).collect()
    }
    assert actual["x", "y"].pearson > 0.99 and actual[
        "x", "y"
    ].within_groups == pytest.approx(-1)
    assert actual["x", "z"].pearson > 0.99 and actual["x", "z"].within_groups is None


@pytest.mark.parametrize("by", [[], ["label"]])
@pytest.mark.parametrize("correlate", [pairwise_correlations, adjusted_correlations])
def test_correlation_plan_avoids_single_partition_and_cross_join(
    strained, correlate, by
):
    result_df = correlate(make_df(strained, SCHEMA, list(table())), MEASURES, by)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def cramers_v(pairs):
    bins, outcomes = (Counter(pair[axis] for pair in pairs) for axis in range(2))
    if len(bins) < 2 or len(outcomes) < 2:
        return None
    expected = {
        (b, o): bins[b] * outcomes[o] / len(pairs) for b in bins for o in outcomes
    }
    return math.sqrt(
        sum((pairs.count(c) - e) ** 2 / e for c, e in expected.items()) / len(pairs)
    )


@pytest.mark.parametrize("count", [400, 1, 0])
def test_outcome_by_factor_assigns_ties_to_same_bin(strained, count):
    rows, expected = list(table())[:count], []
    for i, factor in enumerate([*MEASURES, "label"]):
        bins = [row[i] for row in rows]
        if factor != "label":
            numbers = sorted(filter(known, bins))
            bins = [
                f"Q{1 + 4 * numbers.index(x) // len(numbers)}" if known(x) else None
                for x in bins
            ]
        pairs = [(label, bool(row[-1])) for label, row in zip(bins, rows)]
        effect_size = cramers_v([pair for pair in pairs if pair[0] is not None])
        for label in set(bins):
            expected.append(
                (
                    factor,
                    label,
                    bins.count(label),
                    pairs.count((label, True)),
                    effect_size,
                )
            )
    df = make_df(strained, SCHEMA, rows)
    assert_rows_equal(
        outcome_by_factor(df, F.col("outcome"), ["label"], MEASURES), expected
    )
