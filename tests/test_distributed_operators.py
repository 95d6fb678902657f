"""Tests for operators that avoid large groups and cross joins, checked against brute force."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from crewbook.operators import grid
from crewbook.operators.columns import SchemaError
from crewbook.operators.components import connected_components
from crewbook.operators.fuzzy import find_fuzzy_matches
from crewbook.operators.hierarchy import Hierarchy
from crewbook.operators.imputation import knn_impute
from crewbook.operators.intervals import profile_overlaps
from crewbook.operators.neighbours import DonorIndex
from crewbook.operators.ordering import SortedBlocks
from crewbook.operators.quantiles import exact_quantiles, histogram
from crewbook.operators.set_overlap import find_overlapping_sets
from crewbook.operators.trimming import trim_until_stable
from tests import brute_force
from tests.compare import assert_rows_equal
from tests.rows import make_df


@pytest.fixture
def rng():
    return random.Random(5)


def as_doubles(vector):
    return [None if value is None else float(value) for value in vector]


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(20)}"])


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_window_functions_span_block_boundaries(strained, rng):
    rows = [
        (random_skewed_key(rng), pos, rng.choice([None, 1, 2, 7])) for pos in range(400)
    ]
    value = F.col("v")
    actual = (
        SortedBlocks.of(
            make_df(strained, "k string, place long, v long", rows), ["k"], ["place"]
        )
        .where(~F.col("place").between(60, 340))
        .running_sum("so_far", value, total="total")
        .lag("before", value)
        .lead("after", value)
    )
    expected = []
    for group in group_by_key(
        (row[0], row) for row in rows if not 60 <= row[1] <= 340
    ).values():
        values = [row[2] for row in group]
        running_sums = list(accumulate(v or 0 for v in values))
        for row, cumsum, lag, lead in zip(
            group, running_sums, [None, *values], [*values[1:], None]
        ):
            expected.append((*row, cumsum, running_sums[-1], lag, lead))
    assert_rows_equal(actual.rows(), expected)


def test_exact_quantiles_match_numpy(strained, rng):
    rows = [
        (random_skewed_key(rng), rng.choice([8.0, -0.0, 0.0, rng.gauss(8, 3)]))
        for _ in range(900)
    ]
    rows += [("single", 1.5), ("hot", None)]
    probabilities = {"low": 0, "a": 0.1, "b": 0.25, "c": 0.5, "high": 1}
    actual = exact_quantiles(
        make_df(strained, "k string, v double", rows), "v", probabilities, ["k"]
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        )
        for key, values in group_by_key(rows[:-1]).items()
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("task_entries", [1000, 10])
def test_single_task_and_distributed_trimming_match_reference(spark, rng, task_entries):
    rows = [
        (random_skewed_key(rng), round(rng.paretovariate(1.5), 1)) for _ in range(300)
    ]
    counts = histogram(make_df(spark, "k string, v double", rows), "v", ["k"])
    expected = []
    for key, values in group_by_key(rows).items():
        current, passes = values, 0
        while True:
            q1, q3 = np.quantile(current, [0.25, 0.75])
            inliers = [
                v
                for v in current
                if q1 - 3 * (q3 - q1) - 1e-9 <= v <= q3 + 3 * (q3 - q1) + 1e-9
            ]
            if inliers == current:
                break
            current, passes = inliers, passes + 1
        removed = len(values) - len(current)
        expected.append(
            (
                key,
                passes,
                len(current),
                removed,
                min(current),
                max(current),
                np.mean(current),
            )
        )
    assert max(row[1] for row in expected) > 1
    assert_rows_equal(
        trim_until_stable(counts, ["k"], task_entries=task_entries), expected
    )


@pytest.mark.parametrize(
    ("k", "limits"),
    [(10, {}), (3, {"START_CELLS": 1}), (1, {"START_CELLS": 20, "BROADCAST_CELLS": 0})],
)
def test_grid_index_finds_exact_nearest_donors(strained, rng, monkeypatch, k, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(grid, name, limit)

    def random_feature(typical_value):
        return rng.choices([typical_value, None, rng.randint(-3000, 9999)], [15, 4, 1])[
            0
        ]

    donors = [
        (
            rng.randrange(40),
            (
                random_feature(rng.randrange(2)),
                random_feature(rng.randint(1990, 2020)),
                random_feature(rng.randrange(30)),
            ),
        )
        for _ in range(400)
    ]
    donors += [(rng.randrange(40), (1, 2000, 15)) for _ in range(200)] + [
        (0, (None, None, None))
    ]
    df = make_df(
        strained, "key long, a int, b int, c int", [(key, *v) for key, v in donors]
    )
    expected = [
        (
            as_doubles(vector),
            "abc"[target],
            rank,
            key,
            value,
            math.sqrt(squared_distance),
        )
        for vector, target in product({v for _, v in donors}, range(3))
        if vector[target] is None
        for rank, (squared_distance, key, value) in enumerate(
            brute_force.nearest_donors(vector, donors, target, k), 1
        )
    ]
    assert_rows_equal(DonorIndex(df, "abc", "abc", "key", k).nearest(df), expected)


def test_imputation_falls_back_to_mean_and_leaves_all_null_feature_null(spark):
    rows = [
        (1, 10, None, None),
        (1, 10, None, None),
        (2, 40, None, None),
        (3, None, 5, None),
    ]
    df = make_df(spark, "key long, a int, b int, c int", rows)
    expected = [
        (1, 10.0, 5.0, None),
        (1, 10.0, 5.0, None),
        (2, 40.0, 5.0, None),
        (3, 20.0, 5.0, None),
    ]
    assert_rows_equal(knn_impute(df, "abc", "abc", "key"), expected)


def test_imputation_of_float_features_matches_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(grid, "START_CELLS", 10)

    def random_feature(stddev):
        return rng.choices([rng.gauss(0, stddev), None], [6, 1])[0]

    donors = [
        (key, (random_feature(0.01), random_feature(0.02), random_feature(0.5)))
        for key in range(300)
    ]
    rows = [(key, math.nan if a is None else a, b, c) for key, (a, b, c) in donors]
    df = make_df(spark, "key long, a double, b double, c double", rows)
    expected = [
        (
            key,
            *(
                brute_force.impute_value(vector, donors, target, 5)
                for target in range(3)
            ),
        )
        for key, vector in donors
    ]
    assert_rows_equal(knn_impute(df, "abc", "abc", "key", 5), expected)


def test_imputation_rejects_non_numeric_features(spark):
    with pytest.raises(SchemaError, match="non-numeric columns: b"):
        knn_impute(make_df(spark, "key long, a int, b string", []), "ab", "a", "key")


def test_coarsest_grid_level_is_bounded_for_wide_value_ranges(spark):
    coordinates = (
        f"int(pmod(xxhash64(id, {axis}), 10000000)) AS p{axis}" for axis in range(2)
    )
    points = spark.range(18_000).selectExpr("0 AS space", "1 AS n", *coordinates)
    sizes = [
        level.count()
        for level in grid.GridIndex(
            points, ["space"], grid.CoordinateSqlBuilder(2)
        )._levels
    ]
    assert sizes[0] <= grid.START_CELLS and sizes[-1] == 18_000


@pytest.mark.parametrize("shape", ["random", "long tails"])
def test_hierarchy_handles_chains_leading_into_cycles(spark, rng, shape):
    if shape == "random":
        parent = {n: rng.choice([None, *(set(range(200)) - {n})]) for n in range(200)}
    else:
        # A rooted chain, a 37-node cycle, and a chain whose lower IDs lead into a 2-node cycle.
        parent = {n: n + 1 for n in range(300)} | {99: None, 136: 100, 299: 298}
    expected_chains = []
    descendants = defaultdict(list)
    for node in parent:
        ancestors, current = [], parent[node]
        while current is not None and current not in ancestors:
            ancestors.append(current)
            current = parent[current]
        root, depth = (
            ([node, *ancestors][-1], len(ancestors))
            if current is None
            else (None, None)
        )
        expected_chains.append((node, parent[node], root, depth, node in ancestors))
        for ancestor in set(ancestors) - {node}:
            descendants[ancestor].append(node)

    hierarchy = Hierarchy(
        make_df(spark, "node long, parent long", list(parent.items()))
    )
    assert_rows_equal(hierarchy.chains(), expected_chains)
    totals = hierarchy.roll_up(
        hierarchy.links.selectExpr("node", "1L AS size", "node AS weight")
    )
    assert_rows_equal(
        totals, [(node, len(ids), sum(ids)) for node, ids in descendants.items()]
    )


def test_connected_components_of_path_star_and_pair(spark):
    path = [(n, n + 1) for n in range(99)]
    star = [(999, n) for n in range(200, 500)]
    edges = [*path, *star, (-5, -6), (-6, -5)]
    actual = connected_components(
        make_df(spark, "a long, b long", [*edges, (700, 700)])
    )
    components = [range(100), [*range(200, 500), 999], [-6, -5]]
    assert_rows_equal(
        actual, [(node, min(ids), len(ids)) for ids in components for node in ids]
    )


def test_overlap_profile_across_slot_boundaries(spark, rng):
    starts = [
        (key, rng.randrange(-40, 40)) for key in range(60) for _ in range(1 + key % 15)
    ]
    rows = [
        (key, start, start + rng.randint(1, 6)) for key, start in starts + starts[::9]
    ]
    expected = []
    for key, intervals in group_by_key(
        (key, range(a, b)) for key, a, b in rows
    ).items():
        depth = Counter(instant for interval in intervals for instant in interval)
        overlapping = sum(
            any(depth[instant] > 1 for instant in interval) for interval in intervals
        )
        expected.append(
            (
                key,
                len(intervals),
                overlapping,
                depth.total(),
                len(depth),
                max(depth.values()),
            )
        )
    df = make_df(spark, "k long, a long, b long", rows)
    assert_rows_equal(profile_overlaps(df, "k", "a", "b", slot_length=6), expected)


@pytest.mark.parametrize("chunk_sets", [256, 4])
def test_overlapping_sets_with_high_frequency_members(spark, rng, chunk_sets):
    rows = [(rng.randrange(40), rng.randrange(50)) for _ in range(160)]
    rows += (
        [(s, -1) for s in range(35)]
        + [(s, -2) for s in range(28, 40)]
        + [(None, 1), (1, None)]
    )
    sets = {
        s: {m for _, m in pairs}
        for s, pairs in groupby(sorted(rows[:-2]), lambda row: row[0])
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    assert_rows_equal(
        find_overlapping_sets(
            make_df(spark, "s int, m int", rows), "s", "m", chunk_sets
        ),
        expected,
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_finds_all_pairs_within_max_edits(spark, rng, max_edits):
    texts = {"".join(rng.choices("abé😀", k=rng.randrange(10))) for _ in range(400)}
    phrases = rng.sample(sorted(texts), 60) + [""]
    actual = find_fuzzy_matches(
        make_df(spark, "text string", [*zip(texts), (None,)]),
        "text",
        make_df(spark, "phrase string", list(zip(phrases))),
        "phrase",
        max_edits,
    )
    distances = {
        (t, p, brute_force.edit_distance(t, p)) for t, p in product(texts, phrases)
    }
    assert_rows_equal(actual, [row for row in distances if row[2] <= max_edits])
