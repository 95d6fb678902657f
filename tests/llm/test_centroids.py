"""Test k-means clustering against a pure Python implementation of Lloyd's algorithm."""

import hashlib
import math
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crewbook.llm.centroids import MAX_DISTANCE, KMeansConfig, KMeansModel
from crewbook.llm.queries import embedding_clusters
from crewbook.scratch import save_step
from tests.compare import assert_rows_equal

SMALL_CLUSTERING = KMeansConfig(dimensions=3, clusters=5, iterations=4, scale=2)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, config):
    vectors = [
        (vec_id, [math.floor(config.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    sorted_by_hash = sorted(
        ("z" if vec_id is None else sha256(f"1:{vec_id}"), vector)
        for vec_id, vector in vectors
    )
    centroids = [vector for _, vector in sorted_by_hash[: config.clusters]]

    def find_nearest_centroid(vector):
        distances = (
            sum((x - y) ** 2 for x, y in zip(vector, centroid))
            for centroid in centroids
        )
        return min(
            (min(distance, MAX_DISTANCE), label)
            for label, distance in enumerate(distances)
        )

    for _ in range(config.iterations):
        labels = [find_nearest_centroid(vector)[1] for _, vector in vectors]
        for cluster in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [find_nearest_centroid(vector) for _, vector in vectors]
    inertias = [
        sum(d for d, label in assignments if label == cluster)
        for cluster in range(len(centroids))
    ]
    return centroids, [
        (
            vec_id,
            label,
            distance,
            min(inertias[label], MAX_DISTANCE),
            min(sum(inertias), MAX_DISTANCE),
        )
        for (vec_id, _), (distance, label) in zip(vectors, assignments)
    ]


def make_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    colliding_cols = (
        "vector",
        "cluster",
        "distance",
        "nearest",
        "lot",
        "inertia",
        "a.b",
    )
    vectors_df = spark.createDataFrame(table).repartition(3)
    return vectors_df.select("*", *(F.lit(1).alias(name) for name in colliding_cols))


def grid_rows():
    """Generate points on a coarse grid to force distance ties and duplicate initial centroids."""
    rng = random.Random(5)
    return [(n - 20, [rng.randrange(-3, 2) / 4 for _ in range(3)]) for n in range(200)]


INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, 2.0]),
    (903, [1.0] * 4),
    (904, [1.0, None, 1.0]),
    (905, [math.nan, 0.0, 0.0]),
    (906, [0.0, -math.inf, 0.0]),
]
CASES = {
    "ties": grid_rows()
    + INVALID_VECTORS
    + [(None, [9.0, -9.0, -0.0])]
    + [(7, [-5.1, 3.0, 0.2])] * 90,
    "fewer vectors than clusters": [
        (1, [0.1, 0.2, 0.3]),
        (None, [5.0] * 3),
        (1, [-4.0] * 3),
    ],
    "all equal": [(n, [1.0, -1.0, 0.3]) for n in range(9)],
    "huge": grid_rows() + [(n, [2.0**61, -(2.0**61), 1.0]) for n in range(500, 504)],
    "none usable": INVALID_VECTORS,
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_clusters_match_reference_kmeans(strained, case):
    centroids, expected = reference_kmeans(CASES[case], SMALL_CLUSTERING)
    model = KMeansModel(make_embeddings_df(strained, CASES[case]), SMALL_CLUSTERING)
    assert model.centroids == centroids
    assert_rows_equal(model.assignments(), expected)


@pytest.mark.parametrize("case", ["ties", "empty"])
def test_assigns_new_vectors_to_nearest_centroid(spark, case):
    centroids, _ = reference_kmeans(CASES[case], SMALL_CLUSTERING)
    new_rows = [(None, [-7.0, 2.0, 0.0]), *grid_rows()[:40] * 2]

    def find_nearest_centroid(vector):
        point = [math.floor(SMALL_CLUSTERING.scale * x) for x in vector]
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in centroids
        ]
        return min(enumerate(distances), key=lambda pair: pair[1], default=(None, None))

    model = KMeansModel(make_embeddings_df(spark, CASES[case]), SMALL_CLUSTERING)
    assigned_df = model.assign(make_embeddings_df(spark, new_rows + INVALID_VECTORS))
    assert_rows_equal(
        assigned_df,
        [(vec_id, *find_nearest_centroid(vector)) for vec_id, vector in new_rows],
    )


def test_assign_plan_has_no_python_udf_join_or_shuffle(spark):
    vectors_df = save_step(make_embeddings_df(spark, grid_rows()))
    assigned_df = KMeansModel(vectors_df, SMALL_CLUSTERING).assign(vectors_df)
    plan = assigned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|InArrow|Join|Exchange", plan)
        and plan.count("array_min") == 1
    )


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    centroids, rows = reference_kmeans(
        list(zip(table["vec_id"], table["embedding"])), KMeansConfig()
    )
    report = embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_rows_equal(
        report, [(*row, sha256(",".join(map(str, centroids[row[1]])))) for row in rows]
    )


def test_report_handles_empty_input(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
