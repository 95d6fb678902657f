"""Employee attrition and segmentation models based on attendance features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.plans.attendance.summary import (
    ATTENDANCE_FEATURES,
    build_attendance_features,
)
from crewbook.plans.employees.repair import is_employed
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY

SEED = 7
_K_MEANS_MAX_ATTEMPTS = 10

# Hold out every fifth employee number as a test set.
_HOLDOUT_MODULUS = 5


def attrition_risk(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Estimate each employee's probability of having left by logistic regression on attendance."""
    labels = employees.groupBy(EMPLOYEE_KEY).agg(
        (~F.bool_or(is_employed())).alias("has_left")
    )
    features_df = (
        build_attendance_features(attendance, employees)
        .join(labels, EMPLOYEE_KEY)
        .selectExpr(
            "*",
            f"{EMPLOYEE_KEY} % {_HOLDOUT_MODULUS} = 0 AS is_test",
            "double(has_left) AS label",
        )
    )
    features_df = materialise(features_df).withColumn(
        "features", array_to_vector(F.array(*ATTENDANCE_FEATURES))
    )
    train_df = features_df.where("NOT is_test")
    (base_rate,) = train_df.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        scored = features_df.withColumn("risk", F.lit(base_rate).cast("double"))
    else:
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(train_df)
        scored = model.transform(features_df).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return scored.select(EMPLOYEE_KEY, "has_left", "is_test", "risk")


def employee_segments(
    attendance: DataFrame, employees: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Cluster employees by k-means on standardised attendance features; segment 1 is the largest."""
    features_df = _standardise_features(
        materialise(build_attendance_features(attendance, employees))
    )
    # Deduplicate points and weight them by count so that no two initial centroids coincide.
    points = materialise(features_df.groupBy("point").count())
    if points.count() > num_segments:
        clustered = _fit_k_means(points, num_segments).transform(
            _with_feature_vector(features_df)
        )
    else:
        clustered = features_df.withColumn("cluster", F.col("point"))
    sizes = clustered.groupBy("cluster").count()
    clusters_by_size = sizes.selectExpr(
        "sort_array(collect_list(struct(count, cluster)), false).cluster"
    )
    segment = F.array_position(clusters_by_size.scalar(), F.col("cluster")).cast("int")
    return clustered.select(
        EMPLOYEE_KEY, *ATTENDANCE_FEATURES, segment.alias("segment")
    )


def _with_feature_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))


def _fit_k_means(points: DataFrame, k: int) -> KMeansModel:
    """Fit k non-empty clusters, retrying with a new seed in the rare case that one is empty."""
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="cluster", maxIter=100, tol=5e-3
    )
    for attempt in range(_K_MEANS_MAX_ATTEMPTS):
        model = kmeans.setSeed(SEED + attempt).fit(_with_feature_vector(points))
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a cluster empty in all {_K_MEANS_MAX_ATTEMPTS} attempts"
    )


def _standardise_features(features_df: DataFrame) -> DataFrame:
    """Add `point`, an array of attendance feature z-scores, using 0 for constant features."""
    stats = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in ATTENDANCE_FEATURES)
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev and stddev > 1e-12 else F.lit(0.0)
        for name, (mean, stddev) in zip(ATTENDANCE_FEATURES, stats)
    ]
    return features_df.withColumn("point", F.array(*z_scores))
