"""Centroid clustering of embeddings in whole numbers. Built from SQL functions alone.

Whole numbers add up alike in any order, so the clusters don't depend on partitioning or on repeated
tasks. The centroids are literals in the plan. A pass is one scan of the stored vectors, in which
each task sums up its own; one row per task and cluster is shuffled, however large a cluster is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.numbers import finite_or_null
from crewbook.scratch import save_step

Centroid = list[int]

# The largest long, at which distances and their sums stop.
MAX_DISTANCE = 2**63 - 1
_DECIMAL_SUM_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class KMeansConfig:
    """`clusters` centroids, moved `iterations` times. A component x becomes floor(`scale` * x)."""

    dimensions: int = 64
    clusters: int = 16
    iterations: int = 3
    scale: int = 64
    seed: int = 1

    def __post_init__(self):
        if min(self.dimensions, self.clusters, self.scale) < 1 or self.iterations < 0:
            raise ValueError(f"sizes must be positive: {self}")


class KMeansModel:
    """Lloyd's algorithm on `embeddings` (`vec_id`, `embedding`); its result is in `centroids`.

    A vector is left out if it is null, has another length, or has a null or non-finite component.
    The centroids start as the vectors with the smallest SHA-256 of `<seed>:<vec_id>`; a null id
    comes last, and equal ids go by their components. Fewer vectors make fewer centroids, and an
    empty table none. Repeated rows all count. A tie goes to the lower cluster, and a centroid
    without vectors stays where it is. Other columns are ignored.
    """

    def __init__(self, embeddings: DataFrame, settings: KMeansConfig = KMeansConfig()):
        self._settings = settings
        self._vectors = save_step(_quantise_embeddings(embeddings, settings))
        self._sum_type = _sum_type(self._vectors)
        self.centroids = _init_centroids(self._vectors, settings)
        for _ in range(settings.iterations):
            moved = self._moved_centroids()
            if moved == self.centroids:
                break
            self.centroids = moved

    def assignments(self) -> DataFrame:
        """Per vector: `vec_id`, its `cluster`, and its squared `distance` to that centroid.

        `cluster_inertia` and `inertia` sum the distances of its cluster and of all vectors. A
        figure too large for a long is `FARTHEST`.
        """
        assigned = save_step(self._assigned(self._vectors).drop("vector"))
        sums = assigned.groupBy("cluster").agg(
            F.sum(F.col("distance").cast(_DECIMAL_SUM_TYPE))
        )
        totals = {cluster: int(total) for cluster, total in sums.collect()}
        inertias = [
            min(totals.get(cluster, 0), MAX_DISTANCE)
            for cluster in range(len(self.centroids))
        ]
        return assigned.select(
            "*",
            _long_array(inertias)[F.col("cluster")].alias("cluster_inertia"),
            F.lit(min(sum(inertias), MAX_DISTANCE)).cast("long").alias("inertia"),
        )

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """`vec_id`, `cluster` and `distance` of other vectors, such as later arrivals, in one scan.

        The centroids stay where they are, and the same kinds of vectors are left out as in fitting.
        Without any centroid, cluster and distance are null.
        """
        return self._assigned(_quantise_embeddings(embeddings, self._settings)).drop(
            "vector"
        )

    def _assigned(self, vectors: DataFrame) -> DataFrame:
        choices = F.array(
            *(
                F.struct(_squared_distance(centroid), F.lit(cluster))
                for cluster, centroid in enumerate(self.centroids)
            )
        ).cast("array<struct<distance: long, cluster: int>>")
        nearest = vectors.withColumn("nearest", F.array_min(choices))
        return nearest.select("vec_id", "vector", "nearest.cluster", "nearest.distance")

    def _moved_centroids(self) -> list[Centroid]:
        components = (F.col("vector")[at] for at in range(self._settings.dimensions))
        sums = (F.sum(component.cast(self._sum_type)) for component in components)
        totals = (
            self._assigned(self._vectors)
            .groupBy("cluster")
            .agg(F.count("*"), *sums)
            .collect()
        )
        means = {row[0]: [int(total) // row[1] for total in row[2:]] for row in totals}
        return [
            means.get(cluster, centroid)
            for cluster, centroid in enumerate(self.centroids)
        ]


def _quantise_embeddings(embeddings: DataFrame, settings: KMeansConfig) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.isnotnull(finite_or_null(x)))
    return embeddings.where(
        (F.size(components) == settings.dimensions) & is_finite
    ).select(
        "vec_id",
        F.transform(components, lambda x: F.floor(x * settings.scale)).alias("vector"),
    )


def _sum_type(vectors: DataFrame) -> str:
    """Long, which is several times faster than decimal, if no sum of a column can overflow it."""
    extremes = F.min(F.array_min("vector")), F.max(F.array_max("vector"))
    count, lowest, highest = vectors.agg(
        F.count("*"), *map(F.zeroifnull, extremes)
    ).first()
    return (
        "long" if count * max(-lowest, highest) <= MAX_DISTANCE else _DECIMAL_SUM_TYPE
    )


def _init_centroids(vectors: DataFrame, settings: KMeansConfig) -> list[Centroid]:
    lot = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )
    drawn = vectors.withColumn("lot", lot).orderBy(F.asc_nulls_last("lot"), "vector")
    return [row.vector for row in drawn.limit(settings.clusters).collect()]


def _squared_distance(centroid: Centroid) -> Column:
    gaps = F.zip_with("vector", _long_array(centroid), F.try_subtract)
    squared = F.aggregate(
        gaps,
        F.lit(0).cast("long"),
        lambda total, gap: F.try_add(total, F.try_multiply(gap, gap)),
    )
    return F.coalesce(squared, F.lit(MAX_DISTANCE))


def _long_array(numbers: list[int]) -> Column:
    """A literal array, made with one call to the JVM instead of one per number."""
    return F.expr(f"array({', '.join(f'{number}L' for number in numbers)})").cast(
        "array<long>"
    )
