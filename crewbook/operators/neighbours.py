"""Exact KNN search over numeric features with missing values, without comparing all pairs.

A *receiver* is missing a target feature and a *donor* has it. Their squared distance is the sum of
squared differences over their shared features, scaled by the ratio of total to shared features.
Ties are broken by ascending donor key, then ascending donor value.

1. Receivers with identical features are deduplicated into one *query* per missing target.
2. Queries with the same target and the same observed features form a *search space*. Within it,
   donors that match on those features collapse to one *point*, which needs only its first k donors.
3. A `GridIndex` over each search space's points gives every query a few candidates to rank.

Only the first two steps process every row, and both reduce the row count before shuffling.

Points are rebuilt for each search space, and larger tables have more missing-value patterns. Donors
with many distinct feature vectors therefore use a `DonorBlockIndex`, shared by all search spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from crewbook.functions.numbers import finite_or_null
from crewbook.operators.aggregates import top_per_key
from crewbook.operators.blocks import DonorBlockIndex
from crewbook.operators.columns import columns_of_type, quoted, require_numeric
from crewbook.operators.grid import CoordinateSqlBuilder, GridIndex
from crewbook.scratch import materialise, save_step
from crewbook.session import get_shuffle_partitions

# Up to about this many distinct donor vectors, replicating them per search space is cheap enough.
GRID_VECTORS = 20_000


def feature_value(name: str) -> Column:
    """Cast a feature to double, replacing NaN and infinite values with null."""
    return finite_or_null(F.col(quoted(name)).cast("double"))


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the features into an array. Array equality is null-safe for each element."""
    return F.array(*map(feature_value, features))


class DonorIndex:
    """A reusable nearest-neighbour index over the donors of the target features.

    A receiver only matches donors with the same values in the non-null columns `within`. Passing
    `receivers` limits the index to their missing-value patterns.
    """

    def __init__(
        self,
        donors: DataFrame,
        features: Sequence[str],
        targets: Sequence[str],
        key: str,
        k: int,
        *,
        within: Sequence[str] = (),
        receivers: DataFrame | None = None,
    ):
        require_numeric(donors, features, "donors")
        self._features = list(features)
        self._axes = CoordinateSqlBuilder(len(features))
        self._targets = [self._features.index(name) for name in targets]
        self._k = k
        self._within = list(within)
        self._search = [*within, "target", "known"]
        vectors, vector_cols = self._numbered(donors, key), [
            *within,
            *self._axes.each("x#"),
        ]
        self._value_type = self._per_target(vectors).schema["value"].dataType
        top_donors = self._first_k(vectors, vector_cols, [key])
        if (
            vectors.agg(F.approx_count_distinct(F.xxhash64(*vector_cols))).first()[0]
            > GRID_VECTORS
        ):
            saved_donors = save_step(
                top_donors.select(*vector_cols, F.col(key).alias("donor_key"))
            )
            self._index = DonorBlockIndex(saved_donors, within, self._axes)
        else:
            points = materialise(
                self._points(top_donors, key, self._searches(donors, receivers))
            )
            self._index = GridIndex(points, self._search, self._axes)

    def nearest(self, receivers: DataFrame) -> DataFrame:
        """Return up to k nearest donors per `within` group, feature `vector` and missing `target`.

        Each row has `donor_rank`, `donor_key`, `donor_value` and `distance`. Receivers that share
        no feature with any donor are omitted.
        """
        # The `lot` hash distributes queries across tasks and sorts faster than the feature columns.
        queries = (
            self._questions(receivers)
            .distinct()
            .selectExpr("xxhash64(*) AS lot", "*")
            .repartition(get_shuffle_partitions(receivers), "lot")
        )
        return (
            self._candidates(queries)
            .transform(
                self._first_k, queries.columns, ["near", "donor_key", "donor_value"]
            )
            .select(
                *self._within,
                feature_vector(self._axes.each("x#")).alias("vector"),
                F.get(F.lit(self._features), "target").alias("target"),
                "donor_rank",
                "donor_key",
                "donor_value",
                F.sqrt("near").alias("distance"),
            )
        )

    def _candidates(self, queries: DataFrame) -> DataFrame:
        """Join each query to candidate donors that include its k nearest."""
        matches = self._index.candidates(queries, self._k)
        query_cols = queries.columns
        if isinstance(self._index, DonorBlockIndex):
            return matches.withColumn(
                "donor_value", F.col("donor_value").cast(self._value_type)
            )
        return (
            matches.selectExpr(*query_cols, "near", "donors", "donors[0] AS first")
            .transform(self._first_k, query_cols, ["near", "first"])
            .selectExpr(*query_cols, "near", "inline(donors)")
        )

    def _first_k(
        self, df: DataFrame, keys: list[str], order: Sequence[Column | str]
    ) -> DataFrame:
        return top_per_key(df, keys, order, self._k, "donor_rank")

    def _numbered(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the features as `x0`, `x1`, etc., along with `within` and `extra_cols`."""
        int_cols = columns_of_type(df, IntegerType)
        features = (
            (F.col(quoted(name)) if name in int_cols else feature_value(name)).alias(
                f"x{axis}"
            )
            for axis, name in enumerate(self._features)
        )
        return df.select(*self._within, *features, *extra_cols)

    def _per_target(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per `target`, with that feature's `value`."""
        map_entries = ", ".join(f"{target}, x{target}" for target in self._targets)
        return df.selectExpr("*", f"explode(map({map_entries})) AS (target, value)")

    def _questions(self, receivers: DataFrame) -> DataFrame:
        """Build one query per missing target. Bit i of `known` is set if feature i is observed."""
        known_mask = self._axes.total("if(x# IS NULL, 0, shiftleft(1, #))")
        missing_targets = self._per_target(self._numbered(receivers)).where(
            "value IS NULL"
        )
        return missing_targets.selectExpr("* EXCEPT (value)", f"{known_mask} AS known")

    def _searches(self, donors: DataFrame, receivers: DataFrame | None) -> DataFrame:
        """List search spaces: at most one per target and feature subset, so safe to broadcast."""
        if receivers is not None:
            return self._questions(receivers).select("target", "known").distinct()
        return (
            donors.sparkSession.range(2**self._axes.count, numPartitions=1)
            .select(
                F.explode(F.lit(self._targets)).alias("target"),
                F.expr("int(id) AS known"),
            )
            .where("getbit(known, target) = 0")
        )

    def _points(
        self, top_donors: DataFrame, key: str, search_spaces: DataFrame
    ) -> DataFrame:
        """Project each vector's first k donors onto the points `p#` of each search space.

        Each point stores its own first k donors in `donors`.
        """
        donor_keys = F.sort_array(F.collect_list(F.struct(key)))[key].alias("donor_key")
        vectors = top_donors.groupBy(*self._within, *self._axes.each("x#")).agg(
            donor_keys
        )
        projected = (
            self._per_target(vectors)
            .where("value IS NOT NULL")
            .join(F.broadcast(search_spaces), "target")
            .selectExpr(
                *self._search,
                *self._axes.each("if(getbit(known, #) = 1, x#, NULL) AS p#"),
                "donor_key",
                "array_repeat(value, size(donor_key)) AS donor_value",
            )
            .dropna(how="all", subset=self._axes.each("p#"))
        )
        # A point's first k donors all come from the top k vectors, ranked by their first donor.
        point_cols = [*self._search, *self._axes.each("p#")]
        merged_donors = (
            "sort_array(flatten(collect_list(arrays_zip(donor_key, donor_value))))"
        )
        return (
            self._first_k(
                projected,
                point_cols,
                [F.expr("donor_key[0]"), F.expr("donor_value[0]")],
            )
            .groupBy(*point_cols)
            .agg(F.expr(f"slice({merged_donors}, 1, {self._k}) AS donors"))
            .withColumn("n", F.size("donors"))
        )
