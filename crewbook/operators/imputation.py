"""KNN imputation: fill missing numeric features with the mean of their nearest donors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import select_columns
from crewbook.operators.joins import left_enrich
from crewbook.operators.neighbours import DonorIndex, feature_value, feature_vector
from crewbook.scratch import save_step


class KnnImputer:
    """Indexes `donors` once, then imputes any number of DataFrames or micro-batches.

    Each target is imputed independently, from observed values only. A row that shares no feature
    with any donor falls back to the donor mean, or stays null if there are no donors. To impute a
    single DataFrame, pass it as `receivers` to reduce the index size.
    """

    def __init__(
        self,
        donors: DataFrame,
        features: Sequence[str],
        targets: Sequence[str],
        key: str,
        k: int = 10,
        receivers: DataFrame | None = None,
    ):
        self._features = features
        self._targets = targets
        self._index = DonorIndex(donors, features, targets, key, k, receivers=receivers)
        self._means = donors.agg(
            *(F.avg(feature_value(c)).alias(c) for c in targets)
        ).first()

    def fill(self, df: DataFrame) -> DataFrame:
        """Return `df` with the target columns cast to double and their missing values imputed."""
        aliases = {name: f"_fill_{index}" for index, name in enumerate(self._targets)}
        target = F.col("target")
        value = F.col("donor_value")
        means = (
            self._index.nearest(df)
            .groupBy(F.col("vector").alias("_vector"))
            .agg(
                *(
                    F.avg(F.when(target == c, value)).alias(alias)
                    for c, alias in aliases.items()
                )
            )
        )
        imputed = {
            name: F.coalesce(feature_value(name), alias, F.lit(self._means[name]))
            for name, alias in aliases.items()
        }
        keyed = df.withColumn("_vector", feature_vector(self._features))
        return select_columns(
            left_enrich(keyed, means, "_vector").withColumns(imputed), df.columns
        )


def knn_impute(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    key: str,
    k: int = 10,
) -> DataFrame:
    """Impute the `targets` of `df` using its own rows as donors; `key` breaks ties between them."""
    # Materialise the input, since the search reads the features several times.
    df = save_step(df)
    return KnnImputer(df, features, targets, key, k, receivers=df).fill(df)
