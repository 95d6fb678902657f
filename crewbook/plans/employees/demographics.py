"""Impute missing birth year and marital status using k-nearest neighbours (KNN)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.dates import parse_year, extract_year_suffix
from crewbook.functions.labels import decode_binary, encode_labels
from crewbook.functions.numbers import round_half_even, truncate_to_int
from crewbook.functions.text import NULL_MARKER
from crewbook.operators.columns import select_columns
from crewbook.operators.imputation import knn_impute
from crewbook.operators.joins import join_lookup
from crewbook.operators.neighbours import DonorIndex, feature_vector
from crewbook.plans.employees.repair import (
    repair_status,
    repair_title,
    drop_identifying_columns,
)
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY

DEFAULT_NEIGHBOURS = 10

GENDER_CODES = {"Female": 0, "Male": 1}
MARITAL_CODES = {"Single": 0, "Married": 1}

BIRTH_YEAR = "year_of_birth"
MARITAL = "marital_code"
FEATURES = ("gender_code", MARITAL, "year_joined", "year_resigned", BIRTH_YEAR)
# The features whose imputed values are written back to the employee master.
IMPUTED_COLUMNS = (MARITAL, BIRTH_YEAR)


def with_features(employees: DataFrame) -> DataFrame:
    """Repair status and leaving dates, then add the `FEATURES`; `year_of_birth` becomes numeric.

    Features are unscaled and `year_resigned` is 0 for active employees, so neighbours have the
    same employment status wherever possible.
    """
    return repair_status(employees).withColumns(
        {
            "gender_code": encode_labels(F.col("gender"), GENDER_CODES),
            MARITAL: encode_labels(F.col("marital_status"), MARITAL_CODES),
            "year_joined": extract_year_suffix(F.col("date_joined")),
            "year_resigned": extract_year_suffix(
                F.col("date_resigned"), sentinel=NULL_MARKER, default=0
            ),
            BIRTH_YEAR: parse_year(F.col(BIRTH_YEAR)),
        }
    )


def imputation_features(employees: DataFrame) -> DataFrame:
    """Return the employee number and five numeric features of each record."""
    return with_features(employees).select(EMPLOYEE_KEY, *FEATURES)


def _decode_marital_status(married_above: float) -> Column:
    return decode_binary(F.col(MARITAL), *MARITAL_CODES, threshold=married_above)


def decode_imputed_features(imputed: DataFrame, married_above: float = 0) -> DataFrame:
    """Decode the `IMPUTED_COLUMNS` into an integer birth year and a marital status label."""
    year = truncate_to_int(round_half_even(F.col(BIRTH_YEAR)))
    return imputed.withColumns(
        {BIRTH_YEAR: year, "marital_status": _decode_marital_status(married_above)}
    )


def clean_employees(
    employees: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    married_above: float = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop identifying columns, repair records, and impute birth year and marital status.

    By default one married donor is enough to impute `Married`; `married_above=0.5` requires a
    majority. Columns outside the standard schema pass through only if listed in `keep`.
    """
    records = repair_title(drop_identifying_columns(employees, keep))
    imputed = knn_impute(
        with_features(records), FEATURES, IMPUTED_COLUMNS, EMPLOYEE_KEY, k
    )
    return select_columns(
        decode_imputed_features(imputed, married_above), records.columns
    )


def knn_imputed_features(
    employees: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Impute all five features without rounding, and count the values each record was missing."""
    missing_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in FEATURES))
    features = imputation_features(employees).withColumn("missing_count", missing_count)
    return knn_impute(features, FEATURES, FEATURES, EMPLOYEE_KEY, k)


def marital_vote_comparison(
    employees: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Compare imputed marital statuses under the any-married-donor and majority-vote rules."""
    features = imputation_features(employees).withColumn(
        "was_missing", F.isnull(MARITAL)
    )
    return (
        knn_impute(features, FEATURES, [MARITAL], EMPLOYEE_KEY, k)
        .where("was_missing")
        .select(
            EMPLOYEE_KEY,
            F.col(MARITAL).alias("married_share"),
            _decode_marital_status(0).alias("any_vote_status"),
            _decode_marital_status(0.5).alias("majority_status"),
        )
    )


def _birth_year_donors(features: DataFrame, k: int) -> DataFrame:
    index = DonorIndex(
        features, FEATURES, [BIRTH_YEAR], EMPLOYEE_KEY, k, receivers=features
    )
    return index.nearest(features).selectExpr(
        "vector",
        "donor_rank",
        "donor_key AS donor_employee_no",
        "donor_value AS donor_year_of_birth",
        "distance",
    )


def imputation_donors(employees: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """Return the donor records that are averaged to impute each missing birth year."""
    features = imputation_features(employees)
    receivers = features.where(F.isnull(BIRTH_YEAR))
    receiver_vectors = receivers.select(
        EMPLOYEE_KEY, feature_vector(FEATURES).alias("vector")
    )
    return join_lookup(
        receiver_vectors, _birth_year_donors(features, k), "vector"
    ).drop("vector")


def birth_year_donors_by_features(
    employees: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Return the nearest birth-year donors for each distinct combination of the other features."""
    donors = _birth_year_donors(imputation_features(employees), k)
    feature_exprs = [
        f"int(vector[{i}]) AS {name}"
        for i, name in enumerate(FEATURES)
        if name != BIRTH_YEAR
    ]
    return donors.selectExpr(*feature_exprs, "* EXCEPT (vector)")


def imputation_backtest(
    employees: DataFrame,
    neighbour_counts: Sequence[int] = (1, 5, 10, 20),
    folds: int = 5,
) -> DataFrame:
    """Cross-validate birth-year imputation for several values of k against a mean baseline.

    Folds are assigned by employee number, so a record is never imputed from its own duplicate.
    The neighbour search runs once for the largest k and is reused for the smaller values.
    """
    labelled = imputation_features(employees).where(F.isnotnull(BIRTH_YEAR))
    labelled = labelled.withColumn(
        "fold", F.expr(f"int(pmod({EMPLOYEE_KEY}, {folds}))")
    )
    other_folds = F.expr(f"explode(array_remove(sequence(0, {folds - 1}), fold))")
    holdout = materialise(
        labelled.groupBy("fold", *FEATURES)
        .agg(F.count("*").alias("rows"))
        .withColumns({"truth": F.col(BIRTH_YEAR), BIRTH_YEAR: F.expr("int(NULL)")})
        .withColumn("vector", feature_vector(FEATURES))
    )
    baselines = (
        holdout.withColumn("fold", other_folds)
        .groupBy("fold")
        .agg(F.expr("sum(truth * rows) / sum(rows) AS baseline"))
    )

    donors = labelled.withColumn("fold", other_folds)
    max_k = max(neighbour_counts)
    index = DonorIndex(
        donors,
        FEATURES,
        [BIRTH_YEAR],
        EMPLOYEE_KEY,
        max_k,
        within=["fold"],
        receivers=holdout,
    )
    mean_exprs = (
        f"avg(if(donor_rank <= {k}, donor_value, NULL)) AS fill_{k}"
        for k in neighbour_counts
    )
    predictions = (
        index.nearest(holdout).groupBy("fold", "vector").agg(*map(F.expr, mean_exprs))
    )

    def build_mae_sql(prediction: str) -> str:
        return f"sum(rows * abs({prediction} - truth)) / sum(rows)"

    mae_by_k = ", ".join(
        f"{k}, {build_mae_sql(f'coalesce(fill_{k}, baseline)')}"
        for k in neighbour_counts
    )
    # `baselines` has one row per fold, so it is safe to broadcast.
    return (
        holdout.join(F.broadcast(baselines), "fold")
        .join(predictions, ["fold", "vector"], "left")
        .selectExpr(
            "zeroifnull(sum(rows)) AS tested_rows",
            f"map({mae_by_k}) AS errors",
            f"{build_mae_sql('baseline')} AS baseline_error",
        )
        .selectExpr("*", "explode(errors) AS (k, mean_abs_error)")
        .select("k", "tested_rows", "mean_abs_error", "baseline_error")
    )
