"""Regression models that predict net pay from the other amounts on a payslip."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crewbook.functions.labels import first_match
from crewbook.functions.numbers import finite_or_null
from crewbook.operators.columns import columns_of_type
from crewbook.plans.pay.payslips import (
    DEDUCTIONS,
    GAP_TOLERANCE,
    GROSS,
    NET,
    TOTALS,
    nullify_non_finite_amounts,
    with_gap,
)

SEED = 7

# Hold out one in five valid payslips as a test set.
_HOLDOUT_MODULUS = 5


def _assemble_features(payslips: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Select net pay and assemble `feature_cols` into a vector, filling missing features with 0."""
    amounts = payslips.select(NET, *feature_cols).fillna(0.0, feature_cols)
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        amounts
    )


def net_pay_feature_importance(
    salary: DataFrame, num_trees: int = 12, max_depth: int = 5
) -> DataFrame:
    """Rank the amount columns by feature importance in a random forest that predicts net pay."""
    amount_cols = columns_of_type(salary, DoubleType)
    feature_cols = [name for name in amount_cols if name != NET]
    payslips = nullify_non_finite_amounts(salary, amount_cols).where(F.isnotnull(NET))
    importances = [0.0] * len(feature_cols)
    if not payslips.isEmpty():
        forest = RandomForestRegressor(
            labelCol=NET,
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="0.6",
            seed=SEED,
        )
        importances = forest.fit(
            _assemble_features(payslips, feature_cols)
        ).featureImportances.toArray()
    ranking = pa.table(
        {"feature_name": feature_cols, "importance": importances}
    ).sort_by([("importance", "descending"), ("feature_name", "ascending")])
    ranks = pa.array(range(1, len(feature_cols) + 1), pa.int32())
    return salary.sparkSession.createDataFrame(
        ranking.append_column("importance_rank", ranks)
    )


def net_pay_estimate(salary: DataFrame) -> DataFrame:
    """Estimate every payslip's net pay with a linear regression trained on reconciled payslips.

    Gross and deductions nearly determine net pay, but suspect payslips often lack one of them.
    Those fall back to a second model that uses only the individual pay components.
    """
    component_cols = [
        name for name in columns_of_type(salary, DoubleType) if name not in TOTALS
    ]
    split_conditions = {
        "suspect": F.expr(
            f"({NET} != 0 AND {GROSS} != 0 AND gap < {GAP_TOLERANCE}) IS NOT TRUE"
        ),
        "test": F.expr(f"pay_id % {_HOLDOUT_MODULUS} = 0"),
    }
    payslips = nullify_non_finite_amounts(with_gap(salary), component_cols)
    payslips = payslips.withColumn("row_role", first_match(split_conditions, "train"))
    train_df = payslips.where("row_role = 'train'")
    (mean_net,) = train_df.agg(F.avg(NET)).first()
    estimate = F.lit(mean_net).cast("double")
    if mean_net is not None:
        has_totals = F.expr(f"{GROSS} != 0 AND {DEDUCTIONS} IS NOT NULL")
        totals_estimate = F.when(
            has_totals, _fit_linear_regression(train_df, [GROSS, DEDUCTIONS])
        )
        components_estimate = (
            _fit_linear_regression(train_df, component_cols)
            if component_cols
            else estimate
        )
        estimate = F.coalesce(totals_estimate, components_estimate, estimate)
    return payslips.select("pay_id", "row_role", estimate.alias("estimated_net"))


def _fit_linear_regression(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit net pay by least squares in one pass and return the prediction as a column expression."""
    # A small ridge penalty keeps the solution unique when features are collinear.
    regression = LinearRegression(labelCol=NET, solver="normal", regParam=1e-3)
    model = regression.fit(_assemble_features(train_df, feature_cols))
    weights = model.coefficients.toArray().tolist()
    terms = (F.zeroifnull(name) * weight for name, weight in zip(feature_cols, weights))
    return finite_or_null(sum(terms, F.lit(model.intercept)))
