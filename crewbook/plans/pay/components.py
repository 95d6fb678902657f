"""Pay component lookup, totals and validation, based on the salary dictionary."""

from __future__ import annotations

from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from crewbook.functions.numbers import finite_or_null, to_cents
from crewbook.functions.text import snake_case
from crewbook.operators.columns import columns_of_type, quoted
from crewbook.plans.pay.payslips import DEDUCTIONS, GROSS
from crewbook.sources.schemas import EMPLOYEE_KEY, SALARY_DICTIONARY

# Categories are identified by their index in this list.
CATEGORIES = SALARY_DICTIONARY.names

_TOTAL_COLUMN_BY_CATEGORY = {"earnings": GROSS, "deductions": DEDUCTIONS}


def component_lookup(salary_dictionary: DataFrame, salary: DataFrame) -> DataFrame:
    """Unpivot the dictionary's four category columns into one row per category and component."""
    return (
        salary_dictionary.select(
            F.posexplode(F.array(*CATEGORIES)).alias("category", "cell")
        )
        .where("trim(cell) != ''")
        .groupBy("category", snake_case(F.col("cell")).alias("component"))
        .agg(F.min(F.trim("cell")).alias("label"))
        .select(
            "*",
            F.expr("int(count(*) OVER (PARTITION BY component)) AS list_count"),
            F.col("component")
            .isin(columns_of_type(salary, DoubleType))
            .alias("has_column"),
        )
    )


def pay_component_totals(salary: DataFrame, salary_dictionary: DataFrame) -> DataFrame:
    """Sum each dictionary component per month, under the first category that lists it."""
    categories = (
        component_lookup(salary_dictionary, salary)
        .where("has_column")
        .groupBy("component")
        .agg(F.get(F.lit(CATEGORIES), F.min("category")).alias("category"))
    )
    amount_cols = [quoted(name) for name in columns_of_type(salary, DoubleType)]
    totals = (
        salary.unpivot("pay_month", amount_cols, "component", "amount")
        .where(finite_or_null(F.col("amount")) != 0)
        .groupBy("pay_month", "component")
        .agg(F.count("*").alias("payslip_count"), F.sum("amount").alias("total_amount"))
    )
    # Safe to broadcast: there is at most one category row per column of `salary`.
    return totals.join(F.broadcast(categories), "component").select(
        "pay_month", "component", "category", "payslip_count", "total_amount"
    )


def pay_component_check(salary: DataFrame, salary_dictionary: DataFrame) -> DataFrame:
    """Find payslips whose gross or total deduction differs from the sum of its listed components."""
    # Safe to collect: at most one row per category and column of `salary`.
    components = (
        component_lookup(salary_dictionary, salary).where("has_column").collect()
    )

    def build_comparison(category: str, total_col: str) -> Column:
        component_cols = [
            row.component for row in components if CATEGORIES[row.category] == category
        ]
        component_cents = (
            F.zeroifnull(to_cents(F.col(quoted(name)))) for name in component_cols
        )
        return F.struct(
            F.lit(category).alias("side"),
            EMPLOYEE_KEY,
            to_cents(F.col(total_col)).alias("stated_cents"),
            reduce(F.try_add, component_cents, F.expr("0L")).alias("component_cents"),
        )

    return (
        salary.select(
            "pay_id",
            F.inline(
                F.array(*starmap(build_comparison, _TOTAL_COLUMN_BY_CATEGORY.items()))
            ),
        )
        .where("stated_cents != component_cents")
        .withColumn(
            "difference_cents", F.try_subtract("stated_cents", "component_cents")
        )
    )
