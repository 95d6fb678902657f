"""Association statistics: correlations between measures, and factors against a binary outcome.

Ranks come from cumulative sums over a histogram of values rather than from sorting rows, so even a
value shared by a third of all rows is reduced to a single row before the sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.numbers import finite_or_null
from crewbook.operators.aggregates import sums
from crewbook.operators.columns import (
    quoted,
    require_columns,
    require_numeric,
    union_by_name,
)
from crewbook.operators.joins import join_lookup
from crewbook.operators.ordering import SortedBlocks
from crewbook.scratch import save_step

_CELL = "struct<factor: string, label: string, value: double>"


def pairwise_correlations(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `pair_count`, `pearson` and `spearman` for each pair `measure_a` < `measure_b`.

    Uses pairwise deletion: each pair is ranked and correlated over the rows where both measures are
    finite, regardless of other columns. Ties get their average rank. Both correlations are null
    unless both measures vary in those rows. Every pair is returned, even for an empty table.

    With `by`, every pair is returned for each group present, including the null group.
    """
    names = sorted(set(measures))
    rows = save_step(
        _select_measures(df, names, by).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    cells = rows.select(
        "row", "stratum", F.posexplode("values").alias("measure", "value")
    ).dropna()
    ranked = join_lookup(
        cells, _mid_ranks(rows, len(names)), ["stratum", "measure", "value"]
    )
    pairs = (
        ranked.groupBy("row", "stratum")
        .agg(F.collect_list(F.struct("measure", "value", "ranks")).alias("cells"))
        .select("stratum", "cells", F.explode("cells").alias("x"))
        .select("stratum", "x", F.explode("cells").alias("y"))
        .where("x.measure < y.measure")
        .selectExpr(
            "stratum",
            "array(x.measure, y.measure) AS pair",
            "x.value AS x",
            "y.value AS y",
            "x.ranks[y.measure] AS x_rank",
            "y.ranks[x.measure] AS y_rank",
        )
    )
    strata = rows.select("stratum").distinct() if by else _single_stratum(df)
    return (
        union_by_name([pairs, _explode_pairs(strata, names)])
        .groupBy(
            *(F.col("stratum")[name].alias(name) for name in by), *_pair_names(names)
        )
        .agg(
            F.count("x").alias("pair_count"),
            _correlation("x", "y").alias("pearson"),
            _correlation("x_rank", "y_rank").alias("spearman"),
        )
    )


def adjusted_correlations(
    df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute `pair_count`, `group_count`, `pearson` and the `within_groups` correlation per pair.

    `within_groups` correlates deviations from the group means, so two measures related only through
    between-group differences score about 0. It is null unless each measure varies within some
    group. Null is treated as a regular group, and rows are selected by pairwise deletion as in
    `pairwise_correlations`. Runs in one scan and shuffles only a few sums per pair and group.
    """
    names = sorted(set(measures))
    first, second = (F.col("values")[F.col("pair")[side]] for side in range(2))
    paired = _explode_pairs(_select_measures(df, names, by), names)
    pairs = paired.select(
        "stratum", "pair", first.alias("x"), second.alias("y")
    ).dropna()
    moments = (
        union_by_name(
            [pairs, _explode_pairs(_single_stratum(df), names).drop("stratum")]
        )
        .groupingSets([["pair", "stratum"], ["pair"]], "pair", "stratum")
        .agg(
            (F.grouping("stratum") == 0).alias("is_group"),
            F.count("x").alias("rows"),
            *(_co_moment(x, y).alias(x + y) for x, y in ("xx", "yy", "xy")),
        )
    )
    is_group = F.col("is_group")

    def pooled_correlation(condition: Column) -> Column:
        xx, yy, xy = (
            F.sum(F.when(condition, F.col(name))) for name in ("xx", "yy", "xy")
        )
        return _clamp_correlation(F.try_divide(xy, F.sqrt(xx) * F.sqrt(yy)))

    return moments.groupBy(*_pair_names(names)).agg(
        F.max("rows").alias("pair_count"),
        F.count_if(is_group & (F.col("rows") > 0)).alias("group_count"),
        pooled_correlation(~is_group).alias("pearson"),
        pooled_correlation(is_group).alias("within_groups"),
    )


def _to_finite_double(name: str) -> Column:
    return finite_or_null(F.col(quoted(name)).cast("double"))


def _select_measures(
    df: DataFrame, names: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Select the grouping key as a non-null `stratum` and the measures as a `values` array."""
    require_numeric(df, names)
    require_columns(df, by)
    stratum = F.struct(*map(quoted, by)) if by else F.lit(0)
    return df.select(
        stratum.alias("stratum"),
        F.array(*map(_to_finite_double, names)).alias("values"),
    )


def _single_stratum(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(F.lit(0).alias("stratum"))


def _explode_pairs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replicate each row once per `pair` of indices into `names`."""
    pairs = F.lit(list(map(list, combinations(range(len(names)), 2)))).cast(
        "array<array<int>>"
    )
    return df.withColumn("pair", F.explode(pairs))


def _pair_names(names: list[str]) -> list[Column]:
    sides = enumerate(["measure_a", "measure_b"])
    return [
        F.lit(names)[F.col("pair")[side]].alias(output_col)
        for side, output_col in sides
    ]


def _mid_ranks(rows: DataFrame, num_measures: int) -> DataFrame:
    """Compute average `ranks` per `measure` and `value`, over the complete rows of each pair."""
    measure_indices = range(num_measures)
    histogram = (
        rows.select(
            "stratum", "values", F.posexplode("values").alias("measure", "value")
        )
        .where("value IS NOT NULL")
        .groupBy("stratum", "measure", "value")
        .agg(*(F.count(F.col("values")[n]).alias(f"tied_{n}") for n in measure_indices))
    )
    ordered = SortedBlocks.of(histogram, ["stratum", "measure"], ["value"])
    cumulative = ordered.running_sums(
        {f"through_{n}": F.col(f"tied_{n}") for n in measure_indices}
    )
    ranks = F.array(
        *(F.expr(f"through_{n} - (tied_{n} - 1) / 2") for n in measure_indices)
    )
    return cumulative.rows().select("stratum", "measure", "value", ranks.alias("ranks"))


def _both_vary(x: str, y: str) -> Column:
    """Check min < max for both columns, since rounding can give a constant a tiny variance."""
    return (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))


def _co_moment(x: str, y: str) -> Column:
    """Build an aggregate that sums the products of deviations from the means."""
    return F.when(_both_vary(x, y), F.covar_pop(x, y) * F.count(x)).otherwise(0.0)


def _correlation(x: str, y: str) -> Column:
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(_both_vary(x, y), _clamp_correlation(ratio))


def _clamp_correlation(ratio: Column) -> Column:
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)


def outcome_by_factor(
    df: DataFrame,
    outcome: Column,
    categorical_cols: Sequence[str],
    measures: Sequence[str],
    num_bands: int = 4,
) -> DataFrame:
    """Compute `row_count` and `outcome_count` per `factor` and `band`, and `cramers_v` per factor.

    Categorical columns get one band per value. Measures are binned into `num_bands` quantile bands
    starting at `Q1`, by the fraction of smaller values, so ties share a band. Missing values form
    the null band, which is excluded from Cramér's V. The statistic is null unless both band and
    outcome vary. A null `outcome` counts as false.
    """
    require_columns(df, categorical_cols)
    require_numeric(df, measures)
    cells = F.array(
        *(
            F.struct(F.lit(n), F.col(quoted(n)), F.lit(None)).cast(_CELL)
            for n in categorical_cols
        ),
        *(
            F.struct(F.lit(n), F.lit(None), _to_finite_double(n)).cast(_CELL)
            for n in measures
        ),
    )
    histogram = (
        df.select(outcome.alias("outcome"), F.inline(cells))
        .groupBy("factor", "label", "value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("outcome").alias("outcome_count"),
        )
    )
    non_null_count = F.when(F.isnotnull("value"), F.col("row_count"))
    quantile = F.expr(f"'Q' || (1 + {num_bands} * (through - row_count) div measured)")
    contingency = save_step(
        SortedBlocks.of(histogram, ["factor"], ["value", "label"])
        .running_sum("through", non_null_count, total="measured")
        .rows()
        .withColumn(
            "band", F.when(F.isnull("value"), F.col("label")).otherwise(quantile)
        )
        .groupBy("factor", "band")
        .agg(*sums("row_count", "outcome_count"))
    )
    return contingency.join(F.broadcast(_cramers_v(contingency)), "factor", "left")


def _cramers_v(contingency: DataFrame) -> DataFrame:
    """Compute `cramers_v` per factor. A binary outcome needs only one chi-squared term per band."""
    non_null_bands = contingency.where("band IS NOT NULL")
    totals = non_null_bands.groupBy("factor").agg(
        F.expr("double(sum(row_count)) AS n"),
        F.expr("double(sum(outcome_count)) AS hits"),
    )
    chi2_term = (
        "pow(outcome_count * n - row_count * hits, 2) / (row_count * hits * (n - hits))"
    )
    return (
        non_null_bands.join(
            F.broadcast(totals.where("0 < hits AND hits < n")), "factor"
        )
        .groupBy("factor")
        .agg(F.expr(f"if(count(*) > 1, sqrt(sum({chi2_term} / n)), NULL) AS cramers_v"))
    )
