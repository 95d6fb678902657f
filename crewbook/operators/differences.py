"""Diff two versions of a table that has no reliable key.

Rows are counted by digest on each side before the shuffle. Rows with equal counts on both sides
cannot change any column, so only the rest need to be unpivoted and counted by value. Full rows are
never shuffled, and a value or row that makes up a third of the table costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.numbers import to_number
from crewbook.operators.aggregates import sums
from crewbook.operators.columns import quoted, union_by_name
from crewbook.scratch import save_step

WHOLE_ROW = "*"

# Number of hash buckets for row digests. Caps the size of the broadcast of changed buckets.
LOTS = 2**21

_HASHED_AS_STORED = ("bigint", "int", "double", "timestamp")


def diff_tables(
    before: DataFrame, after: DataFrame, by_column: bool = True
) -> DataFrame:
    """Count values `kept`, `removed` and `added` per `column_name`, with whole rows under `*`.

    Duplicates count, comparison is null-safe, and a changed value is one removal and one addition.
    Row and column order are ignored. A column missing from one side is treated as null. If a
    column's type differs, numeric strings are compared as numbers. Empty tables yield zeros. Whole
    rows are identified by a 128-bit digest; if `by_column` is false, only whole rows are compared.
    """
    old_types = dict(before.dtypes)
    new_types = dict(after.dtypes)
    names = sorted(old_types | new_types)
    retyped = {
        name
        for name in old_types.keys() & new_types.keys()
        if old_types[name] != new_types[name]
    }

    def hash_rows(df: DataFrame, dtypes: dict[str, str], is_new: bool) -> DataFrame:
        strings = {
            name: _as_text(name, dtypes.get(name), name in retyped) for name in names
        }
        native_cols = (
            n for n in names if dtypes.get(n) in _HASHED_AS_STORED and n not in retyped
        )
        cells = (strings | {name: F.col(quoted(name)) for name in native_cols}).values()
        # xxhash64 skips nulls, so hash a null flag for each column too.
        hash_inputs = [*cells, *map(F.isnull, cells)]
        return df.select(
            F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
            F.xxhash64(F.lit(2), *reversed(hash_inputs)).alias("low"),
            F.array(*strings.values()).alias("cells"),
            F.lit(int(not is_new)).alias("before"),
            F.lit(int(is_new)).alias("after"),
        )

    sides = [hash_rows(before, old_types, False), hash_rows(after, new_types, True)]
    digest_counts = (
        union_by_name(sides).groupBy("high", "low").agg(*sums("before", "after"))
    )
    whole_row = F.lit(WHOLE_ROW).alias("column_name")
    if not by_column:
        return digest_counts.agg(whole_row, *_diff_count_aggs())

    bucket = F.col("low").bitwiseAND(LOTS - 1)
    bucket_if_changed = F.when(F.col("before") != F.col("after"), bucket).alias("lot")
    bucket_diffs = save_step(
        digest_counts.groupBy(bucket_if_changed).agg(*_diff_count_aggs())
    )
    changed_buckets = F.broadcast(bucket_diffs.select("lot").dropna())
    # With plain `posexplode`, Spark would build every row's array just to check it is non-empty.
    cell = F.posexplode_outer("cells").alias("place", "value")
    join_condition = bucket == F.col("lot")
    column_diffs = (
        union_by_name(
            side.join(changed_buckets, join_condition).select(cell, "before", "after")
            for side in sides
        )
        .groupBy("place", "value")
        .agg(*sums("before", "after"))
        .groupBy(F.lit(names)[F.col("place")].alias("column_name"))
        .agg(*_diff_count_aggs())
    )
    totals = bucket_diffs.agg(whole_row, *sums("kept", "removed", "added")).fillna(0)
    # Each column has one value per row of `before`, so kept = that row count - removed.
    before_count = F.expr("kept + removed AS earlier")
    all_columns = totals.select(
        F.explode(F.lit(names)).alias("column_name"), before_count
    )
    column_diffs = all_columns.join(column_diffs, "column_name", "left").fillna(0)
    return totals.union(
        column_diffs.selectExpr("column_name", "earlier - removed", "removed", "added")
    )


def _diff_count_aggs() -> list[Column]:
    """Build `kept`, `removed` and `added` aggregates from per-item `before` and `after` counts."""
    kept = F.least("before", "after")
    counts = {
        "kept": kept,
        "removed": F.col("before") - kept,
        "added": F.col("after") - kept,
    }
    return [
        F.coalesce(F.sum(count), F.lit(0)).alias(name) for name, count in counts.items()
    ]


def _as_text(name: str, kind: str | None, is_retyped: bool) -> Column:
    value = F.col(quoted(name)) if kind else F.lit(None)
    if kind == "timestamp":
        # Local time strings are ambiguous during the repeated hour of a DST transition.
        value = F.unix_micros(value)
    # Adding 0 normalises -0.0 to 0.0.
    text = (value + 0.0 if kind == "double" else value).cast("string")
    return (
        F.coalesce((to_number(text) + 0.0).cast("string"), text) if is_retyped else text
    )
