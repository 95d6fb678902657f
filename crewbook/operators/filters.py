"""Row filters with explicit null handling."""

from __future__ import annotations

import operator
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Closed = Literal["both", "left", "right", "neither"]


def differs(left: Column, right: Column | float | str) -> Column:
    """Test for null-safe inequality."""
    return ~left.eqNullSafe(right)


_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": differs,
    ">=": operator.ge,
    ">": operator.gt,
}
_RANGE_ENDS = {
    "both": (">=", "<="),
    "left": (">=", "<"),
    "right": (">", "<="),
    "neither": (">", "<"),
}


def filter_compare(
    df: DataFrame, column: str, comparison: str, value: float | str
) -> DataFrame:
    """Filter rows by comparing `column` with a constant. Only `!=` keeps nulls."""
    return df.where(_COMPARISONS[comparison](F.col(column), value))


def filter_range(
    df: DataFrame, column: str, low: float, high: float, closed: Closed = "both"
) -> DataFrame:
    """Keep rows where `column` is between the bounds; `closed` sets which bounds are inclusive."""
    lower_op, upper_op = _RANGE_ENDS[closed]
    return filter_compare(
        filter_compare(df, column, lower_op, low), column, upper_op, high
    )


def filter_mismatch(df: DataFrame, actual: Column, expected: Column) -> DataFrame:
    """Keep rows where both values are non-null and differ, with no tolerance."""
    return df.where(actual != expected)
