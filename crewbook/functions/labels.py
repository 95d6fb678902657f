"""Encode and decode categorical labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_labels(text: Column, codes: Mapping[str, int]) -> Column:
    """Map each label to its code by exact match; null for unknown labels."""
    return F.coalesce(*(F.when(text == label, code) for label, code in codes.items()))


def decode_binary(
    score: Column, negative_label: str, positive_label: str, threshold: float = 0
) -> Column:
    """Return `positive_label` above `threshold`, else `negative_label`; null for a null score."""
    return F.when(score > threshold, positive_label).when(
        F.isnotnull(score), negative_label
    )


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the name of the first matching rule, or `default`. Null conditions count as false."""
    (name, condition), *rest = rules.items()
    case_expr = F.when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(default)
