"""Fuzzy string matching within a small edit distance, implemented as an equi-join.

Each phrase is split into `max_edits + 1` segments. Any text within the edit distance contains at
least one segment unchanged, near its original offset (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.operators.joins import join_lookup


def find_fuzzy_matches(
    texts: DataFrame, text_col: str, phrases: DataFrame, phrase_col: str, max_edits: int
) -> DataFrame:
    """Return distinct text/phrase pairs within `max_edits`, with the edit distance as `edits`."""
    seg_start = f"(size * part div {max_edits + 1})"
    seg_length = f"(size * (part + 1) div {max_edits + 1} - {seg_start})"
    segments = (
        phrases.select(phrase_col)
        .distinct()
        .withColumn("size", F.length(phrase_col))
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS part")
        .selectExpr(
            "*", f"substring({phrase_col}, {seg_start} + 1, {seg_length}) AS segment"
        )
    )
    max_phrase_length = phrases.select(F.max(F.length(phrase_col))).scalar()
    plans_sql = ", ".join(f"struct{plan}" for plan in _probe_plans(max_edits))
    probes = (
        texts.where(F.length(text_col) <= max_phrase_length + max_edits)
        .selectExpr(text_col, f"inline(array({plans_sql})) AS (growth, part, shift)")
        .selectExpr("*", f"length({text_col}) - growth AS size")
        .where(f"{seg_start} + shift >= 0")
        .selectExpr(
            "*",
            f"substring({text_col}, {seg_start} + shift + 1, {seg_length}) AS segment",
        )
    )
    return (
        join_lookup(probes, segments, ["size", "part", "segment"])
        .selectExpr(
            text_col, phrase_col, f"levenshtein({text_col}, {phrase_col}) AS edits"
        )
        .where(f"edits <= {max_edits}")
        .distinct()
    )


def _probe_plans(max_edits: int) -> list[tuple[int, int, int]]:
    """List the segment offsets to probe, as `(growth, part, shift)` tuples.

    `growth` is the text length minus the phrase length. At least one segment is unchanged, with at
    most `part` edits before it and the remaining edits after it.
    """
    return [
        (growth, part, shift)
        for growth in range(-max_edits, max_edits + 1)
        for part in range(max_edits + 1)
        for shift in range(-part, part + 1)
        if abs(growth - shift) <= max_edits - part
    ]
