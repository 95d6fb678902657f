"""Matching of free-text leave remarks against a manually maintained list of reason phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.functions.text import MISSING_TOKENS, NULL_MARKER, fold_text, is_blank
from crewbook.operators.cleaning import fill_nulls, replace_values
from crewbook.operators.fuzzy import find_fuzzy_matches
from crewbook.operators.joins import (
    exclude_flagged,
    join_lookup,
    keep_known_keys,
    left_enrich,
    flag_known_keys,
)
from crewbook.operators.sketches import frequent_values
from crewbook.plans.leave.records import with_lag
from crewbook.scratch import materialise
from crewbook.sources.schemas import EMPLOYEE_KEY

MAX_EDIT_DISTANCE = 2


def _listed_remarks(reason_phrases: DataFrame) -> DataFrame:
    return reason_phrases.selectExpr("phrase AS remarks")


def _drop_blank_remarks(leaves: DataFrame) -> DataFrame:
    return leaves.where(~is_blank(F.col("remarks")))


def count_remarks(leaves: DataFrame) -> DataFrame:
    """Count the occurrences of each non-blank remark as `uses`."""
    return (
        _drop_blank_remarks(leaves).groupBy("remarks").agg(F.count("*").alias("uses"))
    )


def leave_reason_flags(
    leaves: DataFrame, employees: DataFrame, reason_phrases: DataFrame
) -> DataFrame:
    """Return each record's lag and reason flag: `1` if listed, `0` if missing, else the remark."""
    employee_leaves = keep_known_keys(with_lag(leaves), employees, EMPLOYEE_KEY)
    missing_replacements = dict.fromkeys([None, NULL_MARKER, *MISSING_TOKENS], "0")
    return (
        flag_known_keys(
            employee_leaves, _listed_remarks(reason_phrases), "remarks", "is_listed"
        )
        .transform(replace_values, "remarks", missing_replacements)
        .transform(fill_nulls, "0", ["leave_type", "apply_type"])
        .selectExpr(
            EMPLOYEE_KEY,
            "leave_type",
            "apply_type",
            "if(is_listed, '1', remarks) AS reason_provided",
            "lag AS days_between",
        )
    )


def unlisted_remark_matches(leaves: DataFrame, reason_phrases: DataFrame) -> DataFrame:
    """Fuzzy-match each unlisted remark to the closest phrase within `MAX_EDIT_DISTANCE`, if any."""
    unlisted = exclude_flagged(
        count_remarks(leaves), _listed_remarks(reason_phrases), "remarks"
    )
    unlisted = materialise(unlisted.withColumn("typed", fold_text(F.col("remarks"))))
    phrase_lookup = reason_phrases.groupBy(
        fold_text(F.col("phrase")).alias("meant")
    ).agg(F.min("phrase").alias("phrase"))
    matches = find_fuzzy_matches(
        unlisted, "typed", phrase_lookup, "meant", MAX_EDIT_DISTANCE
    )
    best_matches = (
        join_lookup(matches, phrase_lookup, "meant")
        .groupBy("typed")
        .agg(F.min(F.struct("edits", "phrase")).alias("closest"))
    )
    return left_enrich(unlisted, best_matches, "typed").selectExpr(
        "remarks",
        "uses",
        "closest.phrase AS closest_phrase",
        "closest.edits AS edit_distance",
    )


def approx_frequent_remarks(
    leaves: DataFrame, reason_phrases: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find remarks with a share of at least `min_share`, using a sketch to avoid shuffling text."""
    frequent = frequent_values(_drop_blank_remarks(leaves), "remarks", min_share)
    flagged = flag_known_keys(
        frequent, _listed_remarks(reason_phrases), "remarks", "is_listed"
    )
    return flagged.withColumnRenamed("estimate", "use_estimate")
