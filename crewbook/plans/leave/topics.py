"""Group free-text leave remarks into topics without a list of accepted phrases."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.functions.labels import first_match
from crewbook.functions.text import fold_text
from crewbook.operators.fuzzy import find_fuzzy_matches
from crewbook.operators.joins import exclude_flagged, join_lookup, left_enrich
from crewbook.plans.leave.remarks import MAX_EDIT_DISTANCE, count_remarks
from crewbook.scratch import save_step

# Seed keywords used to label groups. If a phrase matches several topics, the first listed is used.
TOPIC_KEYWORDS = {
    "family": (
        "family child children baby son daughter wife husband mother father parent grandparent "
        "sister brother cousin niece nephew relative wedding engagement funeral memorial"
    ),
    "illness": (
        "sick sickness ill illness unwell fever cold flu cough covid pain headache stomach tooth "
        "eye knee wrist ankle sprained injury blood doctor dentist clinic hospital medical surgery "
        "vaccine vaccination"
    ),
    "transport": "transport bus train ferry road traffic fuel vehicle car motorbike bicycle",
    "study": "exam examination test course class lecture training refresher revision school",
    "official": "bank licence license registry court hearing police visa passport voting paperwork",
    "festival": "festival fair fête ceremony celebration pilgrimage temple",
    "household": "house roof repair moving lodging hostel harvest farm power gas water",
    "rest": "rest tired fatigue",
    "personal": "personal private affair errand",
}
OTHER = "other"

# Minimum characters per edit needed to distinguish a typo from a different word.
_LETTERS_PER_EDIT = 4

_WORD_PATTERN = r"\p{L}{3,}+"
# A stem is up to the first five letters of a word, excluding a plural suffix.
_STEM_PATTERN = r"^\p{L}{3}(?:(?!s\z)\p{L}){0,2}"


def leave_remark_topics(
    leaves: DataFrame, topics: Mapping[str, str] = TOPIC_KEYWORDS
) -> DataFrame:
    """Return one row per distinct remark with its `uses`, canonical `reason` and `topic`.

    Remarks are split into clauses, and misspelled clauses are mapped to a more frequent spelling.
    The resulting phrases are grouped by shared word stems. Both steps are learnt from the remarks;
    the seed keywords in `topics` supply the labels. A group without seed keywords is labelled with
    its own keyword, and a phrase that matches no topic or group defaults to `other`. A remark's
    reason is the clause that most directly matches a named topic, with ties broken by position.
    """
    remarks = save_step(
        count_remarks(leaves).withColumn("remark_id", F.sha2("remarks", 256))
    )
    clauses = (
        remarks.select(
            "remark_id", "uses", F.posexplode(F.split("remarks", r"[,;.!?\n]| - "))
        )
        .select("remark_id", "uses", "pos", fold_text(F.col("col")).alias("clause"))
        .where(F.col("clause").rlike(r"\p{L}"))
    )
    clause_counts = save_step(clauses.groupBy("clause").agg(F.sum("uses").alias("n")))
    canonical = save_step(_canonicalise_clauses(clause_counts))
    clause_topics = join_lookup(
        canonical,
        _assign_topics(canonical.select("reason").distinct(), topics),
        "reason",
    )
    best_clause = F.min(F.struct("remoteness", "pos", "reason", "topic")).alias("best")
    reasons = (
        join_lookup(clauses, clause_topics, "clause")
        .groupBy("remark_id")
        .agg(best_clause)
    )
    return remarks.join(reasons, "remark_id", "left").select(
        "remarks",
        "uses",
        "best.reason",
        F.coalesce("best.topic", F.lit(OTHER)).alias("topic"),
    )


def _assign_topics(reasons: DataFrame, topics: Mapping[str, str]) -> DataFrame:
    """Assign a `topic` to each `reason`, by seed keyword or by shared word stem.

    Reasons that share a stem form a group, labelled by majority vote of its seeded members. A
    reason without seed keywords is assigned to a group, preferring labelled groups and then the
    stem with the highest TF-IDF weight across all reasons. `remoteness` is 0 for a direct seed
    match, 1 for a topic inherited from a labelled group, and 2 otherwise.
    """
    seed_conditions = {
        name: _contains_any_word("reason", words) for name, words in topics.items()
    }
    seeded = reasons.withColumn(
        "seed",
        first_match(seed_conditions) if seed_conditions else F.lit(None).cast("string"),
    )
    stems = (
        seeded.withColumn(
            "word", F.explode(F.regexp_extract_all("reason", F.lit(_WORD_PATTERN), 0))
        )
        .where(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .groupBy(
            "reason", "seed", F.regexp_extract("word", _STEM_PATTERN, 0).alias("stem")
        )
        .agg(F.min("word").alias("word"))
    )
    votes = stems.groupBy("stem", "seed").agg(
        F.count("*").alias("size"),
        F.count("seed").alias("votes"),
        F.min("word").alias("word"),
    )
    groups = votes.groupBy("stem").agg(
        F.sum("size").alias("size"),
        F.min("word").alias("key_word"),
        F.expr("if(2 * max(votes) > sum(votes), max_by(seed, votes), NULL) AS name"),
    )
    tf_idf = F.col("size") * F.log1p(
        reasons.select(F.count("*")).scalar() / F.col("size")
    )
    ranking_key = F.struct(
        F.isnotnull("name").alias("is_named"), "weight", "key_word", "name"
    )
    best_groups = (
        join_lookup(
            stems, groups.where("size > 1").withColumn("weight", tf_idf), "stem"
        )
        .groupBy("reason")
        .agg(F.max(ranking_key).alias("group"))
    )
    return left_enrich(seeded, best_groups, "reason").selectExpr(
        "reason",
        "coalesce(seed, group.name, group.key_word) AS topic",
        "int(seed IS NULL) + int(coalesce(seed, group.name) IS NULL) AS remoteness",
    )


def _contains_any_word(column: str, words: str) -> Column:
    """Check whether `column` contains any of `words`, or its plural, as a whole word."""
    alternation = "|".join(map(re.escape, words.split()))
    return F.col(column).rlike(rf"(?<!\p{{L}})(?:{alternation})(?:e?s)?(?!\p{{L}})")


def _find_misspellings(clauses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fuzzy-match clauses to `candidates`, returning each matched `reason` with its `weight`."""
    reasons = candidates.selectExpr("clause AS reason", "n AS weight")
    matches = find_fuzzy_matches(
        clauses, "clause", reasons, "reason", MAX_EDIT_DISTANCE
    )
    valid_matches = matches.where(f"edits * {_LETTERS_PER_EDIT} <= length(reason)")
    return join_lookup(valid_matches, reasons, "reason")


def _canonicalise_clauses(clause_counts: DataFrame) -> DataFrame:
    """Map each `clause` to its canonical spelling, `reason`, defaulting to the clause itself."""
    # A correction must be more frequent than the misspelling, so skip candidates that occur once.
    matches = _find_misspellings(clause_counts, clause_counts.where("n > 1")).join(
        clause_counts, "clause"
    )
    variants = save_step(matches.where("weight > n"))
    canonical_matches = exclude_flagged(
        variants, variants.selectExpr("clause AS reason"), "reason"
    )
    best_match = F.min(F.struct("edits", F.expr("-weight AS rarity"), "reason"))[
        "reason"
    ]
    corrections = canonical_matches.groupBy("clause").agg(best_match.alias("reason"))
    corrected = clause_counts.join(corrections, "clause", "left")
    return corrected.select("clause", F.coalesce("reason", "clause").alias("reason"))
