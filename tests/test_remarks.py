"""Tests for matching and classifying free-text remarks. The remarks and typos are synthetic."""

import re
from collections import Counter

import pytest

from crewbook.functions.text import MISSING_TOKENS, NULL_MARKER
from crewbook.plans.leave import queries
from crewbook.plans.leave.topics import leave_remark_topics
from crewbook.plans.models.queries import remark_tag_backtest
from crewbook.plans.models.remark_tags import leave_remark_tags
from tests.brute_force import edit_distance
from tests.compare import assert_rows_equal
from tests.rows import make_table_df


def test_unlisted_remarks_match_closest_phrase(spark, messy_dir, messy):
    def normalize(text):
        return re.sub("[ \t\r\n]+", " ", text.lower()).strip(" ")

    phrases = {row["phrase"] for row in messy["reason_phrases"]} - {None}
    excluded = {None, NULL_MARKER, *MISSING_TOKENS, *phrases}
    expected = []
    for remark, count in Counter(row["remarks"] for row in messy["leaves"]).items():
        if remark not in excluded:
            distance, phrase = min(
                (edit_distance(normalize(remark), normalize(p)), p) for p in phrases
            )
            expected.append(
                (
                    remark,
                    count,
                    *((phrase, distance) if distance <= 2 else (None, None)),
                )
            )
    assert_rows_equal(queries.unlisted_remark_matches(spark, messy_dir), expected)


def test_topics_are_robust_to_typos_and_extra_text(spark):
    common = {
        "Clinic visit": ("clinic visit", "illness"),
        "Bus did not run": ("bus did not run", "transport"),
        "Goat went missing": ("goat went missing", "other"),
    }
    rare = {
        "CLNIC  visit": ("clinic visit", "illness"),
        "Bsu did not run; told the foreman": ("bus did not run", "transport"),
        "see note, " * 400 + "cousins arrived": ("cousins arrived", "family"),
        "Goat wnet missing": ("goat went missing", "other"),
        "Business": ("business", "other"),
        "??": (None, "other"),
    }
    remarks = [*common] * 50 + [*rare, None, "\\N", "N/A"]
    actual = leave_remark_topics(
        make_table_df(spark, "leaves", [{"remarks": text} for text in remarks])
    )
    assert_rows_equal(
        actual,
        [
            (text, remarks.count(text), *labels)
            for text, labels in (common | rare).items()
        ],
    )


def test_topics_are_inferred_for_remarks_without_seed_words(spark):
    expected = {
        "Doctor says migraine": "illness",
        "Bad migraines": "illness",
        "Curfew in town": "curfew",
        "Curfew extended": "curfew",
        "Curfews": "curfew",
        "Goat ran away": "goat",
        "Buying goats": "goat",
        "Eclipse": "other",
    }
    leaves = make_table_df(spark, "leaves", [{"remarks": text} for text in expected])
    assert_rows_equal(
        leave_remark_topics(leaves).select("remarks", "topic"), expected.items()
    )
    unseeded = leave_remark_topics(leaves, topics={}).where("topic = 'migraine'")
    assert unseeded.count() == 2


def test_typos_are_corrected_in_rare_phrases(spark):
    remarks = (
        ["Clinic visit"] * 20_000 + ["Goat went missing"] * 2 + ["Goat wnet missing"]
    )
    actual = leave_remark_topics(
        make_table_df(spark, "leaves", [{"remarks": text} for text in remarks])
    )
    assert_rows_equal(
        actual.select("reason").distinct(), zip(["clinic visit", "goat went missing"])
    )


def test_topics_cover_most_sample_remarks(spark, data_root):
    topics = queries.leave_remark_topics(spark, str(data_root / "sf0.01"))
    topic_counts = Counter(dict(topics.groupBy("topic").sum("uses").collect()))
    assert topic_counts["other"] < 0.05 * topic_counts.total()
    assert max(topic_counts.values()) < 0.5 * topic_counts.total()


LABELLED_REMARKS = [
    ("Clinic visit", None),
    ("\\N", "unclear"),
    (None, "unclear"),
    ("Bus did not run", ""),
    *[("Clinic visit", "illness")] * 9,
    *[("Bus did not run", "transport")] * 5,
    ("Clinic visit", "transport"),
    ("Roof repair " * 400, "household"),
]


@pytest.mark.parametrize(
    ("known", "topics"),
    [
        (4, [None] * 3),
        (9, ["illness"] * 3),
        (99, ["illness", "transport", "household"]),
    ],
)
def test_tags_are_robust_to_label_noise_and_typos(spark, known, topics):
    remarks = ["CLNIC  visit", "Bus did nto run; sorry", "roof repair", "?"]
    leaves = make_table_df(
        spark, "leaves", [{"remarks": text} for text in [*remarks * 2, None, "N/A"]]
    )
    labels = [
        {"remarks": text, "topic": topic} for text, topic in LABELLED_REMARKS[:known]
    ]
    tags = leave_remark_tags(
        leaves, make_table_df(spark, "remark_labels", labels)
    ).collect()
    assert_rows_equal([row[:2] for row in tags], [(text, 2) for text in remarks])
    assert set(zip(remarks, topics)) < {(row.remarks, row.topic) for row in tags}


def test_tags_match_manual_labels_on_held_out_remarks(spark, data_root):
    rows = remark_tag_backtest(spark, str(data_root / "sf0.1")).collect()
    assert sum(row.by_clerk for row in rows) == sum(row.by_model for row in rows) > 1000
    assert sum(row.by_both for row in rows) > 0.93 * sum(row.by_clerk for row in rows)
    assert min(row.recall for row in rows) > 0.8
