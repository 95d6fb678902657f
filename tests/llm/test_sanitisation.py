"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from crewbook.llm import sanitisation
from crewbook.llm.queries import personal_data_spans
from crewbook.llm.sanitisation import SanitisationPolicy, sanitise
from crewbook.scratch import save_step
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, random_text


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(match):
    doubled = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return sum(sum(divmod(value, 10)) for value in doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_added_spans(texts):
    """For each text, yield the spans of terms with a high PMI with any entity in that text."""
    term_matches = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    term_sets = [{term[0].lower() for term in matches} for matches in term_matches]
    mentions = list(map(plain_spans, texts))
    entity_sets = [
        {
            (
                kind,
                (
                    text[a:b].lower()
                    if kind in ("email", "ip")
                    else str(extract_digits(text[a:b]))
                ),
            )
            for kind, a, b in spans
        }
        for text, spans in zip(texts, mentions)
    ]
    term_counts, entity_counts = (
        Counter(x for items in sets for x in items) for sets in (term_sets, entity_sets)
    )
    cooccurrences = Counter(
        (e, t)
        for entities, terms in zip(entity_sets, term_sets)
        for e in entities
        for t in terms
    )
    stem_counts = {
        term[:3]: count for term, count in reversed(term_counts.most_common())
    }

    def reaches_pmi_threshold(entity, probability):
        information = math.log(len(texts) / entity_counts[entity])
        return 0 < information + math.log(probability) >= 0.9 * information

    def is_risky(entity, term):
        joint_count = cooccurrences[entity, term]
        return reaches_pmi_threshold(
            entity, joint_count / (term_counts[term] + max(2 - joint_count, 0))
        )

    for matches, entities, masked in zip(term_matches, entity_sets, mentions):
        spans = []
        for match in matches if entities else ():
            term = match[0].lower()
            disclosed = [entity for entity in entities if is_risky(entity, term)]
            if disclosed and not any(
                start <= match.start() < end for _, start, end in masked
            ):
                stem_leaks = any(
                    reaches_pmi_threshold(e, entity_counts[e] / stem_counts[term[:3]])
                    for e in disclosed
                )
                kind = "removed" if stem_leaks or len(term) <= 3 else "generalised"
                spans.append((kind, *match.span()))
        yield sorted(spans)


def test_added_spans_match_reference_pmi_and_cover_injected_names(spark):
    rng = random.Random(7)
    texts = [random_text(n, 12, 150) for n in range(1500)]
    names = [f"{rng.choice(['W10', 'Zq'])}name{n}" for n in range(60)]
    for person_id, name in enumerate(names):
        for doc_id in rng.sample(range(400), 1 + person_id % 5):
            texts[doc_id] = (
                f"{name} {texts[doc_id]} team{person_id // 2} user{person_id}@example.org"
            )
    actual = sorted(sanitise(documents(spark, enumerate(texts))).collect())
    assert [
        sorted(
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != "email"
        )
        for row in actual
    ] == list(reference_added_spans(texts))
    for row in actual:
        assert "name" not in row.text and random_text(row.doc_id, 12, 150) in row.text


def test_detected_spans_match_reference_patterns(spark):
    fragments = [
        "a@b.c",
        "x_y@host-1.example.org",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "𝔘",
        "é",
        "\n",
        "1",
        "0",
        "(",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "99999999999.1.1.1",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "6011000990139424009",
        "+1 (202) 555-0100",
        "+44 20",
    ]
    rng = random.Random(3)
    rows = [
        (n, "".join(rng.choices(fragments, k=8))) for n in range(1500)
    ] + edge_case_rows()
    rows += [(None, "a@b.c"), (7, "a@b.c"), (7, "a@b.c")]
    actual = sanitise(
        documents(spark, rows), SanitisationPolicy(least_documents=10**6)
    ).collect()
    assert_rows_equal(
        [
            (
                row.doc_id,
                sorted((span.kind, span.start, span.end) for span in row.spans),
            )
            for row in actual
        ],
        [(doc_id, sorted(plain_spans(text))) for doc_id, text in rows],
    )
    unmasked = [(row.doc_id, row.text) for row in actual if not row.spans]
    assert_rows_equal(
        unmasked,
        [(doc_id, text or "") for doc_id, text in rows if not plain_spans(text)],
    )


def test_identifying_terms_are_generalised_or_removed(strained):
    texts = [
        "𝔘 Write to Margarethe Quux at MQ@example.org today",
        f"Ask Quux, Margarethe: mq@example.org today. {'and ' * 100}QUUX again",
        "Call Zed on +1 202.555.10.10 today",
        *(f"The market today {random_text(n, 5)}" for n in range(60)),
    ]
    result = sanitise(documents(strained, enumerate(texts)))
    assert [row.text for row in sorted(result.collect())] == [
        "𝔘 Write to Mar… [removed] at [email] today",
        f"Ask [removed], Mar…: [email] today. {'and ' * 100}[removed] again",
        "Call Zed on [phone] today",
        *texts[3:],
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow", plan)


def sanitise_texts(spark, texts):
    return [
        row.text
        for row in sorted(sanitise(documents(spark, enumerate(texts))).collect())
    ]


def test_term_entity_cooccurrence_is_document_wide(strained):
    body = "and so on " * 500
    texts = [
        *[f"Quux {body}mq@example.org 10.0.0.1"] * 2,
        "Xyzzy and xyzzy@example.org",
        *["xyzzy@example.org"] * 3,
        *["and so on"] * 60,
    ]
    assert sanitise_texts(strained, texts) == [
        *[f"[removed] {body}[email] [ip]"] * 2,
        "[removed] and [email]",
        *["[email]"] * 3,
        *texts[6:],
    ]


def test_entity_in_a_single_document_is_scored(spark):
    texts = ["Call Zed on +1 202 555 0100 today", *["Call on us today"] * 2000]
    assert sanitise_texts(spark, texts) == [
        "Call [removed] on [phone] today",
        *texts[1:],
    ]


def test_duplicated_contact_list_avoids_quadratic_pairs(spark):
    contacts = " ".join(f"name{n} user{n}@example.org" for n in range(10_000))
    actual = sanitise_texts(spark, [contacts, contacts, "other"])
    assert actual == [*[" ".join(["[removed] [email]"] * 10_000)] * 2, "other"]


def test_contact_list_with_emails_in_other_documents_avoids_quadratic_pairs(
    spark, monkeypatch
):
    n_contacts, saved_dfs = 1500, []

    def save_step_spy(df):
        saved_dfs.append(save_step(df))
        return saved_dfs[-1]

    monkeypatch.setattr(sanitisation, "save_step", save_step_spy)
    contacts = " ".join(f"name{n} user{n}@example.org" for n in range(n_contacts))
    actual = sanitise_texts(
        spark,
        [contacts, contacts, *(f"user{n}@example.org" for n in range(n_contacts))],
    )
    assert actual == [
        *[" ".join(["[removed] [email]"] * n_contacts)] * 2,
        *["[email]"] * n_contacts,
    ]
    assert max(saved_df.count() for saved_df in saved_dfs) <= 3 * n_contacts


def test_long_runs_and_long_lists_take_linear_time(spark):
    addresses = " ".join(f"user{n}@example.org" for n in range(10_000))
    texts = [
        "7" * 300_000 + " a@b.c",
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        addresses,
        addresses,
    ]
    actual = sorted(sanitise(documents(spark, enumerate(texts))).collect())
    assert [len(row.spans) for row in actual] == [1, 0, 1, 10_000, 10_000]
    assert actual[3].text == " ".join(["[email]"] * 10_000)


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()


def test_sample_report_matches_reference(spark, sample_dir, sample_rows):
    actual = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    assert len(actual) == len(sample_rows)
    added_spans_per_doc = reference_added_spans([text for _, text in sample_rows])
    for (doc_id, text), added_spans in zip(sample_rows, added_spans_per_doc):
        spans = plain_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert list(actual[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        ]
        assert actual[doc_id].spans == ",".join(
            ":".join(map(str, span)) for span in spans + added_spans
        )
        assert (actual[doc_id].sanitised_text == text) == (not spans)
    assert any("generalised" in row.spans for row in actual.values())
