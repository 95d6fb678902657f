"""Tests for syncmer fingerprints against a reference implementation."""

import itertools
from collections import Counter

import numpy as np
import pytest

from crewbook.llm.hashing import substring_hashes
from crewbook.llm.syncmers import (
    Syncmers,
    align_anchors,
    fingerprint_texts,
    from_fingerprint,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, random_text


def anchors(text, syncmers=Syncmers()):
    return syncmers.anchors(np.frombuffer((text or "").encode(), np.uint8))


@pytest.mark.parametrize("k, s", [(16, 4), (32, 8), (12, 3)])
def test_anchors_are_closed_syncmers(k, s):
    text = random_text(1, 11_000) + "ab" * 50
    smer_hashes = substring_hashes(np.frombuffer(text.encode(), np.uint8), s).tolist()
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(smer_hashes) - k + s))
    expected = [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]
    assert anchors(text, Syncmers(k, s))[:, 0].tolist() == expected
    assert max(np.diff(expected)) <= k - s


def test_similarity_is_dice_coefficient_of_syncmers():
    def count_syncmers(text):
        data = text.encode()
        smer_hashes = substring_hashes(np.frombuffer(data, np.uint8), 4).tolist()
        windows = (smer_hashes[i : i + 13] for i in range(len(data) - 15))
        offsets = (
            i
            for i, window in enumerate(windows)
            if min(window) in (window[0], window[-1])
        )
        return Counter(data[i : i + 16] for i in offsets)

    base = random_text(7, 200)
    texts = [
        base,
        apply_random_edits(base, 1, 20),
        base[:300] * 3,
        "ab" * 90,
        "ab" * 40 + base,
        random_text(8, 50),
    ]
    for left, right in itertools.combinations(texts, 2):
        a, b = count_syncmers(left), count_syncmers(right)
        assert (
            align_anchors(anchors(left), anchors(right))[0]
            == 2 * (a & b).total() / (a + b).total()
        )


def test_shifted_passage_keeps_anchors_and_is_located():
    passage = random_text(2, 100)
    prefix = random_text(3, 50)
    left = anchors(passage)
    right = anchors(prefix + passage + random_text(4, 50))
    similarity, passages = align_anchors(left, right)
    assert passages == [(left[0, 0], left[-1, 0], len(prefix.encode()))]
    assert (
        similarity
        == 2 * len(left) / (len(left) + len(right))
        == align_anchors(right, left)[0]
    )


def test_short_text_is_similar_to_edited_version():
    for seed in range(100):
        text = random_text(seed, 20)[:36]
        other = random_text(seed + 100, 20)[:36]
        assert align_anchors(anchors(text), anchors(text[:27] + other[:9]))[0] > 0
        assert align_anchors(anchors(text), anchors(other))[0] == 0


def test_similarity_edge_cases():
    pairs = [
        ("", ""),
        ("tiny", "tiny"),
        ("a" * 10**5, "a" * 10**5),
        ("", "x"),
        ("tiny", "tinY"),
        (random_text(5, 99), random_text(6, 99)),
    ]
    assert [align_anchors(anchors(a), anchors(b))[0] for a, b in pairs] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_fingerprints_every_row(spark):
    rows = [(*row, row[1]) for row in [*edge_case_rows(), (None, "no id")]]
    actual = fingerprint_texts(
        documents(spark, rows), against=["source"], keep=["doc_id", "a.b"]
    ).collect()
    assert_rows_equal(
        [(row.doc_id, from_fingerprint(row.fingerprint).tolist()) for row in actual],
        [(doc_id, anchors(text).tolist()) for doc_id, text, _ in rows],
    )
    assert all(row.comparisons[0][:2] == (row.fingerprint, 1) for row in actual)
    assert fingerprint_texts(documents(spark, [])).isEmpty()
