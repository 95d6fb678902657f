"""Tests for maximal repeat detection and removal, against brute force."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from crewbook.llm.arrays import RaggedArray, concat_ranges
from crewbook.llm.queries import repeat_groups, repeated_passages
from crewbook.llm.repeats import MaximalRepeats
from crewbook.llm.suffix_array import RepeatTree
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, random_text


def brute_force(rows, min_length):
    texts = [
        (-np.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank.update(
            (text[pos : pos + min_length], rank)
            for pos in range(len(text) - min_length + 1)
        )
    for (doc_id, _), (rank, text) in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if min_rank[text[pos : pos + min_length]] < rank:
                mask[pos : pos + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        ), spans


def reference_groups(rows, min_length):
    """Traverse the trie, yielding (id, length, count, row, start) per maximal repeat occurrence."""
    texts = [(text or "").encode() for _, text in rows]
    windows = defaultdict(list)
    for row, text in enumerate(texts):
        for pos in range(len(text) - min_length + 1):
            windows[text[pos : pos + min_length]].append((row, pos))
    pending = list(windows.values())
    while pending:
        occurrences = pending.pop()
        if (
            len({texts[row][pos - 1] if pos else -1 - row for row, pos in occurrences})
            > 1
        ):
            repeat, branches = (
                os.path.commonprefix([texts[row][pos:] for row, pos in occurrences]),
                {},
            )
            repeat_id = int.from_bytes(
                xxhash.xxh64_digest(repeat, seed=42), signed=True
            )
            for row, pos in occurrences:
                yield repeat_id, len(repeat), len(occurrences), row, pos
                branches.setdefault(texts[row][pos + len(repeat) :][:1], []).append(
                    (row, pos)
                )
            pending += [branch for byte, branch in branches.items() if byte]


def reference_counts(rows, groups):
    lengths = [[] for _ in rows]
    for _, length, _, row, _ in groups:
        lengths[row].append(length)
    return [(len(doc_lengths), max(doc_lengths, default=0)) for doc_lengths in lengths]


def make_corpus():
    passage = random_text(1, 15)
    base = random_text(2, 120)
    fifty_bytes = "".join(map(chr, range(48, 98)))
    texts = [
        *(
            f"{random_text(n + 10, 12)} {passage} {random_text(n + 50, 12)}"
            for n in range(25)
        ),
        *(apply_random_edits(base, n, 3) for n in range(8)),
        base,
        base,
        f"<{fifty_bytes}>",
        f"({fifty_bytes})",
        f"!{fifty_bytes[:49]}!",
        fifty_bytes[:25],
        fifty_bytes[25:],
        random_text(3, 20) * 3,
        "a" * 70,
        "ha " * 30 + "\x00" * 60,
        "\x00" * 55,
    ]
    return [
        *enumerate(texts, -3),
        *edge_case_rows(),
        (None, random_text(97, 40)),
        (9500, random_text(99, 30_000)[70_000:]),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("\x00ab", min_size=3, max_size=9),
        st.integers(1, 2),
        min_size=1,
        max_size=6,
    )
)
def test_repeat_tree_finds_all_maximal_repeats_and_occurrences(copies):
    chunks = RaggedArray.of_bytes(pa.array(list(copies)))
    contexts = defaultdict(list)
    for (text, count), offset in zip(copies.items(), chunks.offsets.tolist()):
        for start in range(len(text)):
            for end in range(start + 3, len(text) + 1):
                for copy_index in range(count):
                    sentinel = (offset, copy_index)
                    neighbours = (
                        text[:start][-1:] or sentinel,
                        text[end:][:1] or sentinel,
                    )
                    contexts[text[start:end]].append((offset + start, *neighbours))
    expected = []
    for repeat, occurrences in contexts.items():
        positions, left_chars, right_chars = map(set, zip(*occurrences))
        if len(left_chars) > 1 and len(right_chars) > 1:
            expected.append((len(repeat), sorted(positions)))
    prefixes = {bytes(chunks.values[positions[0] :][:3]) for _, positions in expected}
    starts = concat_ranges(chunks.offsets[:-1], chunks.sizes - 2)
    sparse_starts = starts[
        [bytes(chunks.values[start:][:3]) in prefixes for start in starts]
    ]
    for suffix_starts in filter(len, (starts, sparse_starts)):
        tree = RepeatTree(chunks, np.array(list(copies.values())), 3, suffix_starts)
        positions = (
            sorted(tree.suffixes[row].tolist()) for row in tree.occurrences().rows()
        )
        assert sorted(zip(tree.lengths.tolist(), positions)) == sorted(expected)


@pytest.mark.parametrize("least, hot_pieces", [(50, 20_000), (50, 3), (13, 20_000)])
def test_removal_matches_brute_force(spark, least, hot_pieces):
    repeats = MaximalRepeats(
        documents(spark, make_corpus()), least, hot_pieces, shard_bytes=40_000
    )
    assert_rows_equal(repeats.remove(), list(brute_force(make_corpus(), least)))


def test_groups_list_all_occurrences_not_just_adjacent_ones(spark):
    passage = random_text(1, 15)
    texts = [
        f"{random_text(n + 10, 5)} {passage} {random_text(n + 50, 5)}".encode()
        for n in range(12)
    ]
    texts += [texts[0], f"{passage}|{passage}".encode()]
    groups = defaultdict(list)
    for row in (
        MaximalRepeats(documents(spark, enumerate(map(bytes.decode, texts))))
        .groups()
        .collect()
    ):
        groups[row.repeat_id].append(row)
    assert max(map(len, groups.values())) == 15
    for rows in groups.values():
        repeat = texts[rows[0].doc_id][rows[0].start :][: rows[0].length]
        occurrences = [
            (n, match.start())
            for n, text in enumerate(texts)
            for match in re.finditer(re.escape(repeat), text)
        ]
        assert sorted((row.doc_id, row.start) for row in rows) == occurrences
        assert len(repeat) >= 50 and {row.n_occurrences for row in rows} == {
            len(occurrences)
        }


@pytest.mark.parametrize("hot_pieces, shard_bytes", [(20_000, 1 << 20), (1, 3000)])
def test_groups_match_corpus_wide_maximal_repeats(spark, hot_pieces, shard_bytes):
    passage = random_text(5, 180)
    rng = random.Random(3)
    rows = [
        *(row for row in make_corpus() if len(row[1] or "") < 9000),
        *(
            (
                100 + n,
                f"{random_text(n + 200, 9)}{n}{passage}{n}{random_text(n + 300, 9)}",
            )
            for n in range(6)
        ),
        *(
            (200 + n, "".join(rng.choices(["ab" * 9, "ab" * 20, "c"], k=12)))
            for n in range(8)
        ),
        (300, f"x{'-' * 200}y"),
        (301, f"v{'-' * 170}w"),
        (302, "=" * 53),
        *((310 + n, f"{n % 3}{'-' * (52 + 7 * n)}{n % 2}") for n in range(12)),
    ]
    groups = list(reference_groups(rows, 50))
    assert [group[2] for group in groups if group[1] == len(passage.encode())] == [
        6
    ] * 6
    repeats = MaximalRepeats(documents(spark, rows), 50, hot_pieces, shard_bytes)
    assert bool(repeats._forest._on_paths) == (hot_pieces == 1)
    assert_rows_equal(
        repeats.groups(), [(*repeat, rows[row][0], pos) for *repeat, row, pos in groups]
    )
    counts = reference_counts(rows, groups)
    assert_rows_equal(
        repeats.report(), [a + b for a, b in zip(brute_force(rows, 50), counts)]
    )


def test_long_periodic_texts_avoid_quadratic_runtime(spark):
    report = MaximalRepeats(
        documents(spark, [(1, "a" * 200_000), (2, "a" * 100_000)])
    ).report()
    max_lengths = [199_999, 100_000]
    counts = [
        sum(range(n - max_length + 1, n - 48))
        for n, max_length in zip((200_000, 100_000), max_lengths)
    ]
    stats_df = report.selectExpr("length(kept)", "n_repeats", "longest_repeat")
    assert_rows_equal(stats_df, zip([200_000, 0], counts, max_lengths))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_blank_input(spark, rows):
    repeats = MaximalRepeats(documents(spark, rows))
    assert_rows_equal(repeats.remove(), [(doc_id, b"", []) for doc_id, _ in rows])
    assert repeats.groups().isEmpty()


def test_sample_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = []
    for doc_id, retained, spans in brute_force(sample_rows, 50):
        n_removed = sum(span["end"] - span["start"] for span in spans)
        expected.append(
            (
                doc_id,
                len(retained) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    counts = reference_counts(sample_rows, reference_groups(sample_rows, 50))
    assert_rows_equal(
        repeated_passages(spark, sample_dir), [a + b for a, b in zip(expected, counts)]
    )
    assert repeat_groups(spark, sample_dir).count() == sum(
        n_repeats for n_repeats, _ in counts
    )


@pytest.mark.parametrize("least", [4, 9])
def test_highly_repetitive_texts_with_small_alphabet(spark, least):
    rng = random.Random(least)
    rows = [
        (n // 2, "".join(rng.choices("aab", k=rng.randrange(70)))) for n in range(30)
    ]
    repeats = MaximalRepeats(documents(spark, rows), least)
    groups = list(reference_groups(rows, least))
    assert_rows_equal(
        repeats.groups(), [(*repeat, rows[row][0], pos) for *repeat, row, pos in groups]
    )
    assert_rows_equal(repeats.remove(), list(brute_force(rows, least)))
