"""Test the Jaccard similarity join and its signature trees against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest

from crewbook.llm import jaccard
from crewbook.llm.arrays import RaggedArray
from crewbook.llm.jaccard import JaccardConfig, drop_near_duplicates, jaccard_join
from crewbook.llm.queries import near_duplicate_groups
from crewbook.llm.signature_tree import TreeLevel, build_bitmaps, find_similar_pairs
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    make_shingles,
)

SMALL_TREES = JaccardConfig(tree_shingles=900, tree_leaves=7, shard_bytes=30_000)


def is_similar(a, b):
    return bool(a) and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))


def brute_force(rows):
    shingles = [set(map(hash, make_shingles(text))) for _, text in rows]
    link_counts = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if 0.7 * len(shingles[a]) < len(shingles[b]) < 1.4 * len(
            shingles[a]
        ) and is_similar(shingles[a], shingles[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return list(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            component_ids,
            link_counts,
        )
    )


def make_corpus():
    base = random_text(1, 100)
    boilerplate = random_text(2, 60)
    chain_words = random_text(3, 400).split()
    texts = [
        *(apply_random_edits(base, n, 1 + n % 3) for n in range(70)),
        *[base] * 5,
        base.upper().replace("É", "é").replace(" ", "\n "),
        *(f"{boilerplate} {random_text(n + 10, n)}" for n in range(25)),
        # Overlapping windows form a chain in which each text matches only its neighbours.
        *(" ".join(chain_words[10 * n : 10 * n + 100]) for n in range(20)),
        # One pair exactly at the 75% similarity threshold and one just below it.
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, base),
        (9500, apply_random_edits(random_text(99, 30_000), 1, 300)),
    ]


def collect_similar_pairs(left, right):
    return [
        pair for batch in find_similar_pairs(left, right, 75) for pair in zip(*batch)
    ]


def test_similar_pairs_are_returned_in_bounded_batches():
    sizes = np.ones(1000, int)
    leaves = TreeLevel(np.ones((1000, 1), np.uint64), sizes, sizes)
    batch_sizes = [
        len(left) for left, _ in find_similar_pairs(leaves, TreeLevel(*leaves), 75)
    ]
    assert sum(batch_sizes) == 10**6 and max(batch_sizes) < 50_000


def test_dual_tree_traversal_matches_brute_force():
    rng = random.Random(1)
    sets = [
        {rng.randrange(12) + 10 * (n // 30) for _ in range(rng.randrange(1, 30))}
        for n in range(150)
    ]
    ragged = RaggedArray.of_sizes(
        np.array([token for tokens in sets for token in tokens]), list(map(len, sets))
    )
    leaves = TreeLevel(build_bitmaps(ragged), ragged.sizes, ragged.sizes)
    expected = {
        (a, b)
        for a, b in itertools.combinations(range(150), 2)
        if is_similar(sets[a], sets[b])
    }
    assert {
        (a, b) for a, b in collect_similar_pairs(leaves, leaves) if a != b
    } == expected
    left, right = (
        TreeLevel(*(column[part] for column in leaves))
        for part in (slice(3), slice(3, None))
    )
    assert {(a, b + 3) for a, b in collect_similar_pairs(left, right)} == {
        (a, b) for a, b in expected if a < 3 <= b
    }
    parents = leaves.parents()
    assert len(collect_similar_pairs(parents, parents)) < len(parents.smallest) ** 2 / 4


@pytest.mark.parametrize("similarity", [JaccardConfig(), SMALL_TREES])
def test_jaccard_join_matches_brute_force(strained, similarity):
    assert_rows_equal(
        jaccard_join(documents(strained, make_corpus()), similarity),
        brute_force(make_corpus()),
    )


@pytest.mark.parametrize("similarity", [JaccardConfig(), SMALL_TREES])
def test_deduplication_keeps_one_row_per_component(spark, similarity):
    docs = documents(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs, similarity)
    expected = {
        row
        for row, result in zip(make_corpus(), brute_force(make_corpus()))
        if result[2] == row[0]
    }
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_deduplicates_large_groups_without_comparing_all_tree_pairs(spark, monkeypatch):
    original_tree_pairs = jaccard.tree_pairs
    pair_counts = []

    def tree_pairs_spy(leaves, threshold_pct):
        pair_counts.append(original_tree_pairs(leaves, threshold_pct).count())
        return original_tree_pairs(leaves, threshold_pct)

    monkeypatch.setattr(jaccard, "tree_pairs", tree_pairs_spy)
    near_duplicates = [f"{random_text(1, 100)} copy{n}" for n in range(700)]
    with_boilerplate = [
        f"{random_text(2, 84)} {random_text(n + 10, 20, 10**9)}" for n in range(700)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, enumerate(near_duplicates + with_boilerplate)), SMALL_TREES
    )
    assert_rows_equal(deduped_df.select("doc_id"), zip([0, *range(700, 1400)]))
    # Each of the two groups has 100 trees, so an all-pairs comparison would need 5,050 pairs each.
    assert sum(pair_counts) < 500


def test_jaccard_join_handles_empty_input(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_report_matches_reference_on_sample_data(spark, sample_dir, sample_rows):
    assert_rows_equal(
        near_duplicate_groups(spark, sample_dir), brute_force(sample_rows)
    )
