"""Tests for HyperMinHash sketches and near-duplicate grouping, against brute force."""

import itertools
import random

import numpy as np
import pytest

from crewbook.llm import near_copies
from crewbook.llm.arrays import RaggedArray
from crewbook.llm.hyperminhash import (
    band_keys,
    estimate_jaccard,
    expected_collisions,
    build_sketches,
)
from crewbook.llm.near_copies import NearCopyConfig, drop_near_copies, group_near_copies
from crewbook.llm.queries import near_copy_groups
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    COLLIDING_COLS,
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    make_shingles,
)

SMALL_TILES = NearCopyConfig(tile_shingles=900, tile_nodes=6)


def make_sketches(hashes, mantissa_bits=10):
    hash_sets = RaggedArray.of_sizes(np.sort(hashes).ravel(), np.full(*hashes.shape))
    return build_sketches(hash_sets, mantissa_bits)


def random_hashes(seed, n_sets, set_size):
    return np.random.default_rng(seed).integers(
        2**64, size=(n_sets, set_size), dtype=np.uint64
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    hashes = random_hashes(0, 1, 400)
    expected = [0] * 256
    for value in sorted(hashes[0].tolist(), reverse=True):
        bits = f"{value:064b}"
        zeros, _, mantissa = bits[8:].partition("1")
        expected[int(bits[:8], 2)] = (len(zeros) + 1) << 10 | int(mantissa[:10], 2)
    assert make_sketches(hashes)[0].tolist() == expected


@pytest.mark.parametrize("ours, theirs", [(100, 100), (3000, 3000), (300, 5000)])
def test_collision_correction_removes_bias_for_disjoint_sets(ours, theirs):
    left, right = (
        make_sketches(random_hashes(n, 400, size), 3)
        for n, size in [(1, ours), (2, theirs)]
    )
    collisions = expected_collisions(np.full(400, ours), np.full(400, theirs), 3)
    raw, corrected = (
        estimate_jaccard(left, right, correction)[0].mean()
        for correction in (0, collisions)
    )
    assert abs(corrected) < 0.15 * raw


@pytest.mark.parametrize("union", [20, 100, 1000])
def test_pairs_at_threshold_share_a_band_and_pass_jaccard_filter(union):
    hashes = random_hashes(3, 3000, union)
    n_unshared = union * 15 // 100
    left = make_sketches(hashes[:, n_unshared // 2 :])
    right = make_sketches(hashes[:, : n_unshared // 2 - n_unshared])
    estimate, buckets = estimate_jaccard(left, right, 0)
    assert estimate.mean() == pytest.approx(0.85, abs=0.005)
    assert (estimate > 0.85 - 5 * np.sqrt(0.85 * 0.15 / buckets)).all()
    band_matches = band_keys(left, 7) == band_keys(right, 7)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.85**7, abs=0.02
    )
    assert len(np.unique(band_keys(left, 7))) == band_matches.size


def brute_force(rows):
    shingle_sets = [set(map(hash, make_shingles(text))) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if 0.8 * len(left) < len(right) < 1.2 * len(left):
            overlap = len(left & right)
            if 100 * overlap >= 85 * (len(left) + len(right) - overlap):
                merged = groups[a] | groups[b]
                for i in merged:
                    groups[i] = merged
    ids = [doc_id for doc_id, _ in rows]
    min_ids = [min({ids[i] for i in group} - {None}, default=None) for group in groups]
    return [
        (n, len(shingles), min_id, n == min_id)
        for n, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def make_corpus():
    base = random_text(1, 150)
    template = random_text(2, 100)
    chain_words = random_text(3, 400).split()
    letters = list("abcdefghijklmnopqrstuvwxyz")
    texts = [
        *(apply_random_edits(base, n, 1 + n % 3) for n in range(90)),
        *[random_text(4, 30)] * 5,
        random_text(4, 30).upper().replace("É", "é").replace(" ", "\n "),
        *(f"{template} {random_text(n + 10, n)}" for n in range(30)),
        # Pairs that match only each other but share LSH bands with many other documents.
        *(f"{template} {random_text(n // 2 + 100, 10)} {n}" for n in range(60)),
        # A transitive chain: each document matches only its neighbours.
        *(" ".join(chain_words[6 * n : 6 * n + 100]) for n in range(20)),
        # One pair at exactly 85% Jaccard similarity, and one just below.
        " ".join(letters[:24]),
        " ".join(letters[:21]),
        " ".join(letters[::-1][:23]),
        " ".join(letters[::-1][:20]),
    ]
    random.Random(0).shuffle(texts)
    extra_rows = [
        (None, base),
        (None, "alone"),
        (9500, apply_random_edits(random_text(99, 30_000), 1, 300)),
    ]
    return [*enumerate(texts), *edge_case_rows(), *extra_rows]


@pytest.mark.parametrize("search", [NearCopyConfig(), SMALL_TILES])
def test_groups_match_brute_force(strained, search):
    assert_rows_equal(
        group_near_copies(documents(strained, make_corpus()), search),
        brute_force(make_corpus()),
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_deduplication_returns_each_retained_row_once_and_unchanged(spark, is_empty):
    rows = [] if is_empty else make_corpus()
    expected = {
        row for row, (*_, is_retained) in zip(rows, brute_force(rows)) if is_retained
    }
    docs = documents(spark, rows)
    deduplicated_df = drop_near_copies(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated_df, [(*row, None, *COLLIDING_COLS) for row in expected]
    )


def test_large_groups_and_templates_avoid_quadratic_comparisons(spark, monkeypatch):
    original_meet = near_copies._LshBuckets._meet
    candidate_counts = []

    def meet_spy(buckets, candidates):
        candidate_counts.append(candidates.count())
        return original_meet(buckets, candidates)

    monkeypatch.setattr(near_copies._LshBuckets, "_meet", meet_spy)
    near_duplicates = [f"{random_text(1, 100)} copy{n}" for n in range(600)]
    templates = [
        f"{random_text(2, 94)} {random_text(n + 10, 10, 10**9)}" for n in range(600)
    ]
    rows = [
        *enumerate(near_duplicates + templates),
        *[(5000, random_text(3, 50))] * 600,
    ]
    retained_df = group_near_copies(documents(spark, rows), SMALL_TILES).where("kept")
    assert_rows_equal(
        retained_df.select("doc_id"), zip([0, *range(600, 1200), *[5000] * 600])
    )
    assert candidate_counts[0] < 36 * 1200 and candidate_counts[1] == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    assert_rows_equal(
        group_near_copies(documents(spark, rows)), [(n, 0, n, True) for n, _ in rows]
    )


def test_sample_report_matches_brute_force(spark, sample_dir, sample_rows):
    assert_rows_equal(near_copy_groups(spark, sample_dir), brute_force(sample_rows))
