"""Test the hashing, sharding and corpus-wide aggregation helpers."""

import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewbook.llm.arrays import sliding_min
from crewbook.llm.hashing import (
    shingle_hashes,
    string_hashes,
    substring_hashes,
    word_hashes,
)
from crewbook.llm.shards import Shards
from crewbook.llm.totals import REQUEST_SCHEMA, TotalsExchange
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    make_shingles,
    split_words,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1f ", max_size=40), max_size=6))
def test_shingle_hashes_preserve_shingle_equality(texts):
    hashes = shingle_hashes(word_hashes(pa.array(texts, pa.string())), 3).distinct()
    actual = [set(row.tolist()) for row in hashes.rows()]
    expected = [make_shingles(text, 3) for text in texts]
    assert hashes.sizes.tolist() == [len(shingles) for shingles in expected]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 128]), max_size=60), st.integers(1, 20))
def test_substring_hashes_and_sliding_min(values, width):
    data = np.array(values, np.uint8)
    windows = [bytes(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = substring_hashes(data, width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
    assert substring_hashes(data, width, np.arange(len(windows))).tolist() == hashes
    assert sliding_min(data, width).tolist() == [min(window) for window in windows]


def test_similar_strings_have_no_hash_collisions():
    characters = np.array(list(product(string.hexdigits.encode(), repeat=3)), np.uint8)
    for positions in combinations([0, 3, 4, 7, 8, 11, 12, 15, 19, 23], 3):
        rows = np.full((len(characters), 24), ord("x"), np.uint8)
        rows[:, positions] = characters
        hashes = np.sort(string_hashes(pa.array(rows.view("S24").ravel())))
        assert np.diff(hashes).all()


@pytest.mark.parametrize("fan", [512, 3])
def test_shards_receive_global_totals_with_or_without_relays(spark, fan):
    rows = (
        [(n, random_text(n, 50, 40)) for n in range(60)]
        + edge_case_rows()
        + [(None, "w1a w2a")]
    )
    shards = Shards(documents(spark, rows), shard_bytes=15_000)
    exchange = TotalsExchange(shards.count, fan)
    assert shards.count > 9

    def request_totals(shard, docs):
        return exchange.ask(
            shard, *np.unique(word_hashes(docs["text"]).values, return_counts=True)
        )

    def sum_word_counts(_, docs, responses):
        words = word_hashes(docs["text"])
        counts = exchange.read(responses)[
            np.unique(words.values, return_inverse=True)[1]
        ]
        return pa.table({"doc_id": docs["doc_id"], "total": words.sums(counts)})

    responses = exchange.answer(shards.visit(request_totals, REQUEST_SCHEMA))
    counts = Counter(word for _, text in rows for word in split_words(text))
    expected = [
        (doc_id, sum(map(counts.get, split_words(text)))) for doc_id, text in rows
    ]
    assert_rows_equal(
        shards.visit(sum_word_counts, "doc_id long, total long", responses), expected
    )
