"""Tests for source mixing, against a sequential Sainte-Lague apportionment of blocks."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow.parquet as pq
import pytest

from crewbook.llm.mixing import Mix, MixConfig, cyclic_weights
from crewbook.llm.queries import reading_plan, shard_quotas, source_mix
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, random_text, split_words

RECIPE = MixConfig(block_words=10, shard_blocks=25)
WEIGHTS = {"B": 3, "a": 1, "empty": 2, "é": 3, None: 1}
ROWS = [
    *((n, random_text(n, 10 + n % 7), "B") for n in range(10)),
    *((n, random_text(n, 35 + n % 9), "a") for n in range(10, 70)),
    *((n, random_text(n, 12), None) for n in range(70, 100)),
    (100, random_text(1, 4000), "é"),
    *[(101, "the same row", "é")] * 3,
    (None, "no id at all", "a"),
    (102, None, "empty"),
    (103, " ", "a"),
]
SOURCE_WORD_COUNTS = sum(
    (Counter({source: len(split_words(text))}) for _, text, source in ROWS), Counter()
)


@pytest.fixture(scope="module")
def mix(strained):
    docs = documents(strained, ROWS)
    return Mix(docs, cyclic_weights(docs, [3, 1, 2]), RECIPE)


def allocate_blocks():
    blocks, words = Counter(), Counter()
    while True:
        eligible = [
            source
            for source in WEIGHTS
            if words[source] < 2 * SOURCE_WORD_COUNTS[source]
        ]
        selected = max(
            eligible,
            key=lambda source: Fraction(WEIGHTS[source], 2 * blocks[source] + 1),
        )
        block_size = min(10, 2 * SOURCE_WORD_COUNTS[selected] - words[selected])
        if words.total() + block_size / 2 > 1.5 * SOURCE_WORD_COUNTS.total():
            return
        blocks[selected], words[selected] = (
            blocks[selected] + 1,
            words[selected] + block_size,
        )
        yield selected


def test_shard_quotas_match_reference_allocation(mix):
    expected = Counter(
        (block_index // 25, source)
        for block_index, source in enumerate(allocate_blocks())
    )
    assert_rows_equal(
        mix.quotas(), [(*key, blocks) for key, blocks in expected.items()]
    )


def test_blocks_are_full_unless_source_is_exhausted(mix):
    block_sizes = Counter()
    for piece in mix.pieces().collect():
        block_sizes[piece.seat, piece.source] += piece.words
    assert block_sizes.keys() == set(enumerate(allocate_blocks()))
    partial_blocks = [
        (source, words) for (_, source), words in block_sizes.items() if words != 10
    ]
    assert partial_blocks == [("B", 2 * SOURCE_WORD_COUNTS["B"] % 10)]


def test_sampled_word_counts_match_targets(mix):
    # The three small sources are capped at twice their size; the other two split the rest by weight.
    capped = {source: 2 * SOURCE_WORD_COUNTS[source] for source in ("B", "empty", None)}
    words_per_weight = (1.5 * SOURCE_WORD_COUNTS.total() - sum(capped.values())) / 4
    targets = {**capped, "a": words_per_weight, "é": 3 * words_per_weight}
    report = mix.report().collect()
    sampled_words = Counter()
    assert_rows_equal(
        [row[:2] for row in report],
        [(n, len(split_words(text))) for n, text, _ in ROWS],
    )
    for row in report:
        assert (row.source_size, row.target) == (
            SOURCE_WORD_COUNTS[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row["size"] * (row.target > row.source_size + 10)
            <= row.taken
            <= 2 * row["size"]
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 10 for source, target in targets.items()
    )


def test_documents_are_repeated_as_often_as_sampled(mix, strained):
    mixed_df = mix.documents()
    assert mixed_df.columns == documents(strained, []).columns
    doc_counts = Counter(row.doc_id for row in mixed_df.collect())
    for row in mix.report().where("size > 0 AND NOT doc_id <=> 101").collect():
        assert doc_counts[row.doc_id] == int(row.taken / row["size"] + 0.5)
    assert {0, 1, 2} <= {doc_counts[n] for n in range(100)}


def test_mix_depends_on_seed_not_row_order_or_partitioning(mix, spark):
    docs = documents(spark, ROWS[::-1], partitions=5)
    weights = cyclic_weights(docs, [3, 1, 2])
    assert_rows_equal(
        weights, [(source, float(weight)) for source, weight in WEIGHTS.items()]
    )
    assert_rows_equal(Mix(docs, weights, RECIPE).pieces(), mix.pieces())
    reseeded_mix = Mix(
        docs, weights, MixConfig(block_words=10, shard_blocks=25, seed=1)
    )
    assert set(reseeded_mix.report().collect()) != set(mix.report().collect())


def test_budget_is_met_with_many_sources_smaller_than_a_block(spark):
    rows = [(n, "a few words", f"tiny {n}") for n in range(300)] + [
        (300, random_text(1, 20_000), "big")
    ]
    docs = documents(spark, rows)
    report = Mix(docs, cyclic_weights(docs, [1])).report().collect()
    assert {row.taken for row in report if row.source != "big"} == {6}
    assert abs(sum(row.taken for row in report) - 1.5 * 20_900) <= 64


def test_empty_input(spark):
    docs = documents(spark, [])
    assert Mix(docs, cyclic_weights(docs, [1])).report().isEmpty()


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs = documents(
        spark, [(n, random_text(n, 20), source) for n, source in enumerate("abc")]
    )
    weights = spark.createDataFrame(
        [("a", 0.0), ("b", 1e-3), ("z", 5.0)], ["source", "weight"]
    )
    report = Mix(docs, weights).report().select("source", "target", "taken")
    assert_rows_equal(report, [("a", 0.0, 0), ("b", 40.0, 40), ("c", 0.0, 0)])


def test_sample_reports_match_reference(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = list(zip(table["doc_id"], table["text"], table["source"]))
    sizes = sum(
        (Counter({source: len(split_words(text))}) for _, text, source in rows),
        Counter(),
    )
    weights = dict(zip(sorted(sizes), cycle([3, 1, 2])))
    capped = set()
    for _ in sizes:
        remaining = 1.5 * sizes.total() - sum(2 * sizes[source] for source in capped)
        words_per_weight = remaining / sum(
            weights[source] for source in sizes.keys() - capped
        )
        capped |= {
            source
            for source in sizes
            if weights[source] * words_per_weight > 2 * sizes[source]
        }

    report = source_mix(spark, sample_dir).collect()
    sampled_words = Counter()
    targets = {
        source: min(2.0 * sizes[source], weights[source] * words_per_weight)
        for source in sizes
    }
    assert_rows_equal(
        [row[:4] for row in report],
        [
            (n, len(split_words(text)), sizes[source], targets[source])
            for n, text, source in rows
        ],
    )
    for row in report:
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 128 for source, target in targets.items()
    )
    planned_words = reading_plan(spark, sample_dir).groupBy("doc_id").sum("words")
    assert_rows_equal(
        planned_words, [(row.doc_id, row.taken) for row in report if row.taken]
    )
    quotas = shard_quotas(spark, sample_dir).groupBy("source").sum("blocks")
    assert_rows_equal(quotas, {(row.source, row.source_blocks) for row in report})
