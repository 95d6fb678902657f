"""Test skewed corpora dominated by exact duplicates (same ID and text) of a few rows."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewbook.llm.jaccard import JaccardConfig, jaccard_join
from crewbook.llm.language_model import InterpolatedModel
from crewbook.llm.queries import tokenise
from crewbook.llm.repeats import MaximalRepeats
from crewbook.llm.shards import Shards
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, apply_random_edits, random_text

SHARD_BYTES = 10_000
HOT_TEXT = random_text(1, 80)
OTHER_ROWS = [(n, random_text(n, 60)) for n in range(10, 110)]
ROWS = [
    *[(5, HOT_TEXT)] * 401,
    *[(None, None)] * 1500,
    (6, apply_random_edits(HOT_TEXT, 0, 1)),
    (7, HOT_TEXT),
    *OTHER_ROWS,
]


@pytest.fixture(scope="module")
def docs(strained):
    return documents(strained, ROWS, partitions=6)


def test_sharding_bounds_size_and_preserves_duplicates(docs):
    def passthrough(_: int, rows: pa.Table) -> pa.Table:
        return rows

    sharded_df = Shards(docs, SHARD_BYTES).visit(
        passthrough, "doc_id long, text string, shard long"
    )
    rows = sharded_df.collect()
    bytes_per_shard = Counter()
    for row in rows:
        bytes_per_shard[row.shard] += len(row.text.encode()) + 32
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )
    assert max(bytes_per_shard.values()) < 3 * SHARD_BYTES


def test_jaccard_join_links_duplicates_across_shards(docs):
    joined_df = jaccard_join(docs, JaccardConfig(shard_bytes=SHARD_BYTES))
    expected = [
        (doc_id, 5, 402) if doc_id in (5, 6, 7) else (doc_id, doc_id, 0)
        for doc_id, _ in ROWS
    ]
    assert_rows_equal(joined_df.select("doc_id", "component_id", "n_links"), expected)


def test_repeat_removal_preserves_identical_rows_across_shards(docs):
    cleaned_df = (
        MaximalRepeats(docs, shard_bytes=SHARD_BYTES).remove().where("doc_id IN (5, 7)")
    )
    assert_rows_equal(
        cleaned_df.selectExpr("doc_id", "string(kept)"),
        [*[(5, HOT_TEXT)] * 401, (7, "")],
    )


def test_scores_are_independent_of_shard_size(docs):
    def compute_scores(shard_bytes: int) -> list[float]:
        model = InterpolatedModel(docs, F.lit(True), shard_bytes=shard_bytes)
        return sorted(row.score for row in model.scores().collect())

    assert compute_scores(SHARD_BYTES) == pytest.approx(compute_scores(1 << 20))


def test_duplicates_span_token_files_with_contiguous_offsets(docs, tmp_path):
    rows = tokenise(docs, f"{tmp_path}/corpus").drop("ids").orderBy("start").collect()
    assert [row.doc_id or 0 for row in rows] == sorted(
        doc_id or 0 for doc_id, _ in ROWS
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    tokens_df = docs.sparkSession.read.parquet(f"{tmp_path}/corpus/tokens")
    assert tokens_df.where("doc_id IS NULL").select("part").distinct().count() > 1
