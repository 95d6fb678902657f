"""Test benchmark contamination detection against exact containment, using synthetic items."""

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from crewbook.llm import decontamination
from crewbook.llm.__main__ import main
from crewbook.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from crewbook.llm.hashing import word_hashes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    make_shingles,
)

TEXTS = [
    random_text(n, length)
    for n, length in enumerate([5, 6, 9, 14, 21, 37, 59, 130, 400])
]
BENCHMARK_ITEMS = [
    *enumerate([*TEXTS, "ha " * 500, "one", None, "", " "]),
    (3, TEXTS[3]),
    (50, TEXTS[3]),
]
ROWS = [
    *(
        (n, f"{random_text(n + 20, 700 + n)} {text} {random_text(n + 40, 3000)}")
        for n, text in enumerate(TEXTS)
    ),
    *(
        (20 + n, f"{random_text(n + 60, n)}\n{apply_random_edits(TEXTS[6], n, n % 5)}")
        for n in range(40)
    ),
    (70, f"{TEXTS[4]} {TEXTS[5]}".replace("w", "W")),
    (71, TEXTS[7][: len(TEXTS[7]) // 2]),
    (None, TEXTS[0]),
    *edge_case_rows(),
]


def brute_force(rows, items):
    shingles_by_item = {
        item_id: make_shingles(text) for item_id, text in items if make_shingles(text)
    }
    for doc_id, text in rows:
        doc_shingles = make_shingles(text)
        scores = (
            (item_id, len(doc_shingles & shingles) / len(shingles))
            for item_id, shingles in sorted(shingles_by_item.items())
        )
        yield doc_id, [
            {"item_id": item_id, "containment": score}
            for item_id, score in scores
            if score >= 0.75
        ]


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(block_bytes=2500)]
)
def test_find_contamination_matches_exact_containment(spark, search):
    actual_df = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS), search
    )
    assert_rows_equal(actual_df, list(brute_force(ROWS, BENCHMARK_ITEMS)))


def test_detects_items_shorter_than_a_shingle(spark):
    items = list(enumerate(["red", "big cat", "a small dog", "four words in line"]))
    rows = [
        (n, f"{random_text(n, 300)} {text.upper()} {random_text(n + 9, 300)}")
        for n, text in items
    ]
    rows += [
        (4, "big cat saw a small dog"),
        (5, "cat big reds four words in a line"),
        (6, "big"),
    ]
    actual_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "matches.item_id"),
        [(0, [0]), (1, [1]), (2, [2]), (3, [3]), (4, [1, 2]), (5, []), (6, [])],
    )


def test_items_are_hashed_only_on_executors(strained, monkeypatch):
    def hash_on_executor_only(texts):
        if TaskContext.get() is None:
            raise RuntimeError("texts were hashed outside a task")
        return word_hashes(texts)

    monkeypatch.setattr(decontamination, "word_hashes", hash_on_executor_only)
    actual_df = find_contamination(
        documents(strained, ROWS), make_benchmark_df(strained, BENCHMARK_ITEMS)
    )
    assert_rows_equal(actual_df, list(brute_force(ROWS, BENCHMARK_ITEMS)))


def test_decontaminate_keeps_clean_documents_unchanged(spark):
    docs = documents(spark, ROWS)
    clean_df = decontaminate(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, (_, matches) in zip(ROWS, brute_force(ROWS, BENCHMARK_ITEMS))
        if not matches
    ]
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), (ROWS, []), ([(1, None)], BENCHMARK_ITEMS)]
)
def test_empty_inputs_produce_no_matches(spark, rows, items):
    actual_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(actual_df, [(doc_id, []) for doc_id, _ in rows])


def test_report_matches_reference_on_sample_data(
    spark, sample_dir, sample_rows, tmp_path
):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    expected = [
        (doc_id, bool(matches), ",".join(str(match["item_id"]) for match in matches))
        for doc_id, matches in brute_force(sample_rows, items)
    ]
    assert any(contaminated for _, contaminated, _ in expected)
    main(
        [
            "benchmark_contamination",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path / "report"),
        ]
    )
    report = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(report.select("doc_id", "contaminated", "items"), expected)
