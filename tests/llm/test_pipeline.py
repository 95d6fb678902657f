"""Tests for the pipeline stages from raw documents to token files."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from crewbook.llm import queries
from crewbook.llm.mixing import Mix, MixConfig
from crewbook.scratch import save_step, get_shared_dir
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    random_text,
    split_words,
)

BENCHMARK_TEXT = random_text(1000, 30)
CLEAN_ROWS = [(n, random_text(n + 100, 80), f"source {n % 3}") for n in range(90)]
# Low-quality text is simulated by corrupting prose.
LOW_QUALITY_ROWS = [
    (100 + n, random_text(n + 300, 80).upper().replace(" ", "!! "), "source 0")
    for n in range(40)
]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], None),
    (201, apply_random_edits(CLEAN_ROWS[1][1], 0, 1), None),
    CLEAN_ROWS[2],
]
CONTAMINATED_ROWS = [
    (300, f"{random_text(500, 60)} {BENCHMARK_TEXT} {random_text(501, 9)}", "source 1")
]


def write_inputs(spark, input_dir, rows):
    labels = [
        (row[0], int(row in CLEAN_ROWS))
        for row in CLEAN_ROWS[:60] + LOW_QUALITY_ROWS[:30]
        if rows
    ]
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    docs = raw_df = write_inputs(
        spark,
        tmp_path,
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + DUPLICATE_ROWS
        + CONTAMINATED_ROWS
        + edge_case_rows(),
    )
    counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == raw_df.dtypes
        docs = save_step(stage(spark, docs, str(tmp_path)))
        counts_by_stage.append(
            Counter(
                doc_id
                for (doc_id,) in docs.where("doc_id < 1000").select("doc_id").collect()
            )
        )
    filtered, deduplicated, decontaminated, mixed, written = counts_by_stage
    assert filtered == Counter(
        row[0] for row in CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS
    )
    assert deduplicated == Counter(row[0] for row in CLEAN_ROWS + CONTAMINATED_ROWS)
    assert decontaminated == Counter(row[0] for row in CLEAN_ROWS)
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2
    assert written == mixed


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    long_contaminated = (None, f"{random_text(96, 30_000)} {BENCHMARK_TEXT}")
    edge_cases = Counter(
        [
            *edge_case_rows(),
            long_contaminated,
            long_contaminated,
            *[(9100, LOW_QUALITY_ROWS[35][1])] * 2,
        ]
    )
    docs = write_inputs(
        spark, tmp_path, [*CLEAN_ROWS, *LOW_QUALITY_ROWS[:30], *edge_cases.elements()]
    )
    filtered, deduplicated, decontaminated, mixed, written = (
        stage(spark, docs, str(tmp_path))
        .where("doc_id IS NULL OR doc_id > 1000")
        .collect()
        for _, stage in corpus_pipeline.STAGES
    )
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row[:2] for row in rows)
        for rows in (filtered, deduplicated, decontaminated, mixed)
    )
    model = queries.build_quality_model(docs, str(tmp_path))
    scores = dict(docs.select("text", model.score()).collect())
    assert filtered == Counter(
        {row: count for row, count in edge_cases.items() if scores[row[1]] >= 0.5}
    )
    assert (
        scores[None] == scores[""]
        and scores[long_contaminated[1]] > 0.5 > scores[LOW_QUALITY_ROWS[35][1]]
    )
    assert deduplicated == Counter(row for row in edge_cases if row[1] != "oNE")
    assert decontaminated == edge_cases - Counter([long_contaminated] * 2)
    assert mixed.keys() == {row for row in edge_cases if split_words(row[1])}
    assert all(mixed[row] in (edge_cases[row], 2 * edge_cases[row]) for row in mixed)
    assert Counter(row.doc_id for row in written) == Counter(
        row[0] for row in edge_cases.elements()
    )
    assert {row.doc_id for row in written if row.ids == [queries.EOS_TOKEN_ID]} == {
        9000,
        9001,
        9002,
    }


def test_token_file_shards_match_quotas(spark, tmp_path, monkeypatch):
    # Every document is one block here, so the quotas hold exactly.
    config = MixConfig(block_words=80, shard_blocks=12)
    monkeypatch.setattr(queries, "Mix", partial(Mix, recipe=config))
    docs = write_inputs(spark, tmp_path, CLEAN_ROWS)
    quotas = {
        row[:2]: row.blocks
        for row in queries.build_standard_mix(docs).quotas().collect()
    }
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files_before = set(scratch_dir.rglob("*.parquet"))

    output_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    written = output_df.orderBy("start").collect()
    assert (
        Counter((i // 12, CLEAN_ROWS[row.doc_id][2]) for i, row in enumerate(written))
        == quotas
    )
    assert [quotas[0, f"source {n}"] for n in range(3)] == [6, 2, 4]
    assert set(scratch_dir.rglob("*.parquet")) == files_before


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_corpus_without_words_produces_no_tokens(spark, tmp_path, rows):
    write_inputs(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
