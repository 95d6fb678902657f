"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes the session, the previous stage's output, and the input directory containing the
`labels` and `benchmark` tables. All but the last return rows of their input with every column
preserved, regardless of its name. Every stage treats null text as empty, processes text of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crewbook.folders import ManagedSubfolders
from crewbook.llm.decontamination import decontaminate
from crewbook.llm.jaccard import drop_near_duplicates
from crewbook.llm.queries import build_quality_model, build_standard_mix, tokenise
from crewbook.llm.token_files import stored_order
from crewbook.scratch import save_step, scratch_scope, get_shared_dir
from crewbook.session import build_session
from crewbook.sources.inputs import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5. Without labels, keep all rows.

    Empty and very long texts are scored normally, and duplicate rows are kept or dropped together.
    """
    return build_quality_model(docs, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Texts without words are not duplicates of each other. Different texts sharing an id are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts without words never match.

    Very long texts are searched in full, and duplicate rows are kept or dropped together.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights, dropping empty documents.

    Rows keep their ids and are ordered by shard and position within the shard. A null source counts
    as a separate source, and very long documents are never truncated.
    """
    return build_standard_mix(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows to token files and return their contents: `doc_id`, `start`, `n_tokens`, `ids`.

    The stored row order is preserved, so each section of the files follows the source quotas.
    Duplicate rows are written once per occurrence, and an empty text as just the end token id.
    """
    return tokenise(docs, out_dir, order=stored_order())


STAGES = [
    ("quality_filter", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materialising each result in the shared scratch directory.

    The token files are written there too, unless a new directory `out_dir` is given. Intermediate
    data is deleted as soon as it is no longer needed.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    step_dirs = ManagedSubfolders(spark, get_shared_dir(spark))
    try:
        for name, stage in filter_stages:
            step_dir = step_dirs.new_name(f"{name}-")
            with scratch_scope(spark):
                docs = save_step(
                    stage(spark, docs, sf_dir), f"{step_dirs.path}/{step_dir}"
                )
            step_dirs.discard_all_but({step_dir})
        return final_stage(spark, docs, sf_dir, out_dir)
    finally:
        step_dirs.discard_all_but(set())


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the <table>.parquet")
    parser.add_argument("--out", required=True, help="new folder for the token files")
    args = parser.parse_args()
    run(build_session(), args.data, args.out)
