"""Exact substring deduplication across a corpus, using a partitioned suffix array.

`stretches` first reduces the corpus to its repeated spans, which are then deduplicated.
`repeat_forest` builds their enhanced suffix array and scans it for maximal repeats with all their
occurrences. This module maps those occurrences back to the documents and removes them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import RaggedArray, run_start_mask
from crewbook.llm.repeat_forest import RepeatForest
from crewbook.llm.shards import SHARD_BYTES, Shards
from crewbook.llm.stretches import find_repeated_spans
from crewbook.operators.joins import join_lookup
from crewbook.scratch import save_and_clean_shuffle

_CLEANED_SCHEMA = """doc_id long, kept binary, removed array<struct<start: long, end: long>>,
    n_repeats long, longest_repeat long"""


class MaximalRepeats:
    """The maximal repeats of at least `min_bytes` in the UTF-8 texts of `docs`.

    A repeat is maximal if its occurrences cannot all be extended by the same byte, either to the
    left or to the right. Repeats never cross document boundaries. Null, empty and too-short texts
    have no repeats. Rows with the same `doc_id` are separate documents of equal rank, and a null
    id ranks first. Empty input gives empty results. Texts are never truncated, and other columns
    are ignored.

    `skew_threshold` and `shard_bytes` limit task size and do not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_bytes: int = 50,
        skew_threshold: int = 20_000,
        shard_bytes: int = SHARD_BYTES,
    ):
        if min_bytes < 4:
            raise ValueError("a repeat needs at least 4 bytes")
        self._shards = Shards(docs, shard_bytes)
        spans = find_repeated_spans(self._shards, min_bytes, skew_threshold)
        self._places = save_and_clean_shuffle(
            spans.withColumn("stretch", F.unhex(F.md5("text")))
        )
        grouped_spans = self._places.groupBy("stretch", "text", "heads")
        self._stretches = save_and_clean_shuffle(
            grouped_spans.agg(F.count("*").alias("copies"), F.min("rank").alias("rank"))
        )
        self._forest = RepeatForest(self._stretches, min_bytes, shard_bytes)

    def groups(self) -> DataFrame:
        """Return a row per occurrence: `repeat_id`, `length`, `n_occurrences`, `doc_id`, `start`.

        The id is the `xxhash64` of the repeat's bytes. Repeats nest, so periodic text and large
        groups of near-duplicates have far more occurrences than bytes.
        """
        span_locations = self._places.select("stretch", "doc_id", "start")
        return join_lookup(
            span_locations, self._forest.occurrences(), "stretch"
        ).selectExpr(
            "repeat_id", "length", "n_occurrences", "doc_id", "start + offset AS start"
        )

    def remove(self) -> DataFrame:
        """Remove from each text all repeats that also occur in a document with a smaller `doc_id`.

        Each output row has `doc_id`, the `kept` bytes, and the `removed` spans (`start`, exclusive
        `end`). A span may end inside a character, so the kept bytes may not be valid UTF-8.
        """
        return self.report().select("doc_id", "kept", "removed")

    def report(self) -> DataFrame:
        """Return the output of `remove` plus each document's `n_repeats` and `longest_repeat`.

        `n_repeats` is the document's row count in `groups`. Both statistics are computed from the
        interval tree, without enumerating occurrences.
        """
        span_metadata = self._stretches.selectExpr(
            "stretch", "rank AS first", "length(text) AS size"
        )
        summaries = save_and_clean_shuffle(
            self._forest.summaries().join(span_metadata, "stretch")
        )
        # A span with duplicates is itself a maximal repeat.
        full_range = "array(named_struct('offset', 0L, 'length', bigint(size)))"
        removal_ranges = F.expr(f"if(rank > first, {full_range}, earlier) AS cuts")
        span_stats = join_lookup(self._places, summaries, "stretch")
        side_input = span_stats.select(
            "shard", "row", "start", "repeats", "longest", removal_ranges
        )
        return self._shards.visit(_remove_repeats, _CLEANED_SCHEMA, side_input)


def _remove_repeats(_: int, docs: pa.Table, stretches: pa.Table) -> pa.Table:
    texts = RaggedArray.of_bytes(docs["text"])
    row_indices = stretches["row"].to_numpy()
    removal_ranges = stretches["cuts"]
    offsets, lengths = (
        field.to_numpy() for field in pc.list_flatten(removal_ranges).flatten()
    )
    span_starts = texts.offsets[row_indices] + stretches["start"].to_numpy()
    starts = (
        span_starts.repeat(pc.list_value_length(removal_ranges).to_numpy()) + offsets
    )
    coverage = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(coverage, starts, np.int32(1))
    np.add.at(coverage, starts + lengths, np.int32(-1))
    is_removed = np.cumsum(coverage, out=coverage)[:-1] > 0

    repeat_counts, max_lengths = np.zeros((2, len(docs)), np.int64)
    np.add.at(repeat_counts, row_indices, stretches["repeats"].to_numpy())
    np.maximum.at(max_lengths, row_indices, stretches["longest"].to_numpy())
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "kept": texts.where(~is_removed).to_binary(),
            "removed": _mask_to_spans(texts, is_removed),
            "n_repeats": repeat_counts,
            "longest_repeat": max_lengths,
        }
    )


def _mask_to_spans(texts: RaggedArray, mask: np.ndarray) -> pa.Array:
    """Return each text's maximal runs of bytes selected by `mask`, as (`start`, `end`) spans."""
    is_run_start = run_start_mask(mask)
    is_run_start[texts.offsets[:-1][texts.sizes > 0]] = True
    bounds = np.append(np.flatnonzero(is_run_start), len(mask))
    selected_runs = np.flatnonzero(mask[bounds[:-1]])
    starts = bounds[selected_runs]
    ends = bounds[selected_runs + 1]
    text_starts = texts.offsets[texts.rows_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, texts.offsets).astype(np.int32), spans
    )
