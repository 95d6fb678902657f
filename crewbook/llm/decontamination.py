"""Detect short benchmark items in long documents using size-partitioned MinHash search.

An item is a tiny fraction of a long document, so their MinHash signatures rarely match. Items are
therefore partitioned by size, as in Zhu et al., "LSH Ensemble" (2016). For each partition, documents
are split into windows twice as long as its largest item, with 50% overlap. Within a partition, a
containment threshold then implies a Jaccard similarity, which sets the number of hash functions.
Items that share a MinHash value with a window are verified against the full document's shingles.

Executors compute item signatures and window MinHash values, an equi-join generates candidate pairs,
and executors verify them. The corpus is scanned three times regardless of benchmark size: to compute
MinHash values, to fetch the candidate texts, and to join the matches back to each row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.llm.arrays import RaggedArray, concat_ranges, split_batches
from crewbook.llm.hashing import extend_hashes, shingle_hashes, word_hashes
from crewbook.operators.joins import join_lookup, keep_known_keys
from crewbook.scratch import save_step

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContaminationConfig:
    """Parameters for the contamination search.

    A document matches an item if it contains at least a `threshold` fraction of the item's
    `width`-word shingles. `miss_rate` bounds the false negative rate for an item exactly at the
    threshold whose shared shingles are no further apart than its own length. The rate is far lower
    for verbatim copies. Each document is verified against about `block_bytes` of item shingles at
    a time.
    """

    width: int = 5
    threshold: float = 0.75
    miss_rate: float = 1e-4
    block_bytes: int = 8 << 20

    def hashes_needed(self, min_size_ratio: float) -> int:
        """Return the number of hash functions needed for the given item-to-window size ratio."""
        jaccard = (
            self.threshold
            * min_size_ratio
            / (1 + (1 - self.threshold) * min_size_ratio)
        )
        return math.ceil(math.log(self.miss_rate) / math.log(1 - jaccard))


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return `doc_id` and ascending `matches` (`item_id`, `containment`) for each row of `docs_df`.

    `benchmark_df` must have `item_id` and `text`. Matching is ASCII case-insensitive. An item shorter
    than the shingle width is a single shingle and matches any document containing its words
    consecutively. Null and empty texts never match, on either side. Duplicate documents each produce
    a row, while a duplicate item is listed once. Either input may be empty. Texts are never
    truncated, the containment threshold is inclusive, and other columns are ignored.
    """
    annotated_df = _with_matches(docs_df.select("doc_id", "text"), benchmark_df, config)
    return annotated_df.select("doc.doc_id", "matches")


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs_df` with no `find_contamination` matches, keeping all columns."""
    return (
        _with_matches(docs_df, benchmark_df, config)
        .where(F.size("matches") == 0)
        .select("doc.*")
    )


def _with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    texts_df = docs_df.select(digest, text.alias("text"))
    items_df = save_step(_shingle_benchmark(benchmark_df, config.width))
    candidates_df = save_step(_candidates(texts_df, items_df, config))
    matches_df = save_step(
        _verify_candidates(texts_df, items_df, candidates_df, config)
    )
    annotated_df = join_lookup(
        docs_df.select(F.struct("*").alias("doc"), digest), matches_df, "digest", "left"
    )
    return annotated_df.withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    )


def _shingle_benchmark(benchmark_df: DataFrame, width: int) -> DataFrame:
    """Return `item_id`, distinct `shingles`, `width` and `span` for each `item` that has words."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = word_hashes(batch["text"])
            shingles = shingle_hashes(words, width)
            shingle_sets = shingles.distinct()
            spans = 1 << np.ceil(np.log2(np.maximum(shingles.sizes, 1))).astype(int)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "width": np.minimum(words.sizes, width),
                    # A highly repetitive item would need too many hash functions for its window
                    # size, so compute a separate signature for each of its shingles instead.
                    "span": np.where(4 * shingle_sets.sizes > spans, spans, 1),
                    "shingles": RaggedArray(
                        shingle_sets.values.view(np.int64), shingle_sets.offsets
                    ).to_lists(),
                }
            )

    items_df = benchmark_df.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    )
    shingled_df = items_df.mapInArrow(
        shingle_batches, "item_id long, width long, span long, shingles array<long>"
    )
    return shingled_df.where("width > 0").withColumn(
        "item", F.monotonically_increasing_id()
    )


def _candidates(
    texts_df: DataFrame, items_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return (`digest`, `item`) pairs where the item shares a MinHash value with a text window."""
    partitions: list[_ItemPartition] = []
    for width, span, min_shingles in (
        items_df.groupBy("width", "span").agg(F.min(_shingle_count())).collect()
    ):
        start = partitions[-1].functions.stop if partitions else 0
        num_hashes = config.hashes_needed(min(min_shingles, span) / (2 * span))
        partitions.append(_ItemPartition(width, span, range(start, start + num_hashes)))

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition in partitions:
                yield from partition.signatures(batch)

    signatures_df = save_step(
        items_df.mapInArrow(compute_signatures, "item long, key long")
    )
    key_filter = _BitmapFilter(signatures_df)

    def compute_window_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = word_hashes(batch["text"])
            widths = {partition.width for partition in partitions}
            shingles = {width: shingle_hashes(words, width) for width in widths}
            for partition in partitions:
                doc_indices, keys = partition.window_keys(
                    shingles[partition.width], key_filter
                )
                yield pa.record_batch(
                    {"digest": batch["digest"].take(doc_indices), "key": keys}
                )

    window_keys_df = texts_df.mapInArrow(compute_window_keys, "digest binary, key long")
    return (
        join_lookup(window_keys_df, signatures_df, "key")
        .select("digest", "item")
        .distinct()
    )


def _verify_candidates(
    texts_df: DataFrame,
    items_df: DataFrame,
    candidates_df: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    """Check candidates by exact containment and return `matches` for each `digest` that has any."""

    def compute_containment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, candidate_items = (
                word_hashes(batch["text"]),
                batch["items"].flatten(),
            )
            counts = batch["items"].value_lengths().to_numpy()
            pairs = RaggedArray.of_sizes(np.arange(len(candidate_items)), counts)
            shingle_sets, widths = (
                _shingle_sets(candidate_items.field("shingles")),
                batch["width"].to_pylist(),
            )
            shingles = {width: shingle_hashes(words, width) for width in set(widths)}
            containment = np.empty(len(candidate_items))
            for doc_index, item_indices in enumerate(pairs.rows()):
                item_shingles = shingle_sets.take(item_indices)
                is_shared = np.isin(
                    item_shingles.values, shingles[widths[doc_index]].row(doc_index)
                )
                containment[item_indices] = (
                    item_shingles.sums(is_shared) / item_shingles.sizes
                )
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(pairs.owners()),
                    "item_id": candidate_items.field("item_id"),
                    "containment": containment,
                }
            )

    num_blocks = (
        8
        * (items_df.agg(F.sum(_shingle_count())).first()[0] or 0)
        // config.block_bytes
        + 1
    )
    item_blocks_df = (
        join_lookup(candidates_df, items_df, "item")
        .groupBy(
            "digest",
            "width",
            F.pmod(F.xxhash64("item"), F.lit(num_blocks)).alias("block"),
        )
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    )
    candidate_texts_df = keep_known_keys(
        texts_df, candidates_df, "digest"
    ).dropDuplicates(["digest"])
    scored_df = candidate_texts_df.join(item_blocks_df, "digest").mapInArrow(
        compute_containment, "digest binary, item_id long, containment double"
    )
    matches = F.sort_array(F.collect_set(F.struct("item_id", "containment"))).alias(
        "matches"
    )
    return (
        scored_df.where(F.col("containment") >= config.threshold)
        .groupBy("digest")
        .agg(matches)
    )


def _shingle_count() -> Column:
    return F.size("shingles")


def _shingle_sets(column: pa.Array) -> RaggedArray:
    values, offsets = RaggedArray.of_lists(column)
    return RaggedArray(values.view(np.uint64), offsets)


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.uint32)


class _BitmapFilter:
    """A bitmap membership filter over the signature keys, at most 16 MB in size.

    Nearly all windows match nothing, so the filter prunes them before the join. It has no false
    negatives.
    """

    def __init__(self, signatures_df: DataFrame):
        slot_bits = min(signatures_df.count().bit_length() + 8, 27)
        self._shift = 64 - slot_bits
        slots_df = signatures_df.select(
            F.shiftrightunsigned("key", self._shift).alias("slot")
        )
        by_word = slots_df.groupBy(F.expr("slot div 64").alias("word"))
        nonzero_words = by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
        ).toArrow()
        words = np.zeros(1 << slot_bits - 6, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = words.view(np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may occur in an item's signature."""
        slots = keys >> self._shift
        return np.flatnonzero(
            self._words[(slots >> 6).view(np.int64)] >> (slots & 63) & 1
        )


@dataclass(frozen=True)
class _ItemPartition:
    """A partition of items with at most `span` shingles of `width` words.

    Each partition has its own hash `functions`. A `key` uniquely encodes a hash function's id and
    a MinHash value under that function.
    """

    width: int
    span: int
    functions: range

    def signatures(self, items: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches of (`item`, `key`) signature rows for the items in this partition."""
        widths = items["width"].to_numpy()
        spans = items["span"].to_numpy()
        partition_items = items.filter((widths == self.width) & (spans == self.span))
        shingle_sets = _shingle_sets(partition_items["shingles"])
        starts = (
            shingle_sets.offsets[:-1]
            if self.span > 1
            else np.arange(len(shingle_sets.values))
        )
        item_ids = partition_items["item"].take(shingle_sets.owners()[starts])
        hashes = _truncate_hashes(shingle_sets.values)
        for function_id, multiplier in self._multipliers():
            keys = self._keys(
                function_id, np.minimum.reduceat(hashes * multiplier, starts)
            )
            yield pa.record_batch({"item": item_ids, "key": keys.view(np.int64)})

    def window_keys(
        self, shingles: RaggedArray, key_filter: _BitmapFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document indices and keys for the window MinHash values that pass `key_filter`."""
        blocks, doc_indices = self._blocks(shingles)
        next_blocks = np.arange(len(doc_indices))
        next_blocks[:-1] += doc_indices[1:] == doc_indices[:-1]
        candidate_docs, candidate_keys = [], []
        for function_id, multiplier in self._multipliers():
            block_minima = (blocks * multiplier).min(axis=0)
            keys = self._keys(
                function_id, np.minimum(block_minima, block_minima[next_blocks])
            )
            window_indices = key_filter.passes(keys)
            candidate_docs.append(doc_indices[window_indices])
            candidate_keys.append(keys[window_indices])
        return np.concatenate(candidate_docs), np.concatenate(candidate_keys).view(
            np.int64
        )

    def _multipliers(self) -> Iterator[tuple[int, np.uint32]]:
        """Pair each hash function id with an odd multiplier that permutes the 32-bit integers."""
        seeds = np.arange(1, len(self.functions) + 1, dtype=np.uint64)
        return zip(self.functions, _truncate_hashes(extend_hashes(seeds, 0)) | 1)

    @staticmethod
    def _keys(function_id: int, min_hashes: np.ndarray) -> np.ndarray:
        return extend_hashes(min_hashes.astype(np.uint64) | function_id << 32, 0)

    def _blocks(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one column per half-window, and each column's document index.

        A document's final half-window is padded by repeating its last shingle.
        """
        block_counts = -(-shingles.sizes // self.span)
        doc_indices = np.repeat(np.arange(len(block_counts)), block_counts)
        starts = (
            shingles.offsets[doc_indices] + concat_ranges(0, block_counts) * self.span
        )
        positions = np.minimum(
            starts + np.arange(self.span)[:, None],
            shingles.offsets[doc_indices + 1] - 1,
        )
        return _truncate_hashes(shingles.values)[positions], doc_indices
