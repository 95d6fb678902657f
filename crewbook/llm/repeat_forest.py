"""The LCP interval tree of all repeated spans, partitioned into subtrees that each fit one task.

Suffixes that start with the same anchor (see `heads`) form a subtree. Anchors with the same
partition key (`hub`) mostly occur in the same spans, so they share a task, and each distinct span
is shuffled once per key. Suffixes are never truncated, so a task sees complete repeats with all
their occurrences.

A skewed key is split as in multikey quicksort. Its suffixes are compared with a random pivot
suffix, and running totals over their longest common prefix (LCP) lengths give the intervals on the
pivot's path. Suffixes that branch off the path form smaller subtrees, each with a key of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    run_start_mask,
    split_batches,
)
from crewbook.llm.hashing import extend_hashes, substring_hashes
from crewbook.llm.shards import choose_partition_count
from crewbook.llm.stretches import NO_BYTE
from crewbook.llm.suffix_array import RepeatTree, common_prefix_lengths
from crewbook.operators.columns import union_by_name
from crewbook.operators.joins import exclude_flagged, join_lookup, keep_known_keys
from crewbook.scratch import save_step

_OCCURRENCES_SCHEMA = (
    "stretch binary, offset long, repeat_id long, length long, n_occurrences long"
)
_STATS_SCHEMA = "stretch binary, offset long, repeats long, longest long, earlier long"
_BRANCHES_TYPE = (
    "array<struct<hub: long, agreed: int, offsets: array<int>, before: array<int>>>"
)
# Estimated cost of one anchor when sizing tasks, in equivalent bytes of text.
_BYTES_PER_ANCHOR = 16
# Groups of up to this many texts are never split, since each subtree would need most of them.
SMALL_GROUP_TEXTS = 8
_ROW_BATCH_SIZE = 1 << 17
# The seed of Spark's `xxhash64`.
_SEED = 42


class RepeatForest:
    """The maximal repeats in deduplicated `spans`: `stretch` (a key), `text`, `heads`, `copies`.

    `rank` is that of the earliest document containing the span. `task_bytes` controls task size
    and does not affect the results.
    """

    def __init__(self, spans: DataFrame, min_length: int, task_bytes: int):
        self._least = min_length
        self._on_paths: list[DataFrame] = []
        full_spans = spans.withColumns(
            {"skipped": F.lit(0), "shortest": F.lit(min_length)}
        )
        members = _members(full_spans.select("*", F.inline("heads")))
        unskewed_dfs = []
        unskewed_bytes = 0
        weight = F.sum(
            F.length("text") + _BYTES_PER_ANCHOR * F.size("offsets").cast("long")
        )
        is_skewed = (F.col("weight") > task_bytes) & (
            F.col("texts") > SMALL_GROUP_TEXTS
        )
        for seed in count():
            key_stats = members.groupBy("hub").agg(
                weight.alias("weight"), F.count("*").alias("texts")
            )
            bytes_by_skew = dict(key_stats.groupBy(is_skewed).sum("weight").collect())
            unskewed_bytes += bytes_by_skew.get(False, 0)
            if True not in bytes_by_skew:
                break
            skewed_keys = save_step(key_stats.where(is_skewed))
            unskewed_dfs.append(exclude_flagged(members, skewed_keys, "hub"))
            members = self._split(keep_known_keys(members, skewed_keys, "hub"), seed)
        num_partitions = choose_partition_count(
            members.sparkSession, unskewed_bytes, task_bytes
        )
        self._members = union_by_name([*unskewed_dfs, members]).repartition(
            num_partitions, "hub"
        )

    def occurrences(self) -> DataFrame:
        """Return each occurrence: `stretch`, `offset`, `repeat_id`, `length`, `n_occurrences`."""
        path_occurrences = (
            suffixes.select("stretch", "offset", F.inline("repeats")).drop("earliest")
            for suffixes in self._on_paths
        )
        return union_by_name(
            [self._scan(_list_occurrences, _OCCURRENCES_SCHEMA), *path_occurrences]
        )

    def summaries(self) -> DataFrame:
        """Return the occurrence count (`repeats`) and `longest` repeat length for each `stretch`.

        `earlier` lists the ranges (`offset`, `length`) of repeats that also occur at a lower rank.
        """
        path_stats = (
            suffixes.selectExpr(
                "stretch",
                "offset",
                "size(repeats) AS repeats",
                "array_max(repeats.length) AS longest",
                "array_max(filter(repeats, repeat -> repeat.earliest < rank).length) AS earlier",
            )
            for suffixes in self._on_paths
        )
        duplicate_range = F.when(
            F.col("earlier") > 0, F.struct("offset", F.col("earlier").alias("length"))
        )
        return (
            union_by_name([self._scan(_summarise_repeats, _STATS_SCHEMA), *path_stats])
            .groupBy("stretch")
            .agg(
                F.sum("repeats").alias("repeats"),
                F.max("longest").alias("longest"),
                F.collect_list(duplicate_range).alias("earlier"),
            )
        )

    def _scan(
        self, report_fn: Callable[..., Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        min_length = self._least

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                members = pa.concat_batches(batches)
                texts, starts, anchor_hashes = _extract_anchors(members, min_length)
                min_lengths = members["shortest"].to_numpy().repeat(starts.sizes)
                copies = members["copies"].to_numpy()
                tree = RepeatTree(
                    texts, copies, min_lengths, starts.values, anchor_hashes
                )
                yield from report_fn(
                    tree, members, texts.offsets[:-1] - members["skipped"].to_numpy()
                )

        return self._members.mapInArrow(scan_partition, schema)

    def _split(self, members: DataFrame, seed: int) -> DataFrame:
        """Record the repeats on each key's pivot path, and return the subtrees that branch off."""
        min_length = self._least
        suffix = F.expr("substring(text, offsets[0] - skipped + 1)")
        pivot = F.min_by(suffix, F.xxhash64(F.lit(seed), "stretch")).alias("pivot")
        pivots = save_step(members.groupBy("hub").agg(pivot))
        schema = f"{members.drop('offsets').schema.toDDL()}, branches {_BRANCHES_TYPE}"
        with_branches = join_lookup(members, pivots, "hub").mapInArrow(
            lambda batches: _group_by_branch(batches, min_length), schema
        )
        branches = (
            save_step(with_branches)
            .withColumn("branch", F.explode("branches"))
            .drop("branches")
        )
        path_suffixes = branches.where(f"branch.agreed >= {min_length}").selectExpr(
            "hub",
            "stretch",
            "rank",
            "copies",
            "branch.agreed",
            "inline(arrays_zip(branch.offsets, branch.before)) AS (offset, before)",
        )
        self._on_paths.append(_with_path_repeats(path_suffixes, pivots))
        subtree_columns = {
            "hub": F.col("branch.hub"),
            "offsets": F.col("branch.offsets"),
            "shortest": F.expr("greatest(shortest, branch.agreed + 1)"),
        }
        is_long_enough = "offsets[0] - skipped + shortest <= length(text)"
        return _members(branches.withColumns(subtree_columns).where(is_long_enough))


def _members(df: DataFrame) -> DataFrame:
    """Select the subtree member columns, trimming each text to one byte before its first anchor.

    The suffixes at `offsets` belong to the subtree keyed by `hub`, which finds repeats of at least
    `shortest` bytes.
    """
    trim_offset = "greatest(offsets[0] - 1, 0)"
    trimmed_text = f"substring(text, {trim_offset} - skipped + 1) AS text"
    columns = "hub", "stretch", "rank", "copies", "shortest", "offsets"
    return df.selectExpr(*columns, trimmed_text, f"{trim_offset} AS skipped")


def _extract_anchors(
    members: pa.RecordBatch, min_length: int
) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Return the texts, their anchor positions, and a hash of each anchor and its partition key."""
    texts = RaggedArray.of_bytes(members["text"])
    anchors = RaggedArray.of_lists(members["offsets"])
    starts = anchors.values + (
        texts.offsets[:-1] - members["skipped"].to_numpy()
    ).repeat(anchors.sizes)
    partition_keys = members["hub"].to_numpy().view(np.uint64).repeat(anchors.sizes)
    anchor_hashes = extend_hashes(
        substring_hashes(texts.values, min_length, starts), partition_keys
    )
    return texts, anchors._replace(values=starts), anchor_hashes


def _group_by_branch(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Group each member's suffixes by their LCP length with the `pivot` and by their next byte."""
    for members in split_batches(batches, ["text", "pivot"]):
        texts, anchors, anchor_hashes = _extract_anchors(members, min_length)
        starts = anchors.values
        member_ids = anchors.owners()
        pivots = RaggedArray.of_bytes(members["pivot"])
        data = np.append(texts.values, pivots.values)
        sizes = texts.offsets[member_ids + 1] - starts
        pivot_starts = len(texts.values) + pivots.offsets[member_ids]
        lcp = common_prefix_lengths(
            data, starts, pivot_starts, np.minimum(sizes, pivots.sizes[member_ids])
        )
        branch_codes = lcp << 9 | np.where(
            lcp < sizes, data[starts + lcp].astype(int) + 1, 0
        )
        branch_keys = extend_hashes(anchor_hashes, branch_codes.view(np.uint64)).view(
            np.int64
        )
        prev_bytes = np.where(
            starts > texts.offsets[member_ids], data[starts - 1], np.int32(NO_BYTE)
        )

        order = np.lexsort([branch_keys, member_ids])
        group_starts = np.flatnonzero(
            run_start_mask(member_ids) | run_start_mask(branch_keys[order])
        )
        offsets, prev_bytes = (
            RaggedArray(values[order], np.append(group_starts, len(order))).to_lists()
            for values in (RaggedArray.of_lists(members["offsets"]).values, prev_bytes)
        )
        fields = [
            branch_keys[order[group_starts]],
            lcp[order[group_starts]].astype(np.int32),
            offsets,
            prev_bytes,
        ]
        branches = pa.StructArray.from_arrays(
            fields, ["hub", "agreed", "offsets", "before"]
        )
        branch_lists = RaggedArray(
            branches, np.searchsorted(group_starts, anchors.offsets)
        ).to_lists()
        yield members.drop_columns(["offsets", "pivot"]).append_column(
            "branches", branch_lists
        )


def _with_path_repeats(suffixes: DataFrame, pivots: DataFrame) -> DataFrame:
    """Add the maximal `repeats` that each suffix shares with its pivot."""
    # A path has at most one interval per byte of its pivot.
    depth_window = Window.partitionBy("hub").orderBy(F.desc("agreed"))
    intervals = suffixes.groupBy("hub", "agreed").agg(
        F.sum(F.sum("copies")).over(depth_window).alias("n_occurrences"),
        F.min(F.min("rank")).over(depth_window).alias("earliest"),
        F.min(F.min("before")).over(depth_window).alias("low"),
        F.max(F.max("before")).over(depth_window).alias("high"),
    )
    maximal = intervals.where(f"n_occurrences > 1 AND (low < high OR low = {NO_BYTE})")
    repeat = F.expr(
        "struct(xxhash64(substring(pivot, 1, agreed)) AS repeat_id, agreed AS length,"
        " n_occurrences, earliest)"
    )
    paths = (
        maximal.join(pivots, "hub")
        .groupBy("hub")
        .agg(F.collect_list(repeat).alias("path"))
    )
    shared_repeats = F.expr("filter(path, repeat -> repeat.length <= agreed)")
    return join_lookup(suffixes, save_step(paths), "hub").withColumn(
        "repeats", shared_repeats
    )


def _list_occurrences(
    tree: RepeatTree, members: pa.RecordBatch, origins: np.ndarray
) -> Iterator[pa.RecordBatch]:
    data = RaggedArray.of_bytes(members["text"]).values.data
    cumulative_copies = sizes_to_offsets(members["copies"].to_numpy()[tree.owners])
    occurrence_counts = (
        cumulative_copies[tree.lasts + 1] - cumulative_copies[tree.firsts]
    )
    spans = zip(tree.suffixes[tree.firsts].tolist(), tree.lengths.tolist())
    repeat_ids = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:][:n], _SEED) for start, n in spans),
        np.uint64,
    )
    batch_ids = sizes_to_offsets(tree.lasts - tree.firsts + 1)[:-1] // _ROW_BATCH_SIZE
    for batch_start, batch_end in pairwise(
        [*np.flatnonzero(run_start_mask(batch_ids)), len(batch_ids)]
    ):
        occurrences = tree.occurrences(slice(batch_start, batch_end))
        repeat_indices = batch_start + occurrences.owners()
        member_ids = tree.owners[occurrences.values]
        yield pa.record_batch(
            {
                "stretch": members["stretch"].take(member_ids),
                "offset": tree.suffixes[occurrences.values] - origins[member_ids],
                "repeat_id": repeat_ids[repeat_indices].view(np.int64),
                "length": tree.lengths[repeat_indices],
                "n_occurrences": occurrence_counts[repeat_indices],
            }
        )


def _summarise_repeats(
    tree: RepeatTree, members: pa.RecordBatch, origins: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate repeat statistics over runs of consecutive anchors.

    A run starts at each member's first anchor, and wherever an `earlier` repeat extends the
    covered range.
    """
    text_order = np.argsort(tree.suffixes)
    starts = tree.suffixes[text_order]
    member_ids = tree.owners[text_order]
    suffix_stats = tree.per_suffix(members["rank"].to_numpy())
    repeat_counts, max_lengths, duplicate_lengths = (
        stat[text_order] for stat in suffix_stats
    )
    covered_ends = np.maximum.accumulate(
        np.where(duplicate_lengths, starts + duplicate_lengths, 0)
    )
    run_starts = np.flatnonzero(
        run_start_mask(member_ids) | run_start_mask(covered_ends)
    )
    yield pa.record_batch(
        {
            "stretch": members["stretch"].take(member_ids[run_starts]),
            "offset": starts[run_starts] - origins[member_ids[run_starts]],
            "repeats": np.add.reduceat(repeat_counts, run_starts),
            "longest": np.maximum.reduceat(max_lengths, run_starts),
            "earlier": duplicate_lengths[run_starts],
        }
    )
