"""Find the repeated spans of a corpus and the offsets in them where a maximal repeat can start.

Each window of `min_length` bytes has an anchor (minimizer): the smallest hash among its substrings
of about half that length. Equal windows have equal anchors, so windows can be grouped by anchor:

1. Shards split their texts into chunks, each a run of windows with the same anchor, and count
   anchors across the corpus. A chunk whose anchor occurs once has no repeats and is filtered out.
2. The remaining chunks are partitioned into buckets by anchor. Each bucket annotates the unique
   windows and the *heads*: windows whose occurrences are preceded by different bytes.
3. Shards merge their remaining windows into spans. Every repeat lies within a span, and every
   maximal repeat starts with a head. A head's *hub* is the first document that contains it.

Shards deduplicate chunks before the shuffle, so duplicates and boilerplate cost a bucket one row
per shard. To limit skew, the windows of a hot anchor (one with very many distinct chunks) are
partitioned by their own hashes instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from crewbook.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    sliding_min,
    whole,
)
from crewbook.llm.hashing import HashGroups, extend_hashes, substring_hashes
from crewbook.llm.shards import Shards
from crewbook.llm.totals import REQUEST_SCHEMA, TotalsExchange, truncate_keys

# Each field adds eight bytes to a shuffled row, so three small ones are packed into `tag`: the
# chunk's index in its shard, the preceding byte, and whether it is duplicated within the shard.
_CHUNKS_SCHEMA = "bucket long, shard long, tag long, rank long, text binary"
_TAG_FIELD_SIZES = (2**32, 512, 2)
_ANNOTATIONS_SCHEMA = "shard long, piece int, offset int, lone_windows int, hub long"
_SPANS_SCHEMA = """shard long, row int, doc_id long, rank long, start long, text binary,
    heads array<struct<hub: long, offsets: array<int>>>"""
_BUCKETS_PER_SHARD = 8
_WINDOW_BATCH_SIZE = 1 << 15

# Sentinel for the byte before the start of a text. Treated as unequal to every byte and to itself.
NO_BYTE = -1


def find_repeated_spans(
    shards: Shards, min_length: int, hot_threshold: int
) -> DataFrame:
    """Return each maximal run of repeated windows, with its `text` and its `heads` grouped by hub.

    A span begins at offset `start` of document `doc_id`, which is located by `shard` and `row`.
    `rank` is the document ID as a sort key, with nulls first.
    """
    exchange = TotalsExchange(shards.count)
    processor = _ShardProcessor(min_length, hot_threshold, exchange, shards.capacity)
    counts = exchange.answer(shards.visit(processor.count_anchors, REQUEST_SCHEMA))
    buckets = shards.visit(processor.send_pieces, _CHUNKS_SCHEMA, counts).groupBy(
        "bucket"
    )
    annotations_df = buckets.applyInArrow(
        lambda bucket: _annotate_windows(bucket, min_length), _ANNOTATIONS_SCHEMA
    )
    return shards.visit(processor.join_windows, _SPANS_SCHEMA, counts, annotations_df)


class _Chunks(NamedTuple):
    """Runs of consecutive windows, located by offset in a shard's concatenated texts."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> _Chunks:
        return _Chunks(*(column[selection] for column in self))

    def split(self, max_windows: np.ndarray | int) -> _Chunks:
        """Split the chunks so that each has at most `max_windows` windows."""
        limits = np.broadcast_to(max_windows, len(self.starts))
        num_parts = -(-self.windows // limits)
        parents = np.repeat(np.arange(len(num_parts)), num_parts)
        starts, windows, anchors = self.take(parents)
        offsets = concat_ranges(0, num_parts) * limits[parents]
        return _Chunks(
            starts + offsets, np.minimum(windows - offsets, limits[parents]), anchors
        )


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard processing passes. Each recomputes the chunks, which is cheaper than storing them."""

    least: int
    hot_pieces: int
    totals: TotalsExchange
    corpus_bytes: int

    def count_anchors(self, shard: int, docs: pa.Table) -> pa.Table:
        """Count the shard's distinct chunks per anchor, reporting at least 2 if a window may repeat."""
        texts = RaggedArray.of_bytes(docs["text"])
        chunks = self._cut(texts)
        anchors, members = HashGroups.of(chunks.anchors)
        repeated = members.where(np.repeat(members.sizes > 1, members.sizes))
        _, content_groups = HashGroups.of(
            self._contents(texts, chunks.take(repeated.values))
        )
        distinct_counts = np.bincount(
            repeated.owners()[_first_per_group(content_groups)], minlength=len(anchors)
        )
        may_repeat = (members.sizes > 1) | self._may_be_periodic(texts, chunks)[
            _first_per_group(members)
        ]
        return self.totals.ask(
            shard, anchors, np.maximum(distinct_counts, 1 + may_repeat)
        )

    def send_pieces(self, shard: int, docs: pa.Table, counts: pa.Table) -> pa.Table:
        """Return each distinct chunk with a repeated anchor, keyed by its target bucket."""
        texts = RaggedArray.of_bytes(docs["text"])
        chunks, occurrences = self._shared(texts, counts)
        lengths = chunks.windows + self.least - 1
        width = lengths.max(initial=1)
        rows = sliding_window_view(np.pad(texts.values, (0, width)), width)[
            chunks.starts
        ]
        contents = RaggedArray.of_sizes(
            rows[np.arange(width) < lengths[:, None]], lengths
        )
        buckets = (chunks.anchors >> 32) * (
            self.totals.senders * _BUCKETS_PER_SHARD
        ) >> 32
        prev_bytes = _preceding_bytes(texts, chunks.starts) - NO_BYTE
        tag_fields = (
            np.arange(len(lengths)),
            prev_bytes,
            np.minimum(occurrences.sizes, 2) - 1,
        )
        return pa.table(
            {
                "bucket": buckets.astype(np.int64),
                "shard": np.full(len(lengths), shard),
                "tag": np.ravel_multi_index(tag_fields, _TAG_FIELD_SIZES),
                "rank": _doc_ranks(docs)[texts.rows_at(chunks.starts)],
                "text": contents.to_binary(),
            }
        )

    def join_windows(
        self, shard: int, docs: pa.Table, counts: pa.Table, window_annotations: pa.Table
    ) -> pa.Table:
        """Merge the shard's repeated windows into spans, using the annotations from the buckets."""
        texts = RaggedArray.of_bytes(docs["text"])
        chunks, occurrences = self._shared(texts, counts)
        annotated = occurrences.take(window_annotations["piece"].to_numpy())
        offsets, num_unique, hubs = (
            window_annotations[name].to_numpy().repeat(annotated.sizes)
            for name in ("offset", "lone_windows", "hub")
        )
        pos = annotated.values + offsets
        # A boundary shared by two chunks or runs of unique windows appears twice and cancels out.
        bounds = [
            occurrences.values,
            occurrences.values + chunks.windows.repeat(occurrences.sizes),
            pos,
            pos + num_unique,
        ]
        bounds, bound_counts = np.unique(np.concatenate(bounds), return_counts=True)
        starts, ends = bounds[bound_counts % 2 == 1].reshape(-1, 2).T

        rows = texts.rows_at(starts)
        view = memoryview(texts.values)
        contents = (
            bytes(view[start : end + self.least - 1])
            for start, end in zip(starts, ends)
        )
        return pa.table(
            {
                "shard": np.full(len(rows), shard),
                "row": rows.astype(np.int32),
                "doc_id": docs["doc_id"].take(rows),
                "rank": _doc_ranks(docs)[rows],
                "start": starts - texts.offsets[rows],
                "text": pa.array(contents, pa.binary()),
                "heads": _group_anchors_by_bucket(
                    starts, pos[num_unique == 0], hubs[num_unique == 0]
                ),
            }
        )

    def _cut(self, texts: RaggedArray) -> _Chunks:
        """Split the texts into chunks, ordered by offset."""
        anchor_bytes = self.least // 2 - 1
        num_candidates = self.least - anchor_bytes + 1
        # Windows that cross a text boundary get anchor 0; all other anchors are odd.
        is_valid = np.ones(len(texts.values), bool)
        tail_sizes = np.minimum(texts.sizes, self.least - 1)
        is_valid[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False
        num_windows = max(len(texts.values) - self.least + 1, 0)
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
            batch = texts.values[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + self.least - 1
            ]
            min_hashes = (
                sliding_min(substring_hashes(batch, anchor_bytes), num_candidates) | 1
            )
            min_hashes *= is_valid[batch_start : batch_start + len(min_hashes)]
            run_starts = np.flatnonzero(run_start_mask(min_hashes))
            starts.append(batch_start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        is_run_start = run_start_mask(anchors)
        starts = starts[is_run_start]
        anchors = anchors[is_run_start]
        # Minimum hashes are skewed towards small values, so rehash for a uniform distribution.
        keys = truncate_keys(
            extend_hashes(anchors, 0), 2 * self.corpus_bytes // num_candidates
        )
        return (
            _Chunks(starts, np.diff(starts, append=num_windows), keys)
            .take(anchors > 0)
            .split(num_candidates)
        )

    def _may_be_periodic(self, texts: RaggedArray, chunks: _Chunks) -> np.ndarray:
        """Flag chunks that may hold equal windows: a later window has the same suffix as the first."""
        if not len(chunks.starts):
            return np.zeros(0, bool)
        width = max(size for size in (1, 2, 4, 8) if size < self.least // 2)
        num_windows = len(texts.values) - self.least + 1
        suffixes = np.ndarray(
            num_windows, f"u{width}", texts.values, self.least - width, 1
        )
        first_suffixes = suffixes[chunks.starts].repeat(
            np.diff(chunks.starts, append=num_windows)
        )
        matches = chunks.starts[0] + np.flatnonzero(
            suffixes[chunks.starts[0] :] == first_suffixes
        )
        start, end = np.searchsorted(
            matches, [chunks.starts, chunks.starts + chunks.windows]
        )
        return end - start > 1

    def _contents(self, texts: RaggedArray, chunks: _Chunks) -> np.ndarray:
        """Hash each chunk's content. A chunk is short enough for its first and last window to cover it."""
        edge_starts = chunks.starts, chunks.starts + chunks.windows - 1
        first, last = (
            substring_hashes(texts.values, self.least, starts) for starts in edge_starts
        )
        return extend_hashes(
            extend_hashes(first, last), chunks.windows.astype(np.uint64)
        )

    def _shared(
        self, texts: RaggedArray, counts: pa.Table
    ) -> tuple[_Chunks, RaggedArray]:
        """Deduplicate the chunks with repeated anchors by content and preceding byte.

        Returns the first chunk of each group and the start offsets of all its occurrences.
        """
        chunks = self._cut(texts)
        totals = HashGroups.of(chunks.anchors).spread(self.totals.read(counts))
        chunks = chunks.take(totals > 1)
        is_hot = totals[totals > 1] > self.hot_pieces
        num_parts = np.where(is_hot, chunks.windows, 1)
        chunks = chunks.split(chunks.windows // num_parts)
        is_hot = np.repeat(is_hot, num_parts)
        content_hashes = self._contents(texts, chunks)
        chunks = chunks._replace(
            anchors=np.where(is_hot, content_hashes, chunks.anchors)
        )
        prev_bytes = _preceding_bytes(texts, chunks.starts).astype(np.uint64)
        _, groups = HashGroups.of(extend_hashes(content_hashes, prev_bytes))
        return chunks.take(_first_per_group(groups)), groups._replace(
            values=chunks.starts[groups.values]
        )


def _annotate_windows(bucket: pa.Table, min_length: int) -> pa.Table:
    """For each chunk, emit one row per run of unique windows and one per head (`lone_windows` = 0)."""
    encoded = whole(bucket["text"]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    chunks = RaggedArray.of_bytes(encoded.dictionary)
    rows_by_chunk = RaggedArray.of_sizes(np.argsort(codes), np.bincount(codes))
    chunk_ids, prev_bytes, is_repeated = np.unravel_index(
        bucket["tag"].to_numpy(), _TAG_FIELD_SIZES
    )
    copies, prev_bytes, ranks = (
        1 + is_repeated,
        prev_bytes + NO_BYTE,
        bucket["rank"].to_numpy(),
    )

    counts = chunks.sizes - min_length + 1
    offsets = concat_ranges(0, counts)
    chunk_indices = np.arange(len(counts)).repeat(counts)
    starts = chunks.offsets[chunk_indices] + offsets
    window_groups = HashGroups.of(substring_hashes(chunks.values, min_length, starts))

    def reduce_by_window(
        ufunc: np.ufunc, values: np.ndarray, inner_values: np.ndarray | None = None
    ):
        window_values = _reduce_by_group(ufunc, rows_by_chunk, values)[chunk_indices]
        window_values = (
            window_values
            if inner_values is None
            else np.where(offsets > 0, inner_values, window_values)
        )
        return window_groups.spread(
            _reduce_by_group(ufunc, window_groups.members, window_values)
        )

    is_unique = reduce_by_window(np.add, copies) == 1
    inner_prev_bytes = chunks.values[starts - 1]
    low, high = (
        reduce_by_window(op, prev_bytes, inner_prev_bytes)
        for op in (np.minimum, np.maximum)
    )
    heads = np.flatnonzero(~is_unique & ((low < high) | (low == NO_BYTE)))
    run_starts = np.flatnonzero(run_start_mask(is_unique) | (offsets == 0))
    unique_run_lengths = np.diff(run_starts, append=len(starts))[is_unique[run_starts]]

    annotated = np.append(run_starts[is_unique[run_starts]], heads)
    targets = rows_by_chunk.take(chunk_indices[annotated])
    annotation_cols = {
        "offset": offsets[annotated].astype(np.int32),
        "lone_windows": np.append(unique_run_lengths, 0 * heads).astype(np.int32),
        "hub": np.append(
            0 * unique_run_lengths, reduce_by_window(np.minimum, ranks)[heads]
        ),
    }
    rows = targets.values
    key_cols = {
        "shard": bucket["shard"].take(rows),
        "piece": chunk_ids[rows].astype(np.int32),
    }
    return pa.table(
        key_cols
        | {name: col.repeat(targets.sizes) for name, col in annotation_cols.items()}
    )


def _group_anchors_by_bucket(
    starts: np.ndarray, heads: np.ndarray, hubs: np.ndarray
) -> pa.Array:
    """Group each span's heads by hub, as ascending offsets from the start of the span."""
    span_ids = np.searchsorted(starts, heads, "right") - 1
    order = np.lexsort([heads, hubs, span_ids])
    offsets = (heads - starts[span_ids])[order]
    hubs = hubs[order]
    span_ids = span_ids[order]
    group_starts = np.flatnonzero(run_start_mask(span_ids) | run_start_mask(hubs))
    offset_lists = RaggedArray(
        offsets.astype(np.int32), np.append(group_starts, len(heads))
    ).to_lists()
    entries = pa.StructArray.from_arrays(
        [hubs[group_starts], offset_lists], ["hub", "offsets"]
    )
    sizes = np.bincount(span_ids[group_starts], minlength=len(starts))
    return RaggedArray.of_sizes(entries, sizes).to_lists()


def _preceding_bytes(texts: RaggedArray, starts: np.ndarray) -> np.ndarray:
    is_text_start = np.isin(starts, texts.offsets, kind="table")
    return np.where(is_text_start, NO_BYTE, texts.values[starts - 1].astype(np.int32))


def _first_per_group(groups: RaggedArray) -> np.ndarray:
    return groups.values[groups.offsets[:-1]]


def _reduce_by_group(
    ufunc: np.ufunc, groups: RaggedArray, values: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(values[groups.values], groups.offsets[:-1])


def _doc_ranks(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
