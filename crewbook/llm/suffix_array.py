"""Find maximal repeats in texts of any length using an enhanced suffix array.

The traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays" (2004). Suffixes that share a prefix form an interval of the suffix array, and the intervals
nest like the nodes of a suffix tree. An interval's longest common prefix (LCP) is right-maximal; if
its suffixes are also preceded by different bytes, it is a maximal repeat and the interval lists all
of its occurrences.

The array may be sparse, holding only the suffixes that start with selected windows. These split
equal text into equal segments, so suffixes are sorted by prefix doubling over segments, not bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewbook.llm.arrays import RaggedArray, concat_ranges
from crewbook.llm.hashing import extend_hashes, substring_hashes

_BATCH_BYTES = 1 << 20


class RepeatTree:
    """Maximal repeats of at least `min_length` bytes that begin at the ascending offsets `starts`.

    `copies` gives the multiplicity of each text, and repeats never cross a text boundary. `starts`
    must include either all occurrences of a `min_length`-byte window or none. `min_length` may vary
    per start if `window_hashes` provides the hash of each window.

    Repeat i has `lengths[i]` bytes and occurs at `suffixes[firsts[i]]` through `suffixes[lasts[i]]`.
    `owners` holds the index of the text that contains each suffix.
    """

    def __init__(
        self,
        texts: RaggedArray,
        copies: np.ndarray,
        min_length: np.ndarray | int,
        starts: np.ndarray,
        window_hashes: np.ndarray | None = None,
    ):
        window_hashes = (
            substring_hashes(texts.values, min_length, starts)
            if window_hashes is None
            else window_hashes
        )
        text_ids = texts.rows_at(starts)
        ends = texts.offsets[text_ids + 1]
        order, lcp = _sort_suffixes(
            texts.values, starts, starts + min_length, ends, window_hashes
        )
        self.suffixes, self.owners = suffixes, text_ids = starts[order], text_ids[order]
        is_text_start = suffixes == texts.offsets[text_ids]
        prev_bytes = texts.values[suffixes - 1]
        left_differs = (
            is_text_start
            | np.roll(is_text_start, 1)
            | (prev_bytes != np.roll(prev_bytes, 1))
        )
        diff_counts = np.cumsum(left_differs)
        intervals = np.fromiter(_lcp_intervals(lcp), np.dtype((np.int64, 3)))
        maximal = intervals[diff_counts[intervals[:, 2]] > diff_counts[intervals[:, 1]]]

        # The copies of a text form an interval that deduplication collapsed into a single suffix.
        sizes = texts.sizes[text_ids]
        is_leaf = np.maximum(lcp[:-1], lcp[1:]) < sizes
        duplicates = np.flatnonzero(is_text_start & is_leaf & (copies[text_ids] > 1))
        repeats = np.vstack(
            [maximal, np.column_stack([sizes[duplicates], duplicates, duplicates])]
        )
        # Sort each repeat before the repeats that extend it.
        self.lengths, self.firsts, self.lasts = repeats[np.lexsort(repeats.T[:2])].T

    def occurrences(self, repeats: slice = slice(None)) -> RaggedArray:
        """Return the suffix array indices of each selected repeat."""
        counts = self.lasts[repeats] - self.firsts[repeats] + 1
        return RaggedArray.of_sizes(concat_ranges(self.firsts[repeats], counts), counts)

    def per_suffix(
        self, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Summarise the repeats that start at each suffix, without materialising their occurrences.

        Returns their count, their maximum length, and the maximum length of those that also occur
        in an earlier text (one with a lower value in `ranks`).
        """
        indices = np.arange(len(self.suffixes))
        num_repeats = len(self.lengths)
        opened = np.cumsum(np.bincount(self.firsts, minlength=len(indices)))
        closed = np.cumsum(np.bincount(self.lasts + 1, minlength=len(indices) + 1))
        depths = opened - closed[:-1]
        levels = np.arange(1, num_repeats + 1) - closed[self.firsts]
        keys = levels * len(indices) + self.firsts
        # The last node is a root of length 0, which is its own parent.
        by_level = np.append(np.argsort(keys), num_repeats)

        def find_node(level: np.ndarray, index: np.ndarray) -> np.ndarray:
            search_keys = level * len(indices) + index
            return by_level[
                np.searchsorted(keys[by_level[:-1]], search_keys, "right") - 1
            ]

        deepest = find_node(depths, indices)
        parents = np.append(find_node(levels - 1, self.firsts), num_repeats)
        text_ranks = ranks[self.owners]
        lengths = np.append(self.lengths, 0)
        min_ranks = np.append(_range_minima(text_ranks, self.firsts, self.lasts), 0)
        ancestors = np.where(
            min_ranks[parents] == min_ranks, parents, np.arange(num_repeats + 1)
        )
        while (ancestors != ancestors[ancestors]).any():
            ancestors = ancestors[ancestors]
        earlier_nodes = np.where(
            min_ranks[deepest] < text_ranks, deepest, parents[ancestors[deepest]]
        )
        return depths, lengths[deepest], lengths[earlier_nodes]


def common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of offsets, capped at its limit."""
    lcp = np.zeros(len(left_starts), np.int64)
    for start in range(0, len(left_starts), _BATCH_BYTES // 16):
        active, width = (
            start + np.flatnonzero(limits[start : start + _BATCH_BYTES // 16] > 0),
            16,
        )
        while len(active):
            offsets = lcp[active, None] + np.arange(width)
            left, right = (
                data.take(pos[active, None] + offsets, mode="clip")
                for pos in (left_starts, right_starts)
            )
            stop_mask = (left != right) | (offsets >= limits[active, None])
            all_match = ~stop_mask.any(axis=1)
            lcp[active] += np.where(all_match, width, stop_mask.argmax(axis=1))
            active = active[all_match]
            width = min(2 * width, _BATCH_BYTES // (len(active) + 1))
    return lcp


def _sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    window_ends: np.ndarray,
    ends: np.ndarray,
    window_hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix sort order and each suffix's LCP with the previous one, plus a trailing zero.

    Suffixes continue past `window_ends`. Suffixes that start with different windows get an LCP of 0.
    """
    remaining = np.searchsorted(ends, ends, "right") - np.arange(1, len(starts) + 1)
    levels = [
        _segment_ranks(
            data, starts, window_ends, np.where(remaining, 0, ends), window_hashes
        )
    ]
    while (step := 1 << len(levels) - 1) <= remaining.max() and levels[-1].max() < len(
        starts
    ):
        next_ranks = np.where(remaining >= step, np.roll(levels[-1], -step), 0)
        pair_ranks = np.unique(
            levels[-1].astype(np.int64) << 32 | next_ranks, return_inverse=True
        )[1]
        levels.append(pair_ranks.astype(np.int32) + 1)

    order = np.argsort(levels[-1])
    matches = np.flatnonzero(window_hashes[order[1:]] == window_hashes[order[:-1]])
    left, right = order[matches], order[matches + 1]
    for level, ranks in reversed(list(enumerate(levels))):
        skipped = (
            (ranks[left] == ranks[right]) & (remaining[left] >= 1 << level)
        ) << level
        left, right = left + skipped, right + skipped
    limits = np.minimum(
        ends[left] - window_ends[left], ends[right] - window_ends[right]
    )
    lcp = np.zeros(len(starts) + 1, np.int64)
    lcp[matches + 1] = window_ends[left] - starts[order[matches]]
    lcp[matches + 1] += common_prefix_lengths(
        data, window_ends[left], window_ends[right], limits
    )
    return order, lcp


def _segment_ranks(
    data: np.ndarray,
    starts: np.ndarray,
    window_ends: np.ndarray,
    ends: np.ndarray,
    window_hashes: np.ndarray,
) -> np.ndarray:
    """Return the 1-based rank of each segment, which runs from a start through the next window.

    The last segment of a text runs to its value in `ends` instead; `ends` is 0 for all others.
    """
    stops = np.where(ends, ends, np.roll(starts, -1))
    gaps = (
        RaggedArray(data, np.column_stack([starts, stops]).ravel())
        .to_binary()
        .dictionary_encode()
    )
    codes = gaps.indices.to_numpy()[::2].astype(np.uint64)
    segment_ids = extend_hashes(np.where(ends, 0, np.roll(window_hashes, -1)), codes)
    _, first_indices, segment_ids = np.unique(
        segment_ids, return_index=True, return_inverse=True
    )

    view = memoryview(data)
    segment_ends = np.where(ends, stops, np.roll(window_ends, -1))[first_indices]
    segments = (
        bytes(view[start:end])
        for start, end in zip(starts[first_indices].data, segment_ends.data)
    )
    return (
        pc.rank(pa.array(segments, pa.large_binary()))
        .to_numpy()
        .astype(np.int32)[segment_ids]
    )


def _lcp_intervals(lcp: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Yield LCP intervals as (prefix length, first, last), children before parents."""
    open_intervals = [(0, 0)]
    changes = np.flatnonzero(np.diff(lcp))
    for last, next_lcp in zip(changes.data, lcp[changes + 1].data):
        first = last
        while open_intervals[-1][0] > next_lcp:
            length, first = open_intervals.pop()
            yield length, first, last
        if open_intervals[-1][0] < next_lcp:
            open_intervals.append((next_lcp, first))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` over each inclusive index range [start, end]."""
    minima = np.empty(len(starts), values.dtype)
    sizes = ends - starts + 1
    width = 1
    while (sizes >= width).any():
        queries = np.flatnonzero(sizes // width == 1)
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width + 1]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
