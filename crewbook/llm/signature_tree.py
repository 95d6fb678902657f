"""An exact Jaccard join of two bounded groups of sets, by dual traversal of signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crewbook.llm.arrays import RaggedArray

Pairs = tuple[np.ndarray, np.ndarray]

_BRANCHING_FACTOR = 4
_PARENT_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 1 << 17


class TreeLevel(NamedTuple):
    """One level of a tree: per node, the OR of its sets' bitmaps and the range of their sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        """Build the parent level by merging each group of sibling nodes."""
        group_starts = np.arange(0, len(self.smallest), _BRANCHING_FACTOR)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def build_bitmaps(sets: RaggedArray) -> np.ndarray:
    """Build one bitmap per set, with one bit for each token that occurs in at least two sets."""
    _, token_ids, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    entries = np.flatnonzero(is_shared[token_ids])
    word, bit = np.divmod((np.cumsum(is_shared) - 1)[token_ids[entries]], 64)
    width = int(is_shared.sum()) // 64 + 1
    words = np.zeros(len(sets.sizes) * width, np.uint64)
    np.add.at(
        words,
        word + width * sets.owners()[entries].astype(int),
        1 << bit.astype(np.uint64),
    )
    return words.reshape(-1, width)


def count_common_bits(
    left_bitmaps: np.ndarray,
    right_bitmaps: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the bits set in both bitmaps for each pair of row indices in `left` and `right`."""
    counts = np.zeros(len(left), np.int64)
    batch_size = max(_WORD_BATCH_SIZE // left_bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left_bitmaps[left[batch]] & right_bitmaps[right[batch]]
        ).sum(axis=1)
    return counts


def find_similar_pairs(
    left_level: TreeLevel, right_level: TreeLevel, threshold_pct: int
) -> Iterator[Pairs]:
    """Yield (left, right) node pairs whose sets may reach a Jaccard similarity of `threshold_pct`.

    The result is exact for leaves. Pairs are yielded depth first, in batches of bounded size. Pass
    the same object twice for a self-join, which yields each unordered pair once, including
    self-pairs. Sort the leaves so that similar sets are adjacent.
    """
    if (
        len(left_level.smallest) <= _BRANCHING_FACTOR
        and len(right_level.smallest) <= _BRANCHING_FACTOR
    ):
        parent_pairs = [np.zeros((2, 1), np.int64)]
    else:
        left_parents = left_level.parents()
        parent_pairs = find_similar_pairs(
            left_parents,
            left_parents if right_level is left_level else right_level.parents(),
            threshold_pct,
        )
    for left, right in parent_pairs:
        for start in range(0, len(left), _PARENT_BATCH_SIZE):
            batch = slice(start, start + _PARENT_BATCH_SIZE)
            yield _candidate_child_pairs(
                left_level, right_level, (left[batch], right[batch]), threshold_pct
            )


def _candidate_child_pairs(
    left_level: TreeLevel,
    right_level: TreeLevel,
    parent_pairs: Pairs,
    threshold_pct: int,
) -> Pairs:
    left_parents, right_parents = parent_pairs
    left_child, right_child = np.divmod(
        np.arange(_BRANCHING_FACTOR**2), _BRANCHING_FACTOR
    )
    left = (left_parents[:, None] * _BRANCHING_FACTOR + left_child).ravel()
    right = (right_parents[:, None] * _BRANCHING_FACTOR + right_child).ravel()
    is_valid = (left < len(left_level.smallest)) & (right < len(right_level.smallest))
    if right_level is left_level:
        is_valid &= left <= right
    left, right = left[is_valid], right[is_valid]

    size_bound = np.minimum(left_level.largest[left], right_level.largest[right])
    overlap = np.minimum(
        count_common_bits(left_level.bitmaps, right_level.bitmaps, left, right),
        size_bound,
    )
    size_sum = np.maximum(left_level.smallest[left], overlap) + np.maximum(
        right_level.smallest[right], overlap
    )
    is_candidate = 100 * overlap >= threshold_pct * (size_sum - overlap)
    return left[is_candidate], right[is_candidate]
