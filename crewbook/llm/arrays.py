"""NumPy views of Arrow columns for vectorized processing of document batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def empty(cls, dtype: type) -> RaggedArray:
        """Create an array with no rows."""
        return cls(np.zeros(0, dtype), np.zeros(1, np.int64))

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Create an array from flat values and row lengths."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> RaggedArray:
        """Create an array from a list column, which must not contain nulls."""
        sizes = pc.list_value_length(column).to_numpy()
        return cls.of_sizes(pc.list_flatten(column).to_numpy(), sizes)

    @classmethod
    def of_bytes(cls, column: ArrowColumn) -> RaggedArray:
        """Create an array of bytes from a string or binary column. Nulls become empty rows."""
        column = whole(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def stacked(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more arrays, preserving order."""
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls.of_sizes(np.concatenate([array.values for array in arrays]), sizes)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over views of the rows."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.sizes)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum `amounts`, which has one entry per value, by row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), np.result_type(amounts, np.uint32))
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> RaggedArray:
        """Filter the values within each row by the boolean mask `keep`."""
        return self.of_sizes(self.values[keep], self.sums(keep))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[indices], sizes)], sizes
        )

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        sorted_rows = self._replace(values=self.values.copy())
        for row in sorted_rows.rows():
            row.sort()
        return sorted_rows.where(
            run_start_mask(sorted_rows.values) | run_start_mask(self.owners())
        )

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert rows of bytes to an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def whole(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of `width` values in about log2(width) passes."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def merge_components(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the connected components in `groups` along the edges (`left`, `right`).

    Returns the lowest node index in each node's component.
    """
    while (groups[left] != groups[right]).any():
        roots = groups[left], groups[right]
        np.minimum.at(groups, np.maximum(*roots), np.minimum(*roots))
        while (groups != groups[groups]).any():
            groups = groups[groups]
    return groups


def text_slices(*columns: ArrowColumn) -> Iterator[slice]:
    """Iterate over row slices of about `SLICE_BYTES` of text. A longer text is never split."""
    sizes = sum(pc.binary_length(column).fill_null(0).to_numpy() for column in columns)
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], text_cols: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches by `text_slices`, as intermediate arrays use far more memory than the text."""
    for batch in batches:
        yield from (
            batch[rows] for rows in text_slices(*(batch[name] for name in text_cols))
        )
