"""Deterministic, platform-independent 64-bit hashes of words, word shingles and substrings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crewbook.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    concat_ranges,
    run_start_mask,
    text_slices,
    whole,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio: the standard odd multiplier for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_SPAN_BYTES = 32


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with one more element.

    Multiplication only propagates changes to higher bits, so each product is xorshifted before
    the next element is added.
    """
    mixed = hashes ^ hashes >> 32
    mixed *= _MULTIPLIER
    mixed ^= mixed >> 29
    return (mixed + next_values) * _MULTIPLIER


class HashGroups(NamedTuple):
    """Hashes grouped by value: sorted distinct `keys` and each key's ascending input indices."""

    keys: np.ndarray
    members: RaggedArray

    @classmethod
    def of(cls, hashes: np.ndarray) -> HashGroups:
        """Group equal hashes.

        Sorts with the index packed into the low bits, which is several times faster than `argsort`.
        """
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = hashes & ~index_mask
        order |= np.arange(len(hashes), dtype=np.uint64)
        order.sort()
        order &= index_mask
        order = order.view(np.int64)
        sorted_hashes = hashes[order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            by_low_bits = np.argsort(sorted_hashes, kind="stable")
            order = order[by_low_bits]
            sorted_hashes = sorted_hashes[by_low_bits]
        starts = np.flatnonzero(run_start_mask(sorted_hashes))
        return cls(
            sorted_hashes[starts], RaggedArray(order, np.append(starts, len(order)))
        )

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum `amounts`, which has one entry per input hash, by key."""
        return self.members.sums(amounts[self.members.values])

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Scatter one value per key back to that key's input positions."""
        result = np.empty(len(self.members.values), group_values.dtype)
        result[self.members.values] = np.repeat(group_values, self.members.sizes)
        return result


def split_words(texts: ArrowColumn) -> tuple[pa.Array, RaggedArray]:
    """Tokenize on whitespace, returning the vocabulary and each text as indices into it."""
    tokens = pc.ascii_split_whitespace(whole(texts).fill_null(""))
    encoded = tokens.flatten().dictionary_encode()
    indices = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    return encoded.dictionary, indices.where(
        indices.values != encoded.dictionary.index("").as_py()
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return one hash per string."""
    string_bytes = RaggedArray.of_bytes(strings)
    return _span_hashes(
        string_bytes.values, string_bytes.offsets[:-1], string_bytes.sizes
    )


def word_hashes(texts: ArrowColumn) -> RaggedArray:
    """Hash the words of each text after lowercasing ASCII letters."""
    chunks = [RaggedArray.empty(np.uint64)]
    for rows in text_slices(texts):
        data, offsets = RaggedArray.of_bytes(pc.ascii_lower(texts[rows]))
        padded = np.insert(data, offsets, ord(" "))
        in_word = (padded != ord(" ")) & (padded - ord("\t") > ord("\r") - ord("\t"))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        row_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        chunks.append(RaggedArray(_span_hashes(padded, starts, lengths), row_offsets))
    return RaggedArray.stacked(chunks)


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash short byte spans in vectorized 8-byte steps, and long spans individually with xxHash."""
    windows = _uint64_windows(data)
    hashes = lengths.astype(np.uint64)
    pending = np.flatnonzero(lengths)
    for offset in range(0, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = windows[starts[pending] + offset] << (
            64 - 8 * np.minimum(remaining, 8)
        ).view(np.uint64)
        hashes[pending] = extend_hashes(hashes[pending], chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] :][: lengths[index]]
        )
    return extend_hashes(hashes, 0)


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of `width` consecutive words, in order.

    A row with fewer than `width` words produces one shingle, and an empty row produces none.
    """
    counts = np.where(words.sizes > 0, np.maximum(words.sizes - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.repeat(np.minimum(words.sizes, width).astype(np.int16), counts)
    hashes = words.values[starts]
    for step in range(1, width):
        starts += 1
        extended = extend_hashes(hashes, words.values.take(starts, mode="clip"))
        np.copyto(hashes, extended, where=step < lengths)
    return RaggedArray.of_sizes(hashes, counts)


def substring_hashes(
    data: np.ndarray, width: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Hash the `width`-byte substring at each of `starts`, or at every valid offset by default."""
    count = max(len(data) - width + 1, 0)
    windows = _uint64_windows(data)
    hashes = np.full(1, width, np.uint64)
    for offset in range(0, width, 8):
        chunk = (
            windows[offset : offset + count]
            if starts is None
            else windows[starts + offset]
        )
        hashes = extend_hashes(
            hashes, chunk if width - offset >= 8 else chunk << 8 * (8 - width + offset)
        )
    return hashes
