"""Per-task cache of word encodings, so that each distinct word is tokenized only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from crewbook.llm.arrays import RaggedArray
from crewbook.llm.hashing import string_hashes

REMEMBERED_BYTES = 48 << 20


class WordEncodingCache:
    """Encodes texts using cached per-word encodings. The cache is cleared when full."""

    def __init__(
        self, encode_words: Callable[[pa.Array], RaggedArray], dtype: type = np.int32
    ):
        self._encode_words = encode_words
        self._dtype = dtype
        self._forget()

    def _forget(self) -> None:
        # Sorted word hashes and their rows in `_numbers`. A sentinel keeps searches in bounds.
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )
        self._numbers = RaggedArray.empty(self._dtype)

    def encode(self, vocabulary: pa.Array, word_indices: RaggedArray) -> RaggedArray:
        """Encode each text, given as `word_indices` into a `vocabulary` of distinct words."""
        if self._hashes.nbytes + self._numbers.values.nbytes > REMEMBERED_BYTES:
            self._forget()
        rows = self._rows_of(vocabulary)
        encodings = self._numbers.take(rows).take(word_indices.values)
        return RaggedArray(encodings.values, encodings.offsets[word_indices.offsets])

    def _rows_of(self, vocabulary: pa.Array) -> np.ndarray:
        hashes = string_hashes(vocabulary)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        is_miss = self._hashes[positions] != hashes[order]
        misses = order[is_miss]
        rows = np.empty(len(order), np.int32)
        rows[order] = self._rows[positions]
        rows[misses] = len(self._hashes) - 1 + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
        self._rows = np.insert(self._rows, positions[is_miss], rows[misses])
        self._numbers = RaggedArray.stacked(
            [self._numbers, self._encode_words(vocabulary.take(misses))]
        )
        return rows
