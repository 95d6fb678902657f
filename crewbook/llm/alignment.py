"""Align two tokenizations of each text, to transfer labels or logits between models.

A is a byte-level tokenizer and B a SentencePiece model. Their combined token boundaries split a
text into segments. Each segment lies within one A token and one B token, and links the two. A group
ends at each shared boundary. Alignment only scans the corpus; `pair_counts` adds statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crewbook.llm.arrays import RaggedArray, run_start_mask, split_batches
from crewbook.llm.pair_counts import pack_pairs
from crewbook.llm.shards import select_texts
from crewbook.llm.token_spans import (
    SPACE_MARK,
    ByteLevelSpans,
    SentencePieceSpans,
    TokenSpans,
)
from crewbook.llm.word_memory import WordEncodingCache

_SCHEMA = """doc_id long, a_ids array<int>, a_ends array<int>, b_ids array<int>, b_ends array<int>,
    n_groups long, n_links long, groups string, pairs binary"""
_BYTES_PER_ENCODE_CALL = 1024
_FIELD_BITS = 20
# The separator before an id: at the start of a text, of a group, of its B side, and elsewhere.
_SEPARATORS = ("", ";", "|", ",")
# The last two bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace() or char == SPACE_MARK
]


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to the tokenizer files for A and B, which are only needed on the driver.

    Set `word_by_word` if neither tokenizer has a token that spans a word and the following space.
    Each task then encodes each distinct word once, giving the same result several times faster.
    """

    byte_level_file: str
    piece_model_file: str
    word_by_word: bool = False


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each row's `doc_id` and the aligned A and B encodings of its space-prefixed text.

    `a_ids` and `b_ids` are the token ids, and `a_ends` and `b_ends` their end offsets in bytes.
    `groups` lists the ids of the `n_groups` groups, as in `a1,a2|b1;a3|b2,b3`. `n_links` counts the
    overlapping token pairs, and `pairs` holds their ids for `PairCounts`.

    Special token strings are treated as plain text. A text has no tokens if it is null or empty, or
    if either encoding fails to round-trip. Duplicate rows are all aligned, empty input returns no
    rows, texts are never truncated, and other columns are ignored.
    """
    definitions = (
        Path(tokenizers.byte_level_file).read_text("utf-8"),
        Path(tokenizers.piece_model_file).read_bytes(),
    )
    word_by_word = tokenizers.word_by_word
    if word_by_word:
        _require_word_level(*definitions)
    broadcast_definitions = docs.sparkSession.sparkContext.broadcast(definitions)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(*broadcast_definitions.value, word_by_word)
        for batch in split_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **aligner.columns(batch["text"])}
            )

    return select_texts(docs).mapInArrow(align_partition, _SCHEMA)


def _require_word_level(definition: str, model: bytes) -> None:
    for tokens in (
        ByteLevelSpans(definition).decoded,
        SentencePieceSpans(model).decoded,
    ):
        inner_spaces = np.setdiff1d(
            np.flatnonzero(tokens.values == ord(" ")), tokens.offsets
        )
        if not _follows_whitespace(tokens.values, inner_spaces).all():
            raise ValueError(
                "a token reaches across white space; this cannot work word by word"
            )


class _Links(NamedTuple):
    """Parallel arrays of each link's two token ids, byte length and end-of-token flags."""

    a: np.ndarray
    b: np.ndarray
    length: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    def numbers(self) -> np.ndarray:
        """Bit-pack each link into a non-negative integer."""
        fields = (self.a << _FIELD_BITS | self.b) << _FIELD_BITS | self.length
        return fields << 2 | self.ends_a << 1 | self.ends_b

    @classmethod
    def of_numbers(cls, packed: np.ndarray) -> _Links:
        """Unpack links from the integers produced by `numbers`."""
        shifts = (2 + field_index * _FIELD_BITS for field_index in (2, 1, 0))
        fields = (
            (packed >> shift).astype(np.int32) & 2**_FIELD_BITS - 1 for shift in shifts
        )
        flags = packed.astype(np.uint8)
        return cls(*fields, flags & 2 > 0, flags & 1 > 0)


class _Aligner:
    """Per-task state: both tokenizers and a cache of each word's links."""

    def __init__(self, definition: str, model: bytes, word_by_word: bool):
        self._a = ByteLevelSpans(definition)
        self._b = SentencePieceSpans(model)
        self._ids = max(self._a.size, self._b.size)
        if self._ids > 2**_FIELD_BITS:
            raise ValueError(f"a vocabulary may have at most {2**_FIELD_BITS} entries")
        self._word_by_word = word_by_word
        self._memory = WordEncodingCache(self._link_words, np.int64)
        id_strings = pa.array(np.arange(self._ids)).cast(pa.string())
        self._printed = pa.concat_arrays(
            [
                pc.binary_join_element_wise(separator, id_strings, "")
                for separator in _SEPARATORS
            ]
        )

    def columns(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute all output columns of `align_tokens` except `doc_id`."""
        words, doc_offsets = _split(RaggedArray.of_bytes(texts), self._word_by_word)
        encoded = words.to_binary().dictionary_encode()
        rows = self._memory.encode(
            encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), doc_offsets)
        )
        if (is_invalid := rows.sums(rows.values < 0) > 0).any():
            rows = rows.where(~is_invalid.repeat(rows.sizes))

        links = _Links.of_numbers(rows.values)
        byte_offsets = np.append(0, np.cumsum(links.length))
        ends = (
            byte_offsets[1:] - byte_offsets[rows.offsets[:-1]].repeat(rows.sizes)
        ).astype(np.int32)
        a, b = (_places(rows, is_end) for is_end in (links.ends_a, links.ends_b))
        return {
            "a_ids": a._replace(values=links.a[a.values]).to_lists(),
            "a_ends": a._replace(values=ends[a.values]).to_lists(),
            "b_ids": b._replace(values=links.b[b.values]).to_lists(),
            "b_ends": b._replace(values=ends[b.values]).to_lists(),
            "n_groups": pa.array(rows.sums(links.ends_a & links.ends_b), pa.int64()),
            "n_links": pa.array(rows.sizes),
            "groups": self._print_groups(links, a, b),
            "pairs": pack_pairs(links.a, links.b, rows.offsets),
        }

    def _link_words(self, vocabulary: pa.Array) -> RaggedArray:
        """Return each word's packed links. Negative values mark tokens that don't round-trip."""
        words = RaggedArray.of_bytes(vocabulary)
        if not len(vocabulary):
            return RaggedArray.empty(np.int64)
        # Encode in chunks, splitting after trailing whitespace so it can't merge with the next word.
        is_chunk_end = run_start_mask(words.offsets // _BYTES_PER_ENCODE_CALL) | (
            not self._word_by_word
        )
        is_chunk_end[1:] |= _follows_whitespace(words.values, words.offsets[1:])
        is_chunk_end[-1] = True
        chunks = words._replace(offsets=words.offsets[is_chunk_end])
        a = self._a.spans(chunks)
        b = self._b.spans(chunks)

        is_boundary = np.zeros(len(words.values) + 1, bool)
        is_boundary.put(
            np.concatenate([a.ends, b.ends, words.offsets]), True, mode="clip"
        )
        boundaries = np.flatnonzero(is_boundary)
        (a_ids, ends_a, valid_a), (b_ids, ends_b, valid_b) = (
            _map_segments_to_tokens(x, boundaries[1:]) for x in (a, b)
        )
        packed = _Links(a_ids, b_ids, np.diff(boundaries), ends_a, ends_b).numbers()
        return RaggedArray(
            np.where(valid_a & valid_b, packed, -1),
            np.searchsorted(boundaries, words.offsets),
        )

    def _print_groups(self, links: _Links, a: RaggedArray, b: RaggedArray) -> pa.Array:
        """Format `groups`. `a` and `b` hold the link indices at which each text's tokens end."""
        is_group_end = links.ends_a & links.ends_b
        a_group_ends, b_group_ends = (
            np.flatnonzero(is_group_end[side.values]) + 1 for side in (a, b)
        )
        a_counts = np.diff(a_group_ends, prepend=0)
        b_counts = np.diff(b_group_ends, prepend=0)
        b_group_starts = b_group_ends - b_counts
        doc_offsets = a.offsets + b.offsets

        # One lookup index per token, plus a sentinel marking the end of the last text.
        indices = np.full(doc_offsets[-1] + 1, _SEPARATORS.index(","), np.int32)
        indices[a_group_ends + b_group_starts] = _SEPARATORS.index("|")
        indices[a_group_ends + b_group_ends] = _SEPARATORS.index(";")
        indices[doc_offsets] = _SEPARATORS.index("")
        indices *= self._ids
        indices[np.arange(len(a.values)) + b_group_starts.repeat(a_counts)] += links.a[
            a.values
        ]
        indices[np.arange(len(b.values)) + a_group_ends.repeat(b_counts)] += links.b[
            b.values
        ]
        formatted = RaggedArray.of_bytes(self._printed.take(indices))
        return (
            formatted._replace(offsets=formatted.offsets[doc_offsets])
            .to_binary()
            .view(pa.string())
        )


def _split(texts: RaggedArray, word_by_word: bool) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into space-prefixed words, and return them with each text's first word index."""
    is_nonempty = texts.sizes > 0
    data = np.insert(texts.values, texts.offsets[:-1][is_nonempty], ord(" "))
    boundaries = starts = texts.offsets + np.append(0, np.cumsum(is_nonempty))
    if word_by_word:
        spaces = np.flatnonzero(data == ord(" "))
        # Don't start a word at a text's last byte: B emits no tokens for its prefix space alone.
        is_last = starts[np.searchsorted(starts, spaces, "right")] == spaces + 1
        boundaries = np.sort(
            np.append(starts, spaces[~_follows_whitespace(data, spaces) & ~is_last])
        )
    boundaries = boundaries[run_start_mask(boundaries)]
    return RaggedArray(data, boundaries), np.searchsorted(boundaries, starts)


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether A or B might treat the character before each position as whitespace."""
    last_two_bytes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
    return (data[positions - 1] <= ord(" ")) | np.isin(
        last_two_bytes, _MULTIBYTE_SPACE_SUFFIXES
    )


def _map_segments_to_tokens(
    tokens: TokenSpans, segment_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's token id, whether the token ends there, and whether it round-trips."""
    ids, ends, round_trips = (np.append(column, False) for column in tokens)
    token_indices = np.searchsorted(tokens.ends, segment_ends)
    return (
        ids[token_indices],
        ends[token_indices] == segment_ends,
        round_trips[token_indices],
    )


def _places(rows: RaggedArray, mask: np.ndarray) -> RaggedArray:
    indices = np.flatnonzero(mask)
    return RaggedArray(indices, np.searchsorted(indices, rows.offsets))
