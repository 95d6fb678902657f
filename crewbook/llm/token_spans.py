"""Compute the exact end offset in bytes of each token, for `tokenizers` and SentencePiece.

Both libraries report spans, but only at character granularity: when a character is split across
tokens, each gets that character's span or an empty one. These spans serve as approximate
boundaries. End offsets inside a character are recovered by adding the tokens' decoded byte lengths
to the last exact boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crewbook.llm.arrays import RaggedArray, concat_ranges

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


class TokenSpans(NamedTuple):
    """Token IDs and end offsets in concatenated texts, and whether each token decodes to its span."""

    ids: np.ndarray
    ends: np.ndarray
    is_faithful: np.ndarray


class ByteLevelSpans:
    """Computes token spans for a byte-level `tokenizers` tokenizer loaded from a JSON string."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        char_to_byte = _byte_alphabet()
        tokens = (
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        )
        decoded = [
            token.translate(char_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]
        self.decoded = RaggedArray.of_bytes(pa.array(decoded, pa.binary()))

    def spans(self, texts: RaggedArray) -> TokenSpans:
        """Tokenise each row of UTF-8 bytes and return the token spans."""
        encodings = [
            self._tokenizer.encode(text.tobytes().decode(), add_special_tokens=False)
            for text in texts.rows()
        ]
        ids = _flatten([encoding.ids for encoding in encodings])
        offsets = _flatten(
            [chain.from_iterable(encoding.offsets) for encoding in encodings]
        )
        char_starts = np.append(
            np.flatnonzero(texts.values & 0xC0 != 0x80), len(texts.values)
        )
        base_offsets = np.searchsorted(char_starts, texts.offsets[:-1]).repeat(
            list(map(len, encodings))
        )
        starts = char_starts[base_offsets + offsets[::2]]
        ends = char_starts[base_offsets + offsets[1::2]]
        overlaps_next = np.append(starts[1:], len(texts.values)) < ends
        return _refine_spans(ids, ends, overlaps_next, self.decoded, texts.values)


class SentencePieceSpans:
    """Computes token spans for a serialised SentencePiece model that prepends a space to each text."""

    def __init__(self, model_proto: bytes):
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self.size = self._model.vocab_size()
        ids = list(range(self.size))
        self._is_byte = np.array(self._model.is_byte(ids))
        decoded = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(self._model.id_to_piece(ids), self._is_byte)
        ]
        self.decoded = RaggedArray.of_bytes(pa.array(decoded, pa.binary()))

    def spans(self, texts: RaggedArray) -> TokenSpans:
        """Tokenise each row of UTF-8 bytes. Rows must start with the space that the model prepends."""
        tokens = []
        for text, start in zip(texts.rows(), (texts.offsets + 1).tolist()):
            encoded = self._model.encode(
                text[1:].tobytes().decode(), return_type="proto"
            )
            tokens += [(piece.id, start + piece.end) for piece in encoded.pieces]
        ids, ends = _flatten(tokens).reshape(-1, 2).T
        return _refine_spans(ids, ends, self._is_byte[ids], self.decoded, texts.values)


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 to the bytes they encode. Visible Latin-1 bytes encode themselves."""
    escaped_bytes = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(zip(count(256), escaped_bytes))


def _flatten(parts: Sequence) -> np.ndarray:
    return np.fromiter(chain.from_iterable(parts), np.int64)


def _refine_spans(
    ids: np.ndarray,
    ends: np.ndarray,
    is_approx: np.ndarray,
    vocabulary: RaggedArray,
    data: np.ndarray,
) -> TokenSpans:
    """Replace each approximate end offset with the last exact one plus the bytes decoded since."""
    decoded = vocabulary.take(ids)
    last_exact = np.maximum.accumulate(
        np.where(is_approx, 0, np.arange(1, len(ids) + 1))
    )
    ends = (
        np.append(0, ends)[last_exact]
        + decoded.offsets[1:]
        - decoded.offsets[last_exact]
    )
    span_bytes = data.take(
        concat_ranges(ends - decoded.sizes, decoded.sizes), mode="clip"
    )
    length_matches = np.diff(ends, prepend=0) == decoded.sizes
    return TokenSpans(
        ids, ends, length_matches & (decoded.sums(span_bytes != decoded.values) == 0)
    )
