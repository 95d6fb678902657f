"""Document fingerprints based on closed syncmers (Edgar, PeerJ 9:e10805, 2021).

A k-byte substring is an anchor if its smallest s-byte substring, by hash, is its first or its last.
This depends only on those k bytes, so an edit elsewhere never removes an anchor, and texts that
share 2k - s - 1 consecutive bytes share one. About 2 / (k - s + 1) of all positions are anchors.

A fingerprint is a Base64 string with one record per anchor, in text order: the anchor's UTF-8
offset and its hash, each as a little-endian 32-bit integer. Fingerprints alone are enough to
compare two texts and locate their matches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crewbook.llm.arrays import (
    RaggedArray,
    concat_ranges,
    run_start_mask,
    sliding_min,
    split_batches,
)
from crewbook.llm.hashing import substring_hashes
from crewbook.operators.columns import quoted

_PASSAGES = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("first", "last", "shift")])
)
_PASSAGES_TYPE = "array<struct<first: long, last: long, shift: long>>"
_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Syncmers:
    """Selects `k`-byte anchors based on the hashes of their `s`-byte substrings (s-mers)."""

    k: int = 16
    s: int = 4

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError(f"need 0 < s < k: {self}")

    def anchors(self, text: np.ndarray) -> np.ndarray:
        """Return one (offset, hash) row per anchor. A non-empty text with none is hashed whole."""
        parts = [np.zeros((0, 2), np.uint32)]
        for start in range(0, len(text) - self.k + 1, _CHUNK_BYTES):
            chunk = text[start : start + _CHUNK_BYTES + self.k - 1]
            smer_hashes = substring_hashes(chunk, self.s)
            minima = sliding_min(smer_hashes, self.k - self.s + 1)
            is_syncmer = (minima == smer_hashes[: len(minima)]) | (
                minima == smer_hashes[self.k - self.s :]
            )
            offsets = np.flatnonzero(is_syncmer)
            parts.append(
                _pack_anchors(start + offsets, substring_hashes(chunk, self.k, offsets))
            )
        anchors = np.concatenate(parts)
        if len(text) and not len(anchors):
            return _pack_anchors(np.zeros(1, int), substring_hashes(text, len(text)))
        return anchors


def _pack_anchors(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [offsets.astype(np.uint32), (hashes >> 32).astype(np.uint32)]
    )


def to_fingerprint(anchors: np.ndarray) -> str:
    """Encode anchors as a Base64 fingerprint."""
    return base64.b64encode(anchors.astype("<u4").tobytes()).decode()


def from_fingerprint(fingerprint: str) -> np.ndarray:
    """Decode a Base64 fingerprint into anchors."""
    return np.frombuffer(base64.b64decode(fingerprint), "<u4").reshape(-1, 2)


def align_anchors(
    left: np.ndarray, right: np.ndarray
) -> tuple[float, list[tuple[int, int, int]]]:
    """Compute the similarity (0 to 1) and matching passages of two texts from their anchors.

    The n-th occurrence of a hash in one text is paired with the n-th in the other, so repetitive
    texts cost no more than others. Similarity is the fraction of all anchors that are matched, or 1
    for two empty texts. A passage (first, last, shift) is a run of consecutive `left` anchors, from
    offset `first` to offset `last`, whose matches in `right` are all shifted by `shift` bytes.
    """
    if not len(left) + len(right):
        return 1.0, []
    _, left_idx, right_idx = np.intersect1d(
        _numbered(left), _numbered(right), True, return_indices=True
    )
    if not len(left_idx):
        return 0.0, []
    order = np.argsort(left_idx)
    left_idx = left_idx[order]
    right_idx = right_idx[order]
    offsets = left[left_idx, 0].astype(int)
    shifts = right[right_idx, 0] - offsets
    run_starts = np.flatnonzero(
        run_start_mask(shifts) | run_start_mask(left_idx - np.arange(len(left_idx)))
    )
    run_ends = np.append(run_starts[1:], len(left_idx)) - 1
    passages = zip(
        offsets[run_starts].tolist(),
        offsets[run_ends].tolist(),
        shifts[run_starts].tolist(),
    )
    return 2 * len(left_idx) / (len(left) + len(right)), list(passages)


def _numbered(anchors: np.ndarray) -> np.ndarray:
    """Build a unique key for each anchor from its hash and the occurrence index of that hash."""
    by_hash = np.argsort(anchors[:, 1], kind="stable")
    run_lengths = np.diff(
        np.flatnonzero(run_start_mask(anchors[by_hash, 1])), append=len(anchors)
    )
    keys = anchors[:, 1].astype(np.int64)
    keys[by_hash] |= concat_ranges(0, run_lengths) << 32
    return keys


def fingerprint_texts(
    df: DataFrame,
    text_col: str = "text",
    against: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Return the `keep` columns, the `fingerprint` of `text_col` and its `comparisons` for each row.

    `comparisons` has one entry per text column in `against`: that text's `fingerprint`, plus the
    similarity (`likeness`) and `passages` from `align_anchors`. A null or empty text has an empty
    fingerprint. Rows are processed independently with no shuffle, so duplicates are preserved and
    empty input returns no rows. Texts are never truncated. Other columns are ignored.
    """
    text_cols = {f"text_{i}": name for i, name in enumerate([text_col, *against])}
    input_df = df.select(
        F.struct(*map(quoted, keep)).alias("kept"),
        *(
            F.col(quoted(name)).cast("string").alias(alias)
            for alias, name in text_cols.items()
        ),
    )
    comparison_type = pa.struct(
        [
            ("fingerprint", pa.string()),
            ("likeness", pa.float64()),
            ("passages", _PASSAGES),
        ]
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, list(text_cols)):
            fingerprints, comparisons = [], []
            for row in zip(
                *(RaggedArray.of_bytes(batch[alias]).rows() for alias in text_cols)
            ):
                anchors, *other_anchors = map(syncmers.anchors, row)
                fingerprints.append(to_fingerprint(anchors))
                comparisons.append(
                    [
                        (to_fingerprint(other), *align_anchors(anchors, other))
                        for other in other_anchors
                    ]
                )
            yield pa.record_batch(
                {
                    "kept": batch["kept"],
                    "fingerprint": pa.array(fingerprints, pa.string()),
                    "comparisons": pa.array(comparisons, pa.list_(comparison_type)),
                }
            )

    added_fields = StructType.fromDDL(
        "fingerprint string, comparisons "
        f"array<struct<fingerprint: string, likeness: double, passages: {_PASSAGES_TYPE}>>"
    )
    result_df = input_df.mapInArrow(
        fingerprint_batches, StructType([input_df.schema["kept"], *added_fields])
    )
    return result_df.select("kept.*", *added_fields.names)
