"""Test token alignment against a reference that encodes whole texts and uses byte offsets."""

import bisect
import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crewbook.llm import arrays, word_memory
from crewbook.llm.alignment import TokenizerPair, align_tokens
from crewbook.llm.pair_counts import PairCounts
from crewbook.llm.queries import (
    ALIGNMENT_TOKENIZER_FILES,
    token_alignment,
    token_dictionary,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, random_text

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(PRINTABLE_BYTES))
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): b for n, b in enumerate(NON_PRINTABLE_BYTES)
}


def tokenizer_files():
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNMENT_TOKENIZER_FILES
    ]


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(tokenizer_files()[0])
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=tokenizer_files()[1])


@cache
def plainly_aligned(text):
    """Return token IDs and end offsets for A and B, the formatted groups and the linked ID pairs."""
    a_tokenizer, b_tokenizer = tokenizers()
    encoding = a_tokenizer.encode(f" {text or ''}", add_special_tokens=False)
    a_ids = encoding.ids
    b_ids = b_tokenizer.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding.tokens]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(b_id)
            else piece.replace("▁", " ").encode()
        )
        for b_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], [], [], [], [], []
    a_ends, b_ends = (
        list(accumulate(map(len, token_bytes))) for token_bytes in (a_bytes, b_bytes)
    )
    boundaries = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in boundaries]
    for side, (ids, ends) in enumerate([(a_ids, a_ends), (b_ids, b_ends)]):
        for token_id, end in zip(ids, ends):
            groups[bisect.bisect_left(boundaries, end)][side].append(str(token_id))
    links = [
        (a_id, b_ids[i])
        for a_id, start, end in zip(a_ids, [0, *a_ends], a_ends)
        for i in range(
            bisect.bisect_right(b_ends, start), bisect.bisect_left(b_ends, end) + 1
        )
    ]
    return (
        a_ids,
        a_ends,
        b_ids,
        b_ends,
        ["|".join(map(",".join, group)) for group in groups],
        links,
    )


def reference_counts(rows):
    counts = Counter(
        pair for _, text in rows for pair in set(plainly_aligned(text)[-1])
    )
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return {
        pair: (count, count == max_counts[pair[0]]) for pair, count in counts.items()
    }


def reference_scores(counts, text):
    links = plainly_aligned(text)[-1]
    return sum(counts[pair][1] for pair in links), sum(
        counts[pair][0] for pair in links
    )


def make_corpus():
    # Fuzz with characters that span multiple tokens, assorted whitespace and special tokens.
    fragments = [
        *"aZé1.'!日𝔘ξ\n\t\r\x00\x1f\x85\xa0 　́�",
        " ",
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "🙂",
    ]
    rng = random.Random(8)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    texts += [
        " ",
        "a ",
        "a  ",
        " " * 700,
        "the ▁ mark",
        "end▁ next",
        "▁",
        random_text(1, 50),
    ]
    return [*enumerate(texts), *edge_case_rows(), (None, "no id")]


@pytest.mark.parametrize("word_by_word", [False, True])
def test_spans_and_groups_match_reference(spark, monkeypatch, word_by_word):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 3000)
    monkeypatch.setattr(word_memory, "REMEMBERED_BYTES", 20_000)
    expected = []
    for doc_id, text in make_corpus():
        *ids_and_ends, groups, links = plainly_aligned(text)
        expected.append(
            (doc_id, *ids_and_ends, len(groups), len(links), ";".join(groups))
        )
    aligned_df = align_tokens(
        documents(spark, make_corpus()), TokenizerPair(*tokenizer_files(), word_by_word)
    )
    assert_rows_equal(aligned_df.drop("pairs"), expected)


def test_text_that_does_not_round_trip_has_no_tokens(spark):
    docs = documents(spark, enumerate(["a ▁ b", "a b", None, ""]))
    aligned_df = align_tokens(
        docs, TokenizerPair(*tokenizer_files(), word_by_word=True)
    )
    assert_rows_equal(
        aligned_df.selectExpr("doc_id", "size(a_ids)"), [(0, 0), (1, 2), (2, 0), (3, 0)]
    )


@pytest.mark.parametrize(
    "rows", [make_corpus() + [(5, "the same row")] * 900, [(1, None)], []]
)
def test_pair_counts_are_aggregated_across_blocks(strained, rows):
    aligned_df = align_tokens(
        documents(strained, rows), TokenizerPair(*tokenizer_files(), word_by_word=True)
    )
    actual = PairCounts(
        aligned_df.selectExpr("doc_id AS row", "pairs"), block_bytes=9000
    )
    counts = reference_counts(rows)
    assert_rows_equal(
        actual.table(), [(*pair, *stats) for pair, stats in counts.items()]
    )
    assert_rows_equal(
        actual.scores(),
        [(doc_id, *reference_scores(counts, text)) for doc_id, text in rows],
    )


def test_word_by_word_rejects_tokens_containing_whitespace(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_files()[0])
    tokenizer.add_tokens(["New York"])
    tokenizer.save(f"{tmp_path}/phrases.json")
    pair = TokenizerPair(
        f"{tmp_path}/phrases.json", tokenizer_files()[1], word_by_word=True
    )
    with pytest.raises(ValueError, match="white space"):
        align_tokens(documents(spark, []), pair)


def test_reports_match_reference_on_sample_data(spark, sample_dir, sample_rows):
    counts = reference_counts(sample_rows)
    expected = []
    for doc_id, text in sample_rows:
        a_ids, _, b_ids, _, groups, links = plainly_aligned(text)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        sizes = map(len, (a_ids, b_ids, groups, links))
        expected.append((doc_id, *sizes, *reference_scores(counts, text), digest))
    report = token_alignment(spark, sample_dir)
    assert [dtype for _, dtype in report.dtypes] == [*["bigint"] * 7, "string"]
    assert_rows_equal(report, expected)
    assert token_dictionary(spark, sample_dir).count() == len(counts)
