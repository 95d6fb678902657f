"""Tests for lossless round trips and the Parquet layout of token files."""

import os
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from crewbook.llm import arrays, word_memory
from crewbook.llm.queries import token_checksums
from crewbook.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    stored_order,
    write_token_files,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, edge_case_rows, random_text

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_hash(text):
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)


def encode_rows(rows, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], text_hash(row[1] or ""))
    )
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, encoded)
    ]


@pytest.mark.parametrize(
    "name, word_by_word", [(WORD_LEVEL, True), (BYTE_LEVEL, False)]
)
def test_round_trip(spark, tmp_path, monkeypatch, name, word_by_word):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 500)
    monkeypatch.setattr(word_memory, "REMEMBERED_BYTES", 4000)
    edge_case_text = (
        "It's ΟΔΟΣ e ́ é İx a b\x85c <|endoftext|> x<|endoftext|>y 'll 3.14"
    )
    rng = random.Random(4)
    fragments = [
        *"aZÉßÿ×1.,!#' \n",
        "\u0301",
        "Word",
        "<|ENDOFTEXT|>",
        "<|endoftext|>",
        "'S",
    ]
    edge_case_text += "".join(rng.choices(fragments, k=20_000))
    rows = (
        [(n * 7 % 100, random_text(n, 40, 200)) for n in range(100)]
        + edge_case_rows()
        + [(None, edge_case_text)]
    )
    write_token_files(
        documents(spark, rows),
        str(tmp_path / "out"),
        tokenizer_file(name),
        2,
        word_by_word,
    )
    assert_rows_equal(
        read_token_files(spark, str(tmp_path / "out")), encode_rows(rows, name)
    )


def test_layout_supports_predicate_pushdown_and_column_pruning(spark, tmp_path):
    path = str(tmp_path / "out")
    docs_df = documents(spark, [(n, random_text(n, 300, 50)) for n in range(1200)])
    layout = TokenFileLayout(row_group_bytes=64 << 10, page_bytes=8 << 10, page_rows=16)
    write_token_files(docs_df, path, tokenizer_file(WORD_LEVEL), 2, True, layout)
    files = [
        pq.ParquetFile(file) for file in sorted(Path(path, "tokens").glob("*.parquet"))
    ]
    assert [
        n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(1200))
    assert max(file.num_row_groups for file in files) > 1
    doc_id_meta, *_, ids_meta = map(files[0].metadata.row_group(0).column, range(5))
    assert (
        "DELTA_BINARY_PACKED" in doc_id_meta.encodings
        and "RLE_DICTIONARY" in ids_meta.encodings
    )
    assert (
        doc_id_meta.has_column_index
        and doc_id_meta.has_offset_index
        and ids_meta.has_offset_index
    )

    filtered_df = (
        read_token_files(spark, path).where("doc_id = 700").select("start", "n_tokens")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,700)" in plan and "ids#" not in plan


def test_range_partition_keys_exclude_text(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, edge_case_rows())
    key_types = []
    original_repartition = type(docs_df).repartitionByRange

    def repartition_spy(df, num_partitions, *keys):
        key_types.extend(dtype for _, dtype in df.select(*keys).dtypes)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(type(docs_df), "repartitionByRange", repartition_spy)
    write_token_files(docs_df, str(tmp_path), tokenizer_file(WORD_LEVEL), 2, True)
    assert set(key_types) == {"int", "bigint"}


def test_stored_order_preserves_input_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    df = spark.range(0, 9000, 1, 12).selectExpr(
        "id * 7919 % 1000 AS doc_id", "md5(hex(id)) text"
    )
    df.write.option("parquet.block.size", 3000).parquet(f"{tmp_path}/in")
    docs_df = session.read.parquet(f"{tmp_path}/in")
    path = f"{tmp_path}/out"
    write_token_files(
        docs_df, path, tokenizer_file(WORD_LEVEL), 2, True, order=stored_order()
    )
    written = read_token_files(spark, path).orderBy("start").select("doc_id").collect()
    assert [doc_id for (doc_id,) in written] == [n * 7919 % 1000 for n in range(9000)]


def test_word_by_word_rejects_incompatible_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_file(BYTE_LEVEL), 2, True
        )


def test_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(WORD_LEVEL), 2, True
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_checksums_match_reference(spark, sample_dir, sample_rows):
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *metadata, ids in encode_rows(sample_rows, WORD_LEVEL)
    ]
    assert_rows_equal(token_checksums(spark, sample_dir), expected)
