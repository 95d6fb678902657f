"""Store a tokenised corpus as Parquet list columns that support selective reads.

`<path>/tokens` has one row per document, sorted within and across files. Token IDs are
dictionary-encoded and the other columns are delta-encoded. Row groups and pages have configured
sizes and page indexes, so a lookup by `doc_id` reads only a few pages, and a query that omits `ids`
reads no token data. `<path>/parts` holds each file's offset in the token stream and is written last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crewbook.llm.arrays import RaggedArray, split_batches
from crewbook.llm.hashing import split_words
from crewbook.llm.shards import (
    choose_partition_count,
    estimate_total_bytes,
    select_texts,
)
from crewbook.llm.word_memory import WordEncodingCache

_TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start long"
_WORDS_PER_ENCODE_CALL = 256
_WORD_PUNCTUATION_PATTERN = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?;:#$%&*]*)$"


@dataclass(frozen=True)
class TokenFileLayout:
    """Target sizes for files (measured in input text bytes), row groups and pages."""

    file_text_bytes: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        """Return Spark's Parquet writer options. Version 2 delta-encodes non-dictionary columns."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    word_by_word: bool = False,
    layout: TokenFileLayout = TokenFileLayout(),
    order: Sequence[Column] = (),
) -> None:
    """Tokenise each text, append `eos_id`, and write the token IDs to the new directory `path`.

    `tokenizer_file` is a `tokenizers` JSON file and is only needed on the driver. Set
    `word_by_word` for a tokenizer that ignores case and whitespace and splits punctuation from
    letters: each task then encodes each distinct word once, which gives the same result many times
    faster.

    Rows are sorted ascending by the `order` keys (which should be small), then by `doc_id`, then by
    text hash, with nulls first. A null or empty text produces only `eos_id`. Duplicate rows are
    preserved. Empty input produces an empty corpus. Texts are never truncated, and other columns
    are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    if word_by_word:
        _require_word_level(_load(tokenizer_json))
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _make_encoder(_load(broadcast_json.value), word_by_word)
        token_offset = 0
        for batch in split_batches(batches):
            encoded = encode(batch["text"])
            ids = RaggedArray.of_sizes(
                np.insert(encoded.values, encoded.offsets[1:], eos_id),
                encoded.sizes + 1,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "start_in_part": token_offset + ids.offsets[:-1],
                    "n_tokens": ids.sizes,
                    "ids": ids.to_lists(),
                }
            )
            token_offset += len(ids.values)

    num_files = choose_partition_count(
        spark, estimate_total_bytes(select_texts(docs)), layout.file_text_bytes
    )
    order_cols = {f"key_{i}": key for i, key in enumerate(order)}
    # Spark collects a sample of these keys to choose range boundaries, so they must exclude the text.
    sort_keys = [*order_cols, "doc_id", "text_hash"]
    # The source partition ID lets duplicate rows span files and is stable across task retries.
    (
        select_texts(docs, *(key.alias(name) for name, key in order_cols.items()))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(num_files, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**layout.writer_options())
        .parquet(f"{path}/tokens")
    )
    # There is only one row per file, so an unpartitioned window is fine.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        _read_tokens(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select(
            "part",
            F.zeroifnull(F.sum("n_tokens").over(preceding_parts)).alias("part_start"),
        )
        .write.parquet(f"{path}/parts")
    )


def stored_order() -> list[Column]:
    """Return `order` keys that reproduce the row order of a table's numbered Spark part files."""
    file = F.input_file_name()
    return [
        F.length(file),
        file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    start = F.col("part_start") + F.col("start_in_part")
    documents = _read_tokens(spark, path).join(F.broadcast(parts), "part")
    return documents.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens")


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _require_word_level(tokenizer: Tokenizer) -> None:
    probe = pa.array([" It's One,  TWO!!\tor\n3 . "])
    encoded = (
        _make_encoder(tokenizer, word_by_word)(probe).values
        for word_by_word in (False, True)
    )
    if not np.array_equal(*encoded):
        raise ValueError(
            "this tokenizer encodes case or white space; it cannot work word by word"
        )


def _make_encoder(
    tokenizer: Tokenizer, word_by_word: bool
) -> Callable[[pa.Array], RaggedArray]:
    if not word_by_word:
        return partial(_encode_texts, tokenizer)
    normalised_cache = WordEncodingCache(partial(_encode_words, tokenizer))
    raw_cache = WordEncodingCache(
        lambda words: normalised_cache.encode(*split_words(_normalise_words(words)))
    )
    return lambda texts: raw_cache.encode(*split_words(texts))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return RaggedArray.of_lists(pa.array(ids, pa.list_(pa.int32())))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    parts = [RaggedArray.empty(np.int32)]
    for start in range(0, len(words), _WORDS_PER_ENCODE_CALL):
        batch = (
            words[start : start + _WORDS_PER_ENCODE_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
        parts.append(RaggedArray.of_sizes(np.array(encoding.ids, np.int32), sizes))
    return RaggedArray.stacked(parts)


def _normalise_words(words: pa.Array) -> pa.Array:
    """Normalise words like `Word!!` to `word !!` to increase cache hits. Others are left unchanged."""
    separated = pc.replace_substring_regex(
        words, _WORD_PUNCTUATION_PATTERN, r"\1 \2", max_replacements=1
    )
    return pc.if_else(pc.equal(separated, words), words, pc.ascii_lower(separated))
