"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLS = (
    "doc",
    "shard",
    "part",
    "row",
    "size",
    "score",
    "matches",
    "keeper",
    "times",
    "spans",
    "weight",
    "stream",
    "identity",
    "digest",
    "is_training",
    "kept",
    "label",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

Row = tuple[int | None, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def random_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}{rng.choice('aé')}" for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows(first_id: int = 9000) -> list[Row]:
    """Return null, empty, blank, short, Unicode and long texts, plus a duplicate row and ID."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "oNE",
        " ÉCOLE école  𝔘𝔫𝔦 \x00 nul\x1f ",
        "a" * 300,
        "ha " * 200,
        random_text(99, 30_000),
    ]
    duplicate_row = (first_id - 1, random_text(98, 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 1, random_text(97, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source])` tuples and add all `COLLIDING_COLS`."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLS))
