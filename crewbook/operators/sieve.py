"""Separate rows with unique keys from possible duplicates, without shuffling the rows.

Only keys are shuffled. Duplicate keys are hashed into a bitmap of bounded size, which is broadcast.
A unique key may collide with a duplicate; such false positives add work but never drop a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbook.operators.columns import quoted

# Maximum number of rows in a bitmap, each holding one 64-bit word.
SIEVE_WORDS = 2**20


def build_duplicate_key_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the `key` values that occur more than once, including null."""
    duplicate_keys = (
        df.groupBy(quoted(key)).agg(F.count("*").alias("_rows")).where("_rows > 1")
    )
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(key))
    return duplicate_keys.groupBy(_word(key).alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )


def split_by_bitmap(
    df: DataFrame, bitmap: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key is definitely not in `bitmap` and rows whose key may be."""
    joined = df.join(F.broadcast(bitmap), _word(key) == F.col("_word"), "left")
    is_match = F.getbit(F.coalesce("_bits", F.lit(0)), _bit_position(key)) == 1
    unmatched, matched = (
        joined.where(cond).drop(*bitmap.columns) for cond in (~is_match, is_match)
    )
    return unmatched, matched


def _word(key: str) -> Column:
    return F.shiftright(F.xxhash64(quoted(key)), 6).bitwiseAND(SIEVE_WORDS - 1)


def _bit_position(key: str) -> Column:
    return F.xxhash64(quoted(key)).bitwiseAND(63).cast("int")
