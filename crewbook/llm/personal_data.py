"""Detect and locate PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(match: Column) -> Column:
    def add_luhn_pair(acc: Column, pair: Column) -> Column:
        doubled = F.translate(F.substring(pair, 1, 1), "0123456789", "0246813579")
        return acc + doubled.cast("int") + F.substring(pair, 2, 1).cast("int")

    digit_pairs = F.regexp_extract_all(
        F.lpad(_extract_digits(match), 20, "0"), F.lit(".."), 0
    )
    luhn_sum = F.aggregate(digit_pairs, F.lit(0), add_luhn_pair)
    return F.length(_extract_digits(match)).between(16, 19) & (luhn_sum % 10 == 0)


@dataclass(frozen=True)
class PiiType:
    """A PII type, defined by a regex `pattern` and a `valid` check on its matches.

    `sign` is a substring of every match, used as a prefilter. `identity` normalises a match.
    """

    name: str
    pattern: str
    sign: str
    valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


# The lookbehinds avoid retrying at every position in a long run of letters or digits, and the
# possessive quantifiers avoid stack overflow on long matches. Neither changes what matches.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
        F.lower,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        _has_valid_octets,
        F.lower,
    ),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card_number, _extract_digits),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda match: F.length(_extract_digits(match)).between(8, 15),
        _extract_digits,
    ),
)


def has_personal_data(text: Column) -> Column:
    """Return whether a non-null text contains a valid match of any PII type."""
    conditions = (
        text.contains(pii_type.sign)
        & F.exists(
            F.regexp_extract_all(text, F.lit(pii_type.pattern), 0), pii_type.valid
        )
        for pii_type in PII_TYPES
    )
    return reduce(or_, conditions)


def find_regex_matches(texts: DataFrame, pattern: str) -> DataFrame:
    """Return the leftmost non-overlapping matches in `text` as `row`, `match`, `start` and `end`.

    Offsets are in code points, and `end` is exclusive. They are running sums of the lengths of the
    matches and preceding gaps, so the cost is linear in the text length regardless of match count.
    """
    matches = F.regexp_extract_all("text", F.lit(pattern), 0).alias("match")
    segments = F.arrays_zip(F.split("text", pattern).alias("gap"), matches)
    segment_lengths = (
        texts.select("row", F.posexplode(segments).alias("place", "part"))
        .where("part.match IS NOT NULL")
        .selectExpr(
            "row",
            "place",
            "part.match",
            "length(part.gap) + length(part.match) AS step",
        )
    )
    with_offsets = segment_lengths.withColumn(
        "end", F.sum("step").over(Window.partitionBy("row").orderBy("place"))
    )
    return with_offsets.selectExpr(
        "row", "match", "`end` - length(match) AS start", "`end`"
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Find valid PII in `texts` (`row`, `text`); return `row`, `kind`, `start`, `end` and `entity`.

    `entity` hashes the normalised match, so it is the same for different formats of one address or
    number. PII types are searched independently, so their spans may overlap. A match that fails
    validation is not retried in a shorter form.
    """
    match = F.col("match")
    mentions_by_type = (
        find_regex_matches(
            texts.where(F.col("text").contains(pii_type.sign)), pii_type.pattern
        )
        .where(pii_type.valid(match))
        .select(
            "row",
            F.lit(pii_type.name).alias("kind"),
            "start",
            "end",
            F.xxhash64(F.lit(pii_type.name), pii_type.identity(match)).alias("entity"),
        )
        for pii_type in PII_TYPES
    )
    return reduce(lambda acc, df: acc.union(df), mentions_by_type)
