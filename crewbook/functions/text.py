"""Missing-value markers and text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and CSV tools write for a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sentinels that the HR system exports for a null, an unset date and an unknown birth year.
NULL_MARKER = "\\N"
UNSET_DATE = "0000-00-00"
UNKNOWN_YEAR = "'0000'"

_WHITESPACE = r" \t\r\n"


def is_missing_token(text: Column) -> Column:
    """Return whether `text` is exactly one of `MISSING_TOKENS`; null for null input."""
    return F.array_contains(F.split(F.lit(",".join(MISSING_TOKENS)), ","), text)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value tokens with null. `NULL_MARKER` is left unchanged."""
    return F.when(~is_missing_token(text), text)


def is_blank(text: Column) -> Column:
    """Return whether `text` is null, a missing-value token or `NULL_MARKER`."""
    return F.isnull(text) | is_missing_token(text) | (text == NULL_MARKER)


def first_token(text: Column) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return F.regexp_substr(text, F.lit(f"[^{_WHITESPACE}]+"))


def fold_text(text: Column) -> Column:
    """Lowercase, collapse whitespace and trim, for matching manually entered text."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{_WHITESPACE}]+", " "))


def snake_case(label: Column) -> Column:
    """Convert a display label to a snake_case column name: `Base Pay` becomes `base_pay`."""
    return F.regexp_replace(F.lower(F.trim(label)), "[^a-z0-9]+", "_")


def format_set(elements: Column) -> Column:
    """Format an array as `{10, 9, nan}`, rendering null elements as nan."""
    return F.concat(F.lit("{"), F.array_join(elements, ", ", "nan"), F.lit("}"))
