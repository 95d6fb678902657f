"""Detect which of several formats a time or date string uses.

Formats are Spark datetime patterns. Spark's parser is case-insensitive and accepts years of any
length, so it would match `8:30 am` to `h:mm a`. Each string is therefore first validated against a
strict regex for the format. Nothing here depends on the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from crewbook.functions.dates import (
    SECONDS_PER_DAY,
    ISO_DATE,
    time_to_seconds,
    parse_clock,
    parse_date,
    utc_date,
)

TIME_FORMAT_24H = "H:mm[:ss]"
TIME_FORMAT_12H = "h:mm[:ss] a"
DATETIME_FORMAT = "yyyy-MM-dd H:mm[:ss]"

# These regexes only match valid times of day, so the digits are read without Spark's slow parser.
_MINUTES_SECONDS_PATTERN = ":[0-5][0-9](?::[0-5][0-9])?"
_TIME_12H_PATTERN = rf"^(?:0?[1-9]|1[0-2]){_MINUTES_SECONDS_PATTERN} [AP]M\z"
_DATETIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    rf"(?:[01]?[0-9]|2[0-3]){_MINUTES_SECONDS_PATTERN}\z"
)

# The regex for each format token. Checking that the date or time is valid is left to the parser.
_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": "[A-Z][a-z]+",
    "MMM": "[A-Z][a-z]{2}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d", "H", "h", "m", "s"], "[0-9]{1,2}"),
    "a": "[AP]M",
    "[": "(?:",
    "]": ")?",
}
_FORMAT_TOKEN = re.compile(r"'(?P<quoted>[^']+)'|(?P<letter>[A-Za-z])(?P=letter)*|.")


def recognise_clock(
    text: Column, forms: Sequence[str], any_case: bool = False
) -> Column:
    """Return a struct of the first matching format (`form`) and seconds since midnight (`value`).

    Both fields are null if no format matches. A date component must be valid, and is then ignored.
    """
    return _first_successful_parse(
        {fmt: _parse_seconds(text, fmt, any_case) for fmt in forms}
    )


def recognise_date(
    text: Column,
    forms: Sequence[str],
    any_case: bool = False,
    otherwise: Column | None = None,
) -> Column:
    """Return a struct of the first matching format (`form`) and days since the epoch (`value`).

    If no format matches `text`, fall back to `otherwise`. Both fields are null if nothing matches.
    """
    texts = [text] if otherwise is None else [text, otherwise]
    return _first_successful_parse(
        *({fmt: _parse_epoch_days(t, fmt, any_case) for fmt in forms} for t in texts)
    )


def clock_text(seconds: Column) -> Column:
    """Format seconds since midnight as `HH:mm:ss`."""
    padded_numbers = F.split(
        F.lit(",".join(f"{number:02}" for number in range(60))), ","
    )
    second_of_day = F.pmod(seconds, SECONDS_PER_DAY)
    hour, minute, second = (
        F.get(padded_numbers, (second_of_day / n).cast("int") % 60)
        for n in (3600, 60, 1)
    )
    return F.concat(hour, F.lit(":"), minute, F.lit(":"), second)


def date_text(days: Column) -> Column:
    """Format days since the epoch as `yyyy-MM-dd`."""
    return F.date_from_unix_date(days).cast("string")


def _first_successful_parse(*attempts: dict[str, Column]) -> Column:
    # Pack the format index and the value into one integer to avoid parsing a string twice.
    formats = list(attempts[0])
    num_formats = len(formats) or 1
    candidates = (
        values[fmt] * num_formats + i
        for values in attempts
        for i, fmt in enumerate(formats)
    )
    packed = F.coalesce(*candidates, F.lit(None).cast("int"))
    matched_format = F.get(
        F.lit(formats).cast("array<string>"), F.pmod(packed, F.lit(num_formats))
    )
    return F.struct(
        matched_format.alias("form"),
        F.floor(packed / num_formats).cast("int").alias("value"),
    )


def _parse_seconds(text: Column, fmt: str, any_case: bool) -> Column:
    if fmt == TIME_FORMAT_24H:
        return parse_clock(text)
    if fmt == TIME_FORMAT_12H:
        half_day = SECONDS_PER_DAY // 2
        seconds_12h = time_to_seconds(F.substring_index(text, " ", 1)) % half_day
        pm_offset = F.when(F.substring(text, -2, 1).isin("P", "p"), half_day).otherwise(
            0
        )
        return F.when(
            text.rlike(("(?i)" if any_case else "") + _TIME_12H_PATTERN),
            seconds_12h + pm_offset,
        )
    if fmt == DATETIME_FORMAT:
        is_valid = text.rlike(_DATETIME_PATTERN) & F.isnotnull(
            F.substring(text, 1, 10).try_cast("date")
        )
        return F.when(is_valid, time_to_seconds(F.substring_index(text, " ", -1)))
    return parse_clock(_match_format(text, fmt, any_case), fmt)


def _parse_epoch_days(text: Column, fmt: str, any_case: bool) -> Column:
    if fmt == ISO_DATE:
        return F.unix_date(parse_date(text))
    utc_text = F.concat(_match_format(text, fmt, any_case), F.lit(" Z"))
    return F.unix_date(utc_date(F.try_to_timestamp(utc_text, F.lit(f"{fmt} X"))))


def _match_format(text: Column, fmt: str, any_case: bool) -> Column:
    """Return `text` if it fully matches the regex derived from `fmt`, else null."""

    def token_to_regex(token: re.Match) -> str:
        fallback = ".+" if token["letter"] else re.escape(token["quoted"] or token[0])
        return _TOKEN_PATTERNS.get(token[0], fallback)

    flags = "(?i)" if any_case else ""
    return F.when(
        text.rlike(rf"{flags}^{_FORMAT_TOKEN.sub(token_to_regex, fmt)}\z"), text
    )
