"""Date and time string parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"

# Validate with a regex first because Spark's cast also accepts partial dates and trailing text.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_TIME_PATTERN = r"^(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"
_YEAR_PATTERN = r"^[0-9]{4}\z"


def _parse_iso_date(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def _parse_us_date(text: Column) -> Column:
    year_first = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_US_DATE_PATTERN), year_first.try_cast("date"))


_DATE_PARSERS = {ISO_DATE: _parse_iso_date, US_DATE: _parse_us_date}


def parse_date(text: Column, formats: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a valid date using the first matching Spark datetime pattern in `formats`."""
    attempts = [
        _DATE_PARSERS[fmt](text) if fmt in _DATE_PARSERS else F.try_to_date(text, fmt)
        for fmt in formats
    ]
    return F.coalesce(*attempts)


def parse_month(text: Column) -> Column:
    """Parse `yyyy-MM` as the first day of that month."""
    return _parse_iso_date(F.concat(text, F.lit("-01")))


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits."""
    return F.when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def extract_year_suffix(
    text: Column, sentinel: str | None = None, default: int | None = None
) -> Column:
    """Extract the trailing year without validating the date; return `default` for `sentinel`."""
    year = parse_year(F.substring(text, -4, 4))
    return (
        year if sentinel is None else F.when(text == sentinel, default).otherwise(year)
    )


def parse_clock(text: Column, pattern: str | None = None) -> Column:
    """Parse `H:mm[:ss]`, or another Spark datetime `pattern`, as seconds since midnight."""
    if pattern:
        utc_timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
        )
        return F.pmod(F.unix_seconds(utc_timestamp), SECONDS_PER_DAY).cast("int")
    return F.when(is_time_of_day(text), time_to_seconds(text))


def is_time_of_day(text: Column) -> Column:
    """Return whether `text` is a valid `H:mm[:ss]` time of day; null for null input."""
    return text.rlike(_TIME_PATTERN)


def time_to_seconds(text: Column) -> Column:
    """Convert an already validated `H:mm[:ss]` string to seconds since midnight."""
    hour = F.substring_index(text, ":", 1).try_cast("int")
    last = F.substring(text, -2, 2).try_cast("int")
    middle = F.substring(text, -5, 2).try_cast("int")
    return hour * 3600 + F.when(F.octet_length(text) > 5, middle * 60 + last).otherwise(
        last * 60
    )


def parse_epoch_seconds(date_text: Column, time_text: Column) -> Column:
    """Parse an ISO date and a time of day as wall-clock seconds since the Unix epoch."""
    return F.unix_date(_parse_iso_date(date_text)).cast(
        "bigint"
    ) * SECONDS_PER_DAY + parse_clock(time_text)


def minutes_between(end: Column, start: Column) -> Column:
    """Return the signed, fractional minutes between two times given in seconds."""
    return (end - start) / 60


def minutes_to_hundredths(minutes: Column) -> Column:
    """Convert minutes to integer hundredths of an hour, rounding half to even: 7.5 becomes 12."""
    return F.rint(minutes / 60 * 100).try_cast("bigint")


def minutes_to_hours(minutes: Column) -> Column:
    """Convert minutes to hours with two decimal places: 7.5 becomes 0.12."""
    return minutes_to_hundredths(minutes) / 100


def days_between(end: Column, start: Column) -> Column:
    """Return the signed number of days from `start` to `end`."""
    return F.datediff(end, start)


def month_start(date: Column) -> Column:
    """Truncate `date` to the first day of its month."""
    return F.trunc(date, "month")


def format_month(date: Column) -> Column:
    """Format `date` as `yyyy-MM`."""
    return F.substring(date.cast("string"), 1, 7)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
