"""Strict number parsing, rounding and exact arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept `8d`, `8f`, `nan` and hexadecimal.
_NOT_DECIMAL = "[^0-9. eE+-]"
_INTEGER = r"^[+-]?[0-9]++\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating `number` once.
    return F.nanvl(number % math.inf, F.lit(None))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, which may be padded with spaces."""
    return finite_or_null(F.when(~text.rlike(_NOT_DECIMAL), text.try_cast("double")))


def to_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def truncate_to_int(number: Column) -> Column:
    """Truncate toward zero; null if the result overflows 64 bits."""
    return number.try_cast("bigint")


def round_half_even(number: Column, places: int = 0) -> Column:
    """Round half to even at `places` decimals using double arithmetic. Never returns -0.0.

    `bround` rounds the decimal representation instead, which gives different results near a tie.
    """
    scale = 10.0**places
    return F.rint(number * scale) / scale + 0.0


def round_to_int(number: Column) -> Column:
    """Round to the nearest integer, ties away from zero, without the BigDecimal cost of `round`."""
    return truncate_to_int(number + number % 1)


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents, so that sums don't depend on row order."""
    return round_to_int(amount * 100)


def strict_sum(number: Column) -> Column:
    """Sum all rows in a group, returning null if any value is null or the sum overflows."""
    return F.when(F.count(number) == F.count("*"), F.try_sum(number))


def abs_residual(net: Column, gross: Column, deductions: Column) -> Column:
    """Return the absolute difference between `net` and `gross - deductions`."""
    return F.abs(net - (gross - deductions))


def divide_truncate(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, truncating toward zero; null unless `divisor` is positive."""
    return F.when(divisor > 0, F.call_function("div", dividend, divisor))


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, rounding half to even; null unless `divisor` is positive."""
    twice_divisor = divisor * 2
    rounded_half_up = divide_truncate(F.abs(dividend) * 2 + divisor, twice_divisor)
    is_tie_above_even = F.try_mod(F.abs(dividend), twice_divisor) * 2 == divisor
    return (rounded_half_up - is_tie_above_even.cast("bigint")) * F.signum(
        dividend
    ).cast("bigint")
