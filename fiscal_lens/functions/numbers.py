"""Numeric parsing and ratio expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscal_lens.functions.text import strip_whitespace

# A plain decimal number with an optional sign and exponent, padded by
# whitespace. Anything else (``$5``, ``(10)``, ``n/a``, ``1d``, ``0x1p3``,
# ``inf``, ``NaN``) is not a number here, although Spark's cast accepts some.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
# A year written as digits, optionally with a fractional part (``2004.0``).
YEAR_PATTERN = r"^\d+(\.\d*)?\z"
# A whole number padded by whitespace, as read from the start of a sheet label.
WHOLE_PATTERN = r"^\s*[+-]?\d+\s*\z"


def valid_number(c: Column, drop_commas: bool = True) -> Column:
    """True when the text is a plain decimal number (after removing commas)."""
    text = F.replace(c, F.lit(","), F.lit("")) if drop_commas else c
    return text.rlike(NUMBER_PATTERN)


def parse_number(c: Column, drop_commas: bool = True) -> Column:
    """Parse text as a double; invalid, empty or null text gives null."""
    text = F.replace(c, F.lit(","), F.lit("")) if drop_commas else c
    return F.when(
        text.rlike(NUMBER_PATTERN), strip_whitespace(text).try_cast("double")
    )


def parse_year_text(c: Column) -> Column:
    """Integer part of a year written as digits (whitespace around allowed)."""
    text = strip_whitespace(c)
    return F.when(
        text.rlike(YEAR_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def leading_year(c: Column) -> Column:
    """Whole number in the first four characters of a label, else null.

    ``'2025 estimate'`` gives 2025, ``' 1975'`` gives 197 (the slice is taken
    before any trimming), ``'TQ'`` gives null.
    """
    head = F.substring(c, 1, 4)
    return F.when(head.rlike(WHOLE_PATTERN), strip_whitespace(head).try_cast("bigint"))


# Amounts below this fit the decimals that sums are taken in, with four places.
_EXACT_BELOW = 1e24
# Whole numbers below 2**53 are added as two integers each, many times faster than decimals.
# The sums of the two halves stay in range for more than 2**36 rows.
_WHOLE_BELOW = float(1 << 53)
_HALF = 26


def exact_parts(x: Column) -> tuple[Column, ...]:
    """What ``sum_of_parts`` adds up: the upper and lower half of a whole number, another
    double as a decimal, and those too great for one."""
    whole = (F.abs(x) < F.lit(_WHOLE_BELOW)) & (F.floor(F.when(F.abs(x) < F.lit(_WHOLE_BELOW), x)) == x)
    fits = F.abs(x) < F.lit(_EXACT_BELOW)
    number = F.when(whole, x).cast("bigint")
    upper, lower = F.shiftright(number, _HALF), number.bitwiseAND(F.lit((1 << _HALF) - 1))
    return upper, lower, F.when(fits & ~whole, x).cast("decimal(28,4)"), F.when(~fits, x)


def sum_of_parts(upper: Column, lower: Column, exact: Column, rest: Column) -> Column:
    whole = F.sum(upper).cast("decimal(20,0)") * F.lit(Decimal(1 << _HALF)) + F.sum(lower).cast("decimal(20,0)")
    exact, rest = F.sum(exact), F.sum(rest)
    exact = F.coalesce(whole + exact, whole, exact).cast("double")
    return F.coalesce(exact + rest, exact, rest)


def exact_sum(x: Column) -> Column:
    """The sum of doubles, the same whatever their order and partitions: they are added
    as decimals, to a hundredth of a cent. Null if all are null."""
    return sum_of_parts(*exact_parts(x))


def percent(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; null for a null or zero denominator.

    Divide first, then multiply, so the result is the same double a
    row-at-a-time computation gives.
    """
    return F.try_divide(numerator, denominator) * F.lit(100.0)
