"""Parsers for numbers, prices and dates in export text. Malformed input returns null instead of raising.

Spark's casts are too permissive for the exports (``12d``, ``inf``, a bare year as a date), so every cast is
guarded by a regex. Each parser tries a fast path for the common format before falling back to rarer ones.
"""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.schemas import MONEY_TYPE

MIN_DATE = date(1678, 1, 1)
MAX_DATE = date(2261, 12, 31)

_INTEGER_BITS = {"int": 32, "bigint": 64}
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
# Capture groups: full number, sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}(([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?){_PADDING_PATTERN}\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?\d{1,18}(?:\.\d{1,18})?\z"
_PLAIN_INTEGER_PATTERN = r"\A\d{1,18}\z"

_PLAIN_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
# Three capture groups per format: y-m-d with an optional time, y/m/d and m/d/y.
_DATE_PATTERN = (
    rf"\A{_PADDING_PATTERN}(?:(\d{{4}})-(\d\d?)-(\d\d?)(?:[ T]\d\d:\d\d:\d\d)?"
    rf"|(\d{{4}})/(\d\d?)/(\d\d?)|(\d\d?)/(\d\d?)/(\d{{4}})){_PADDING_PATTERN}\z"
)


def _null_if_out_of_range(value: Column, low, high) -> Column:
    """Return the value if it is within ``[low, high]``, otherwise null.

    The range check references the value twice, so Spark's codegen extracts it into a separate method. If inlined,
    the parsers for a wide row would produce a method too large to JIT-compile, which runs several times slower.
    """
    return F.when(value.between(low, high), value)


def _extract_numeric_text(text: Column) -> Column:
    """Return the text without surrounding whitespace if it is numeric, otherwise null."""
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.regexp_extract(text, _NUMBER_PATTERN, 1)
    )


def number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    value = (
        F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
        .otherwise(_extract_numeric_text(text))
        .try_cast("double")
    )
    return _null_if_out_of_range(value, -sys.float_info.max, sys.float_info.max)


def integer(text: Column, kind: str = "bigint") -> Column:
    """Parse a number and truncate it toward zero, returning null if it overflows ``kind``.

    The decimal point is shifted in the string because ids above 2^53 would lose precision as doubles.
    """
    sign, int_digits, frac_digits, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (2, 3, 4, 5)
    )
    magnitude = F.abs(_extract_numeric_text(text).try_cast("double"))
    decimal_pos = F.length(int_digits) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    value = (
        F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text)
        .when(magnitude < 0.5, "0")
        .when(
            magnitude < 1e19,
            F.concat(
                sign,
                F.lit("0"),
                F.rpad(F.concat(int_digits, frac_digits), decimal_pos, "0"),
            ),
        )
        .try_cast("bigint")
    )
    limit = 2 ** (_INTEGER_BITS[kind] - 1)
    return _null_if_out_of_range(value, -limit, limit - 1).cast(kind)


def _strip_currency_format(price: Column) -> Column:
    return F.replace(F.replace(price, F.lit("$")), F.lit(","))


def price_value(price: Column) -> Column:
    """Parse a price after removing every ``$`` and ``,``. The result is unrounded and may be negative."""
    return number(_strip_currency_format(price))


def cents_price(price: Column) -> Column:
    """Parse a price, rounding half away from zero to the cent. Returns null if it overflows ``MONEY_TYPE``."""
    amount = _strip_currency_format(price)
    magnitude = F.abs(_extract_numeric_text(amount).try_cast("double"))
    # Handle extreme exponents before the decimal cast, which would expand all their digits.
    return (
        F.when(amount.rlike(_PLAIN_DECIMAL_PATTERN), amount)
        .when(magnitude < 0.001, "0")
        .when(magnitude < 1e11, _extract_numeric_text(amount))
        .try_cast(MONEY_TYPE)
    )


def checked_price(price: Column) -> Column:
    """Parse a price for validation, rounded to the cent. Returns null for scientific notation."""
    return F.when(~(price.contains("e") | price.contains("E")), cents_price(price))


def date_value(text: Column) -> Column:
    """Parse a valid date in the years 1678-2261 from ``y-m-d`` (with an optional time), ``y/m/d`` or ``m/d/y``."""
    normalized = F.regexp_replace(text, _DATE_PATTERN, "$1$4$9-$2$5$7-$3$6$8")
    value = (
        F.when(text.rlike(_PLAIN_DATE_PATTERN), text)
        .when(text.rlike(_DATE_PATTERN), normalized)
        .try_cast("date")
    )
    return _null_if_out_of_range(value, MIN_DATE, MAX_DATE)
