"""Strict parsers for numbers and dates in string columns.

Each returns null for invalid input, with ANSI mode on or off. A regex guards every cast, because
Spark's casts also accept non-ASCII digits, control characters and partial dates.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    regexp_replace,
    try_to_date,
    when,
)

ISO_DATE = "yyyy-MM-dd"


def _build_signed_pattern(unsigned_pattern: str) -> str:
    return rf"\A\s*[+-]?(?:{unsigned_pattern})\s*\z"


_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_ZERO_DIGITS = r"(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d+)?"

_INTEGER = _build_signed_pattern(r"\d++")
_ZERO = _build_signed_pattern(_ZERO_DIGITS)
# Only cast values with exponents of up to four digits: rescaling 1e-999999999 would stall the task.
_NUMBER = _build_signed_pattern(rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?")
_ROUNDS_TO_ZERO = _build_signed_pattern(rf"{_ZERO_DIGITS}|{_MANTISSA}[eE]-0*+\d{{5,}}")
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_integer(name: str) -> Column:
    """Parse a 64-bit integer using database rules: ``' 007'`` is 7, and ``'7.0'`` is invalid."""
    text = col(name)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_id(name: str) -> Column:
    """Parse a 64-bit integer in any numeric notation: ``'007'``, ``'7.0'`` and ``'0.7e1'`` are all 7.

    A value is integral if rounding leaves its significant digits unchanged.
    """
    text = col(name)
    rounded = text.try_cast("decimal(19,0)")
    is_integral = _extract_significant_digits(text) == _extract_significant_digits(
        rounded.cast("string")
    )
    return (
        when(text.rlike(_INTEGER), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_NUMBER) & is_integral, rounded.try_cast("bigint"))
    )


def parse_amount(name: str) -> Column:
    """Parse an amount, rounding half away from zero to cents. Return null if it overflows ``decimal(15,2)``."""
    text = col(name)
    return coalesce(
        when(text.rlike(_NUMBER), text.try_cast("decimal(15,2)")),
        when(text.rlike(_ROUNDS_TO_ZERO), 0),
    )


def parse_date(name: str, fmt: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches the Spark datetime pattern ``fmt``. Year 0000 is invalid."""
    text = col(name)
    return (
        when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
        if fmt == ISO_DATE
        else try_to_date(text, fmt)
    )


def _extract_significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
