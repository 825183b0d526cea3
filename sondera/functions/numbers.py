"""Strict number parsing, rounding and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    rint,
    rtrim,
    translate,
    try_divide,
    when,
)

from sondera.functions.columns import ColumnOrName, column, reusable
from sondera.functions.text import SPACE, trim

_NUMBER = rf"\A{SPACE}*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{SPACE}*+\z"

# Fast path: most scores are one of these values, and a lookup is cheaper than a regex match.
_COMMON_VALUES = [str(number) for number in range(11)]


@reusable
def parse_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits with optional sign, decimal point and exponent; anything else is null.

    A plain cast is too lenient: it would also accept ``7d``, ``NaN`` and ``inf``.
    """
    text = column(text)
    return (
        when(text.isin(_COMMON_VALUES), text)
        .when(text.rlike(_NUMBER), trim(text))
        .cast("double")
    )


@reusable
def parse_decimal_comma(text: ColumnOrName) -> Column:
    """Like :func:`parse_number`, but first replace commas with decimal points and remove spaces."""
    return parse_number(translate(column(text), ", ", "."))


def to_exact_long(number: ColumnOrName) -> Column:
    """Cast a double to a 64-bit integer, or return null if the cast would be lossy."""
    number = column(number)
    is_lossless = (number == rint(number)) & (number >= -(2.0**63)) & (number < 2.0**63)
    return when(is_lossless, number).cast("bigint")


@reusable
def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, including forms like ``7.0`` and ``1e3``; anything else is null."""
    text = trim(column(text))
    digits_only = text.rlike(r"\A[+-]?\d++\z")
    return when(digits_only, text.try_cast("bigint")).otherwise(
        to_exact_long(parse_number(text))
    )


def round_half_even(number: ColumnOrName, decimals: int) -> Column:
    """Round half to even as NumPy does: scale, round to the nearest integer, and scale back."""
    scale = float(10**decimals)
    return rint(column(number) * scale) / scale


def percentage(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int
) -> Column:
    """Return the ratio as a rounded percentage, or zero on null input or division by zero."""
    ratio = coalesce(try_divide(column(numerator), column(denominator)), lit(0.0))
    return round_half_even(ratio * 100, decimals)


@reusable
def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest string with no exponent: ``7``, ``7.5``, ``10000000000``."""
    number = column(number) + 0.0
    text = number.cast("string")
    fixed_point = when(text.contains("E"), format_string("%.340f", number)).otherwise(
        text
    )
    return rtrim(rtrim(fixed_point, lit("0")), lit("."))
