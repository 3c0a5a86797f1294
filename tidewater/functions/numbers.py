"""Numeric parsing, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number, optionally signed, with an optional exponent. Text such as
# '<0.1', 'ND', '1d' or 'NaN' is not a reading and becomes null.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(text: Column) -> Column:
    """Text to double after trimming blanks; null when it is not a plain number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def round_half_away(value: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties away from zero.

    The nudge of 1e-9 in the direction of the sign keeps a mean that lands a
    hair below a tie (because of summation order) on the same side as the
    exact decimal value would round.
    """
    return F.round(value + F.signum(value) * F.lit(1e-9), digits)


def format_number(value: Column) -> Column:
    """Shortest decimal text of a number, without an exponent: 21.0 prints as '21', 5.2E-4 as '0.00052'."""
    as_double = value.cast("double")
    integral = (F.abs(as_double) < F.lit(1e15)) & (as_double == F.floor(as_double))
    text = as_double.cast("string")
    digits = F.when(F.abs(as_double) < 1, text.try_cast("decimal(38,37)").cast("string")).otherwise(text.try_cast("decimal(38,18)").cast("string"))
    digits = F.when(digits.contains("E"), F.format_string("%.37f", text.try_cast("decimal(38,37)"))).otherwise(digits)
    plain = F.regexp_replace(digits, r"0+$", "")
    return F.when(integral, as_double.cast("bigint").cast("string")).when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)
