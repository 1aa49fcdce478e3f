"""Strict number parsing and exact money arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_sum, when

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal strings.
NUMBER_TEXT = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
MONEY = "decimal(38,2)"


def is_finite(value: Column) -> Column:
    """Return false for NaN and positive or negative infinity."""
    return F.abs(value) < math.inf


def parse_number(text: Column) -> Column:
    """Parse a string such as `+3`, `2.50` or `1999e-2` as a double; return null if it is invalid or not finite."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_TEXT) & is_finite(value), value)


def parse_integer(text: Column, signed: bool = True) -> Column:
    """Parse a numeric string as a bigint, rounding half away from zero; return null on 64-bit overflow.

    The value is parsed as a decimal to avoid floating-point precision loss. The double cast only filters out
    extreme exponents, which are very slow to rescale.
    """
    magnitude = F.abs(text.try_cast("double"))
    rounded = when(magnitude < 0.25, 0).when(
        magnitude < 1e20, text.try_cast("decimal(38,0)")
    )
    return when(
        text.rlike(NUMBER_TEXT), rounded if signed else F.abs(rounded)
    ).try_cast("bigint")


def to_money(amount: Column) -> Column:
    """Round an amount to cents, half away from zero; return null if it is not finite or overflows."""
    return amount.try_cast(MONEY)


def money_sum(amount: Column) -> Column:
    """Sum amounts after rounding each to cents. Unlike a sum of doubles, the result is independent of row order."""
    return try_sum(to_money(amount))
