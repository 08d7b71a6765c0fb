"""Numeric parsing and helpers that keep NaN and infinity out of measures."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    regexp_extract,
    replace,
    rint,
    stddev_pop,
    try_divide,
    try_mod,
    when,
)

# Spark's cast alone would also accept '1d', '0x1p3', 'inf' and 'NaN'.
_PADDED_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and turns the rest into NaN. Unlike a conditional,
    # it evaluates its argument only once, which matters for expensive parsing expressions.
    return nanvl(try_mod(value, lit(math.inf)), lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding; null if invalid."""
    return finite(regexp_extract(text, _PADDED_DECIMAL_PATTERN, 1).try_cast("double"))


def parse_comma_number(text: Column | str) -> Column:
    """Like :func:`parse_number`, but also accept a comma as the decimal separator.

    Returns null for publishers' suppressed-value markers ('-', '...', 'X', '') and for numbers
    with thousands separators ('1.234,5').
    """
    return parse_number(replace(text, lit(","), lit(".")))


def to_thousandths(amount: Column) -> Column:
    """Convert an amount with at most three decimals to integer thousandths for exact sums."""
    return rint(amount * 1000).cast("bigint")


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Set values within ``tolerance`` of zero to zero, removing floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate the Pearson correlation; null instead of an error if either column is constant."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))
