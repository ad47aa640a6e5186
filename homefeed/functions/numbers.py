"""Numeric expressions that safely handle NaN, infinity and overflow."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    return F.when(is_positive(value), value)


def truncate(value: Column) -> Column:
    """Truncate a double toward zero; null if it is not finite or overflows a bigint."""
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))
