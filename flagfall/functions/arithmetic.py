"""Arithmetic helpers for avoiding divide-by-zero errors and floating-point precision loss."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null instead of raising an error when the denominator is zero."""
    return try_divide(numerator, denominator)


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers or intervals, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
