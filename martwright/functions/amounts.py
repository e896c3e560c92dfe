"""Arithmetic on counts and money. Money stays decimal until a result is published, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def zero_if_null(col: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def total(col: Column | str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(col if where is None else when(where, _to_column(col))))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator. Dividing wide decimals would keep only six places."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide counts or amounts exactly and round once, half away from zero. Return null unless the divisor is positive.

    Integer division determines the last digit, so exact ties are not affected by floating-point error.
    """
    dividend = _to_column(numerator).cast("decimal(32,2)")
    divisor = _to_column(denominator).cast("decimal(32,2)")
    scale_factor = 10**scale
    adjusted_dividend = dividend * (2 * scale_factor) + when(
        dividend < 0, -divisor
    ).otherwise(divisor)
    return when(
        divisor > 0, call_function("div", adjusted_dividend, divisor * 2) / scale_factor
    )
