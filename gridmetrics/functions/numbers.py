"""Exact integer arithmetic and small combinators for column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_step(value: Column, step: Column | int, origin: int = 0) -> Column:
    """Round ``value`` down to the nearest ``origin + k * step``. Negative values also round down."""
    return value - F.pmod(value - origin if origin else value, F.lit(step))


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without converting to floating point."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The divisor must be positive."""
    return trunc_div(floor_to_step(value, divisor), divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the inclusive range ``low..high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return F.when(F.abs(value) < float("inf"), value)


def power_of_two(exponent: Column) -> Column:
    """Return a 64-bit integer with only bit ``exponent`` (0..63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), exponent.cast("int"))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*column_names: str) -> Column:
    """Check that all named columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.col(name).isNotNull() for name in column_names)
