"""Floating-point helpers. Spark orders NaN above infinity, so `x > 0` alone is true for both."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return true for finite positive numbers and null for null. Both predicates push down to Parquet scans."""
    value = to_column(value)
    return (value > 0) & (value < math.inf)


def is_not_true(condition: Column) -> Column:
    """Return true where `condition` is false or null."""
    return ~condition.eqNullSafe(True)


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in `value` with zero."""
    return coalesce(value, lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values. Unlike variance, this aggregate has no rounding error."""
    return F.min(value) < F.max(value)


def shift_decimals(value: Column | str, decimals: Column | str) -> Column:
    """Return `value / 10^decimals`, overflowing to infinity where ANSI mode would raise a divide-by-zero error."""
    value = to_column(value)
    scale = F.pow(lit(10.0), decimals)
    return when(scale == 0, value * math.inf).otherwise(value / scale)


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that a row fails, or null if all checks pass."""
    return coalesce(
        *(when(is_not_true(condition), name) for name, condition in checks.items())
    )
