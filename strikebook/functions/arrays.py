"""Aggregations that return an array with one element per day or scenario.

One row per element would multiply the data to hash and shuffle, so these keep one row per group. Each element
is a fixed-width aggregate, which lets Spark still use partial hash aggregation before the shuffle.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# With more elements than this, the generated aggregation code is too large to compile efficiently.
DAYS_PER_BATCH = 32


def compute_in_date_batches(
    compute_batch: Callable[[Sequence[date]], DataFrame], dates: Sequence[date]
) -> DataFrame:
    """Call `compute_batch` on batches of up to `DAYS_PER_BATCH` dates and union the results."""
    if not dates:
        raise ValueError("there is no weekday in the range of dates")
    starts = range(0, len(dates), DAYS_PER_BATCH)
    return reduce(
        DataFrame.unionByName,
        (compute_batch(dates[start : start + DAYS_PER_BATCH]) for start in starts),
    )


def array_of(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return expr(f"array({', '.join(exprs)})")


def collect_by_day(value_expr: str, dates: Iterable[date]) -> Column:
    """Aggregate `value_expr` into an array with one element per `valuation_date` in `dates`, null where missing."""
    return array_of(
        f"max(IF(valuation_date = DATE '{day}', {value_expr}, NULL))" for day in dates
    )


def sum_arrays(array_col: str, length: int, weight: str = "1") -> Column:
    """Sum `array_col` element-wise within a group, multiplying each row by its `weight`."""
    return array_of(f"sum({weight} * {array_col}[{index}])" for index in range(length))
