"""Date arithmetic that is independent of the session time zone and time parser policy."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from strikebook.settings import CALENDAR_DAYS_PER_YEAR


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour in UTC."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time, rounded down to whole seconds."""
    return floor((unix_micros(end) - unix_micros(start)) / 1_000_000)


def years_between(start: Column | str | date, end: Column | str) -> Column:
    """Return the Actual/365 year fraction, negative if `end` is before `start`."""
    start = lit(start) if isinstance(start, date) else start
    return datediff(end, start) / float(CALENDAR_DAYS_PER_YEAR)


def previous_weekday(date_col: Column | str) -> Column:
    """Return the last weekday (Monday to Friday) before `date_col`."""
    weekday = F.weekday(date_col)
    return date_sub(date_col, when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def parse_compact_date_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a yyyyMMdd date, yielding null for invalid dates."""
    return f"try_cast(concat(left({expr}, 4), '-', substr({expr}, 5, 2), '-', right({expr}, 2)) AS date)"


def date_array(dates: Iterable[date]) -> Column:
    """Return an array literal typed as `array<date>`, even when empty."""
    return F.expr(
        f"CAST(array({', '.join(repr(str(day)) for day in dates)}) AS array<date>)"
    )
