"""Date and time expressions for wall-clock timestamps, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_add, trunc, window

MONTH_COLUMNS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

WEEKDAY, WEEKEND = "Weekday", "Weekend"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", microseconds, expr(_EPOCH))


def date_array(days: Iterable[date]) -> Column:
    """Build a literal date array. ``lit`` fails on year-1 dates, which a reset logger may report."""
    return lit([day.isoformat() for day in days]).cast("array<date>")


def hour_start(ts: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return window(ts, "1 hour").start


def epoch_hour(hour: str) -> Column:
    """Convert an hour-aligned timestamp to hours since the Unix epoch."""
    return expr(f"CAST({hour} - {_EPOCH} AS BIGINT) DIV 3600")


def hour_label(hour_of_day: str) -> Column:
    """Format an hour of the day as a label such as ``04:00``."""
    return expr(f"concat(lpad(CAST({hour_of_day} AS STRING), 2, '0'), ':00')")


def month_start(ts: str) -> Column:
    """Return the first day of the month. Formatting is slow, so group by this and format after."""
    return trunc(ts, "month")


def month_label(day: str) -> Column:
    """Format a date as a month label such as ``2025-03``."""
    return expr(f"substring(CAST({day} AS STRING), 1, 7)")


def day_type(ts: str) -> Column:
    """Return ``Weekend`` for Saturdays and Sundays, otherwise ``Weekday``."""
    return expr(f"elt(weekday({ts}) DIV 5 + 1, '{WEEKDAY}', '{WEEKEND}')")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def is_within_interval(start: str, end: str, duration: timedelta) -> Column:
    """Return whether ``end`` is at most ``duration`` after ``start``, or null if either is null."""
    return expr(f"{end} - {start}") <= interval(duration)


def pivot_month_columns(month_of_year: str, value: str) -> list[Column]:
    """Return aggregates that pivot a group's monthly values into columns ``jan`` to ``dec``."""
    return [
        expr(f"max(IF({month_of_year} = {month}, {value}, NULL)) AS `{name}`")
        for month, name in enumerate(MONTH_COLUMNS, start=1)
    ]
