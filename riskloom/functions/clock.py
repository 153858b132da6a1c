"""Calendar features derived from a payment's offset in seconds. All are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, lit, pmod, timestamp_add, year

# Reference timestamp for payment offsets.
ORIGIN = datetime(2017, 11, 30)

HOUR = 3600
DAY = 24 * HOUR


def event_time(seconds: Column) -> Column:
    """Return the payment's timestamp, without a time zone."""
    return timestamp_add("SECOND", seconds, expr(f"timestamp_ntz'{ORIGIN}'"))


def unix_seconds(seconds: Column) -> Column:
    """Convert the offset to seconds since the Unix epoch."""
    return seconds + int((ORIGIN - datetime(1970, 1, 1)).total_seconds())


def day_number(seconds: Column) -> Column:
    """Return the number of days since the origin, rounded down."""
    return floor(seconds / DAY)


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return pmod(floor(seconds / HOUR), lit(24)).cast("int")


def day_of_week(seconds: Column) -> Column:
    """Return the day of the week, from 0 to 6, where the day after the origin is 0."""
    return pmod(day_number(seconds) - 1, lit(7)).cast("int")


def month_index(seconds: Column) -> Column:
    """Return the 1-based month index from January of the origin's year, so January 2018 is 13."""
    date = event_time(seconds).cast("date")
    return (year(date) - ORIGIN.year) * 12 + F.month(date)


def is_in_month(seconds: Column, month: int) -> Column:
    """Check whether `month_index` equals `month`, using a range filter to allow predicate pushdown."""
    return (seconds >= _month_start_seconds(month)) & (
        seconds < _month_start_seconds(month + 1)
    )


def _month_start_seconds(month: int) -> int:
    years, months = divmod(month - 1, 12)
    return int((datetime(ORIGIN.year + years, months + 1, 1) - ORIGIN).total_seconds())
