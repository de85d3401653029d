"""Dates, business days and the US Eastern submission clock.

Business days are Monday to Friday; there is no holiday calendar. Every expression here is plain
arithmetic on dates so that it runs inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EASTERN = "America/New_York"
MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: dt.date) -> dt.datetime:
    """The instant that starts ``day`` in UTC, as an aware datetime (usable as a literal)."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def day_window(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) instants of a UTC calendar day."""
    return utc_midnight(day), utc_midnight(day + dt.timedelta(days=1))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def eastern_wall_clock(ts: Column) -> Column:
    """US Eastern wall-clock time (daylight saving applied) of an instant, as timestamp_ntz.

    The session clock is UTC (see ``claimflow.session``), so the instant's UTC wall clock is its
    ``timestamp_ntz`` cast.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(EASTERN), ts.cast("timestamp_ntz"))


def weekday_index(day: Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return (F.dayofweek(day) + F.lit(5)) % F.lit(7)


def _weekdays_before(k: Column) -> Column:
    """Weekdays among k consecutive days that start on a Monday."""
    return F.lit(5) * F.floor(k / F.lit(7)) + F.least(k % F.lit(7), F.lit(5))


def business_days_after(start: Column, end: Column) -> Column:
    """Monday-to-Friday days after ``start`` up to and including ``end``; 0 when end is not later."""
    n = F.datediff(end, start)
    w0 = weekday_index(start)
    count = _weekdays_before(w0 + n + F.lit(1)) - _weekdays_before(w0 + F.lit(1))
    return F.when(n > 0, count).otherwise(F.lit(0)).cast("int")


def next_business_day(day: Column) -> Column:
    """The first Monday-to-Friday day strictly after ``day``."""
    w = weekday_index(day)
    return F.when(w == 4, F.date_add(day, 3)).when(w == 5, F.date_add(day, 2)).otherwise(F.date_add(day, 1))


def is_business_day(day: Column) -> Column:
    return weekday_index(day) < F.lit(5)
