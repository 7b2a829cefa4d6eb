"""Month bounds and time arithmetic on wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """Midnight on the first day of the month, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def month_end(year: Column, month: Column) -> Column:
    """23:59:59 on the last day of the month: the next month's start less one second.

    The bound is inclusive and whole-second, so 23:59:59.5 lies outside it.
    """
    return month_start(year, month) + F.expr("INTERVAL 1 MONTH") - F.expr("INTERVAL 1 SECOND")


def in_month(ts: Column, year: Column, month: Column) -> Column:
    """True when ``ts`` lies in [month start, last day 23:59:59] of (year, month); NULL for a NULL time.

    Equal to ``within(ts, month_start(year, month), month_end(year, month))``
    but built from field extraction only: the calendar month must match, and
    the instant must not fall in the fraction of a second after 23:59:59 on the
    month's last day. The costly checks sit behind ones that are rarely true.
    """
    past_end = (
        (F.hour(ts) == 23)
        & (F.minute(ts) == 59)
        & (F.second(ts) == 59)
        & (F.date_trunc("second", ts) != ts)
        & (F.dayofmonth(ts) == F.dayofmonth(F.last_day(ts)))
    )
    return (F.year(ts) == year) & (F.month(ts) == month) & ~past_end


def within(ts: Column, start: Column, end: Column) -> Column:
    """True when ``start <= ts <= end``; NULL when any side is NULL."""
    return (ts >= start) & (ts <= end)


def pickup_date(ts: Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, fractions of a second included.

    On TIMESTAMP_NTZ the difference is taken on the wall clock, so it does not
    depend on the session time zone or its daylight-saving changes.
    """
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)
