"""Date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_day_start(ts: Column, offset_minutes: int = 0) -> Column:
    """Start of the calendar day holding ``ts``; null stays null.

    Days are UTC days, or local ones if local time is ``offset_minutes`` ahead
    of UTC. Equals the start of ``window(ts, '1 day')`` but, unlike ``window``,
    keeps rows whose timestamp is null (they get a null day).
    """
    offset = F.lit(offset_minutes * 60_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros + offset, F.lit(DAY_MICROS)))


def utc_date(ts: Column, offset_minutes: int = 0) -> Column:
    """The calendar date of a timestamp in UTC, or ``offset_minutes`` ahead of it."""
    micros = F.unix_micros(ts) + F.lit(offset_minutes * 60_000_000)
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)
    return F.date_from_unix_date(days.cast("int"))


def java_date_text(ts: Column) -> Column:
    """Format like Java's ``Date.toString()`` in UTC: 'Sat Dec 01 00:00:00 UTC 2018'.

    The time is computed from the microseconds of the day, so a clock change in
    the session's zone can't shift it.
    """
    seconds = F.floor(F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS)) / 1_000_000)
    day = utc_date(ts)
    clock = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    text = F.concat(F.date_format(day, "EEE MMM dd "), clock, F.lit(" UTC "), F.date_format(day, "yyyy"))
    return F.when(ts.isNotNull(), text)


def weekday_name(ts: Column) -> Column:
    """Full English weekday name in UTC, e.g. 'Saturday'."""
    return F.date_format(utc_date(ts), "EEEE")
