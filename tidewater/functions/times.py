"""Date and clock parsing into wall-clock (time-zone free) types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HM = r"^([0-9]{1,2}):([0-9]{2})"
_HMS = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})"


def parse_mdy(text: Column) -> Column:
    """Month/day/year with or without zero padding; null when invalid."""
    return F.try_to_date(text, "M/d/yyyy")


def parse_ymd(text: Column) -> Column:
    """ISO year-month-day; null when invalid (a month of 13 fails)."""
    return F.try_to_date(text, "yyyy-MM-dd")


def clock_seconds(text: Column, with_seconds: bool = True) -> Column:
    """Seconds since midnight of an 'H:mm:ss' (or 'H:mm') clock text.

    With ``with_seconds=False`` only hours and minutes are read and anything
    after them is ignored, so '9:05:33' gives 9:05. Out-of-range fields give
    null.
    """
    pattern = _HMS if with_seconds else _HM
    hours = F.regexp_extract(text, pattern, 1)
    minutes = F.regexp_extract(text, pattern, 2)
    seconds = F.regexp_extract(text, pattern, 3) if with_seconds else F.lit("0")
    h, m, s = (c.try_cast("int") for c in (hours, minutes, seconds))
    valid = text.rlike(pattern) & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, h * 3600 + m * 60 + s)


def combine_date_time(date: Column, seconds: Column) -> Column:
    """Timestamp (no zone) from a date and seconds since midnight; null if either is."""
    return F.timestamp_add("SECOND", seconds, date.cast("timestamp_ntz"))


def midnight(date: Column) -> Column:
    """The date at 00:00 as a zone-free timestamp."""
    return date.cast("timestamp_ntz")


def format_clock(ts: Column) -> Column:
    """Clock part of a datetime as 'HH:mm:ss'."""
    return F.date_format(ts, "HH:mm:ss")
