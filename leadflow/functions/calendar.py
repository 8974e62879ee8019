"""Calendar keys of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts: Column | str) -> Column:
    """Date of a local wall-clock timestamp."""
    return F.to_date(_col(ts))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a wall-clock timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def month_key(day: Column | str) -> Column:
    """``YYYY-MM`` of a date; NULL stays NULL."""
    return F.date_format(_col(day), "yyyy-MM")


def month_key_from_parts(year_source: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` from the year of a date and a month number padded to two digits.
    NULL in either part gives NULL (``concat``, not ``concat_ws``)."""
    return F.concat(F.year(_col(year_source)).cast("string"), F.lit("-"),
                    F.lpad(_col(month).cast("string"), 2, "0"))


def week_start(day: Column | str) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_trunc("week", _col(day)).cast("date")


def seconds_of_day(ts: Column | str) -> Column:
    """Whole seconds since midnight of a wall-clock timestamp (an int, so aggregates of it
    stay hash-based)."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def format_seconds_of_day(secs: Column | str) -> Column:
    """``HH:mm:ss`` from seconds since midnight; NULL stays NULL."""
    s = _col(secs)
    return F.concat(F.lpad((s / 3600).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(((s % 3600) / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                    F.lpad((s % 60).cast("int").cast("string"), 2, "0"))
