"""Column expressions shared by the jobs. All are built-in Spark expressions (codegen, no Python)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (space, tab, no-break space, ideographic space).
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(col: Column) -> Column:
    """Removes outer white space of any Unicode kind; NULL stays NULL."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalise_mail(col: Column) -> Column:
    """Trimmed (Unicode white space) and lower-cased e-mail, the directory's join key."""
    return F.lower(strip_unicode(col))


def day_of(col: Column) -> Column:
    """Calendar day of a timestamp (UTC wall clock) or of a date."""
    return col.cast("date")


def month_start_back(as_of: dt.date, months: int) -> dt.date:
    """First day of the calendar month ``months`` months before ``as_of``'s month."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_diff(later: Column, earlier: Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later`` (31 January to 1 April is 3),
    unlike ``months_between``, which measures fractional months."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def recent_since(as_of: dt.date, months: int = 2) -> dt.date:
    """Earliest day counted as recent.

    A day ``d`` is recent when ``12*(year(as_of)-year(d)) + month(as_of)-month(d) <= months``:
    the number of calendar-month boundaries crossed. That is exactly ``d`` on or after the first
    day of the month ``months`` months back; later (future) days also pass.
    """
    return month_start_back(as_of, months)


def recent_day(col: Column, as_of: dt.date, months: int = 2) -> Column:
    """Recency test on a date column."""
    return col >= F.lit(recent_since(as_of, months))


def recent_ts(col: Column, as_of: dt.date, months: int = 2) -> Column:
    """Recency test on a ``timestamp_ntz`` column, written as a plain timestamp range so that it
    is pushed into the Parquet scan (day(ts) >= D is the same as ts >= D 00:00)."""
    return col >= F.lit(recent_since(as_of, months)).cast("timestamp_ntz")


def parse_long_strict(col: Column, trim: bool = False) -> Column:
    """64-bit integer from text made only of an optional sign and decimal digits, else NULL.

    Spaces, decimal points, hexadecimal and digit separators give NULL (Spark's cast alone would
    accept some of them); values beyond 64 bits give NULL. With ``trim``, outer white space is
    removed first.
    """
    text = strip_unicode(col) if trim else col
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("long"))


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a UTC wall-clock ``timestamp_ntz``, whatever the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), wall_clock)
    return F.timestamp_micros(micros)
