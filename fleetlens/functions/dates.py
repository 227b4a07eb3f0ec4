"""Date handling shared by every view.

Inventory rows carry their collection time as ``yyyy-MM-dd HH:mm:ss`` text and
snapshots carry ISO-8601 text.  Reports work at calendar-day grain, taken as
the first ten characters of that text, and judge support and certificates at an
explicit ``as_of`` date instead of the clock.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date_value(value: date | str) -> date:
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def shift_days(value: date | str, days: int) -> date:
    return to_date_value(value) + timedelta(days=days)


def month_start(value: date | str) -> date:
    return to_date_value(value).replace(day=1)


def add_months(value: date, months: int) -> date:
    """Month arithmetic on a first-of-month date."""
    index = value.year * 12 + (value.month - 1) + months
    return date(index // 12, index % 12 + 1, 1)


def months_before(value: date | str, months: int) -> date:
    """Same day ``months`` months earlier, clamped to the month's last day."""
    day = to_date_value(value)
    index = day.year * 12 + (day.month - 1) - months
    year, month = index // 12, index % 12 + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def default_day(as_of: date | str) -> date:
    """The default report day: two days before ``as_of``."""
    return shift_days(as_of, -2)


def day_text(col: str | Column) -> Column:
    """Calendar day of a collection or snapshot time: its first 10 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 10)


def day_date(col: str | Column) -> Column:
    """:func:`day_text` as a DATE, NULL when it is not a valid date."""
    return day_text(col).try_cast("date")


def parse_instant(col: str | Column) -> Column:
    """ISO-8601 text ('Z', '+00:00', with or without fractions) as a timestamp.

    Unparsable text gives NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp")


def _successor(day: str) -> str:
    return day[:-1] + chr(ord(day[-1]) + 1)


def days_between(col: str | Column, first: date | str, last: date | str) -> Column:
    """Rows whose day (first 10 characters of ``col``) lies in [first, last].

    Besides the exact test it adds a plain range on the text that the exact
    test implies.  The range reaches the Parquet reader as pushed filters, so
    row groups outside the window are skipped.
    """
    c = F.col(col) if isinstance(col, str) else col
    lo = to_date_value(first).isoformat()
    hi = to_date_value(last).isoformat()
    exact = day_text(c).between(F.lit(lo), F.lit(hi))
    return (c >= F.lit(lo)) & (c < F.lit(_successor(hi))) & exact


def partition_days_between(first: date | str, last: date | str) -> Column:
    """Rows whose text partition folders ``year``/``month``/``day`` lie in
    [first, last].  It refers to partition columns only, so Spark prunes the
    folders before listing files.  Use it only where the folders are the
    collection day of their rows."""
    folder_day = F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))
    return folder_day.between(F.lit(to_date_value(first).isoformat()), F.lit(to_date_value(last).isoformat()))


def on_day(col: str | Column, day: date | str) -> Column:
    """Rows collected on one calendar day."""
    return days_between(col, day, day)
