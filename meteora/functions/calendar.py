"""Calendar and time-of-day expressions for reading tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed time of day: HH:mm:ss with hour 00-23 and minutes, seconds 00-59.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_time_of_day(c: str | Column) -> Column:
    """True when the text is a well-formed ``HH:mm:ss`` time; false for null."""
    c = _col(c)
    return F.coalesce(c.rlike(TIME_OF_DAY_PATTERN), F.lit(False))


def time_of_day_seconds(c: str | Column) -> Column:
    """Seconds since midnight of a well-formed ``HH:mm:ss`` text, else null."""
    c = _col(c)
    seconds = (
        F.substring(c, 1, 2).cast("int") * 3600
        + F.substring(c, 4, 2).cast("int") * 60
        + F.substring(c, 7, 2).cast("int")
    )
    return F.when(is_time_of_day(c), seconds).cast("int")


def seconds_to_time_text(c: str | Column) -> Column:
    """``HH:mm:ss`` text of a count of seconds since midnight."""
    c = _col(c)
    return F.format_string(
        "%02d:%02d:%02d", (c / 3600).cast("int"), ((c % 3600) / 60).cast("int"), (c % 60).cast("int")
    )


def parse_time_text(text: str) -> int:
    """Seconds since midnight of a literal ``HH:mm:ss`` parameter."""
    h, m, s = (int(p) for p in text.split(":"))
    if not (0 <= h < 24 and 0 <= m < 60 and 0 <= s < 60):
        raise ValueError(f"not a time of day: {text!r}")
    return h * 3600 + m * 60 + s


def in_years(date_col: str | Column, first_year: int, last_year: int) -> Column:
    """Calendar years ``first_year..last_year`` inclusive, written as date bounds.

    Bounds on the raw date reach the Parquet scan as pushed filters, where
    ``year(d) BETWEEN`` would not.
    """
    d = _col(date_col)
    return (d >= F.lit(dt.date(first_year, 1, 1))) & (d <= F.lit(dt.date(last_year, 12, 31)))


def month_start(date_col: str | Column) -> Column:
    """First day of the month; a cheap grouping key, formatted only after aggregation."""
    return F.trunc(_col(date_col), "month")


def year_month_text(date_col: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(date_col), "yyyy-MM")


def year_of(date_col: str | Column) -> Column:
    return F.year(_col(date_col)).cast("int")
