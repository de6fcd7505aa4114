"""Date and time expressions. Parsing is lenient: text that does not match the
pattern gives NULL instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "9999-01-01"  # to_date of the open row of a validity history


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_date_time(date_col: Column | str, time_col: Column | str,
                      fmt: str = "yyyy-MM-dd HH:mm") -> Column:
    """Join a date text and a time text with one space and parse them. A NULL part,
    an impossible date or a bad time gives NULL (concat keeps NULL as NULL)."""
    return F.try_to_timestamp(F.concat(_col(date_col), F.lit(" "), _col(time_col)), F.lit(fmt))


def parse_timestamp(c: Column | str, fmt: str = "M/d/yyyy H:mm:ss") -> Column:
    """Parse month/day/year times with or without zero padding; else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_date(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """Parse a date trying each listed format in turn."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])


def time_parts(c: Column | str) -> tuple[Column, Column]:
    """Hour of day and calendar date of a timestamp."""
    return F.hour(_col(c)), F.to_date(_col(c))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from start to end; NULL if either is NULL."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def tenure_days(start: Column | str, as_of) -> Column:
    """Days elapsed from start to the as-of date."""
    return F.datediff(F.lit(as_of).cast("date"), _col(start))


def tenure_years(days: Column) -> Column:
    """Days / 365.25 rounded half up to two places, as DECIMAL(10,2)."""
    return F.round(days.cast("decimal(12,0)") / F.lit(365.25).cast("decimal(5,2)"), 2).cast("decimal(10,2)")


def shift_date(c: Column | str, days: int) -> Column:
    return F.date_sub(_col(c), days)


def is_open(to_col: Column | str, sentinel: str = OPEN_END) -> Column:
    """True on the open row of a validity history."""
    return _col(to_col) == F.lit(sentinel).cast("date")
