"""Time expressions: epoch conversions, date parsing and calendar parts.

All calendar parts are taken in the session time zone, which the jobs pin
to UTC (see ``starloom.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col


def epoch_ms_to_ts(c) -> Column:
    """Epoch milliseconds to a timestamp that keeps the milliseconds."""
    return F.timestamp_millis(as_col(c))


def epoch_ms_to_second(c) -> Column:
    """Epoch milliseconds to a timestamp cut to whole seconds (integer division)."""
    return F.timestamp_seconds(F.floor(as_col(c) / F.lit(1000)))


def parse_date(c, fmt: str = "yyyy-MM-dd HH:mm") -> Column:
    """Text to a date; unparsable text gives null instead of failing."""
    return F.to_date(F.try_to_timestamp(as_col(c), F.lit(fmt)))


# Weekday numbering conventions: Sunday = 1 (the default), Sunday = 0, Monday = 0.
WEEKDAY_CONVENTIONS = ("sun1", "sun0", "mon0")


def weekday_number(c, convention: str = "sun1") -> Column:
    """Day of the week under one of three numberings."""
    c = as_col(c)
    if convention == "sun1":
        return F.dayofweek(c)
    if convention == "sun0":
        return F.dayofweek(c) - 1
    if convention == "mon0":
        return F.weekday(c)
    raise ValueError(f"unknown weekday convention {convention!r}; use one of {WEEKDAY_CONVENTIONS}")


def calendar_parts(c, with_hour: bool = True, convention: str = "sun1") -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday columns.

    The week is the ISO-8601 week number while the year is the calendar
    year, so 2018-12-31 is week 1 of year 2018.
    """
    c = as_col(c)
    parts = [F.hour(c).alias("hour")] if with_hour else []
    return parts + [
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        weekday_number(c, convention).alias("weekday"),
    ]
