"""Time decoding and calendar parts as native column expressions.

All results are ``timestamp_ntz`` / ``date`` computed without the session time
zone, so a play at epoch millisecond ``t`` always lands on the same UTC wall
clock regardless of cluster settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.util import as_col

# Offset between the Julian day number and the Unix epoch (1970-01-01 00:00 UTC).
JULIAN_UNIX_EPOCH = 2440587.5


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def from_epoch_millis(col) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_col(col), _epoch())


def whole_seconds(col) -> Column:
    """Epoch milliseconds divided by 1000 with the remainder dropped (toward zero)."""
    c = as_col(col)
    return ((c - c % 1000) / 1000).cast("long")


def from_epoch_whole_seconds(col) -> Column:
    """Epoch milliseconds divided by 1000 with the remainder dropped, as UTC ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", whole_seconds(col), _epoch())


def from_julian_day(col) -> Column:
    """Julian day number to a calendar date: floor(day - 2440587.5) days after 1970-01-01."""
    c = as_col(col)
    return F.date_from_unix_date(F.floor(c - F.lit(JULIAN_UNIX_EPOCH)).cast("int"))


def day_of_week(col, first: str = "monday") -> Column:
    """Weekday number: Monday = 0 ... Sunday = 6, or Sunday = 0 ... Saturday = 6."""
    c = as_col(col)
    if first == "monday":
        return F.weekday(c)
    if first == "sunday":
        return F.dayofweek(c) - 1
    raise ValueError(f"first must be 'monday' or 'sunday', not {first!r}")


def calendar_parts(col, first_weekday: str = "monday") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a timestamp."""
    c = as_col(col)
    return {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": day_of_week(c, first_weekday),
    }


def date_text(col) -> Column:
    """Date as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(as_col(col), "yyyy-MM-dd")

