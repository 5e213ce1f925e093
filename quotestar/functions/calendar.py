"""Calendar attributes of the date dimension, and UTC day and hour of a timestamp.

The UTC helpers work on the instant itself, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def hours_since_midnight(ts, day) -> Column:
    """Hours from midnight UTC starting ``day`` to ``ts``, as a double."""
    start = F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY
    return (F.unix_micros(_col(ts)) - start) / F.lit(float(MICROS_PER_HOUR))


def day_of_week(d) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(d)).cast("long")


def sunday_week(d) -> Column:
    """Week of the year starting on Sunday; days before the first Sunday are week 0.

    This is ``(day of year + 7 - day of week) div 7``, not the ISO week.
    """
    d = _col(d)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("long")


def calendar_columns(d) -> dict[str, Column]:
    """Year, quarter, month, day, day of week, Sunday week and weekend flag."""
    d = _col(d)
    return {
        "year": F.year(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "day_of_week": day_of_week(d),
        "week": sunday_week(d),
        "is_weekend": F.dayofweek(d).isin(1, 7),
    }


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the seven calendar attributes of ``date_col``."""
    return df.withColumns(calendar_columns(date_col))
