"""Epoch seconds to calendar dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 1000-01-01T00:00:00Z and 9999-12-31T23:59:59Z; times
# outside this range give no date.
MIN_EPOCH_SECONDS = -30610224000
MAX_EPOCH_SECONDS = 253402300799

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds; null when null or out of range."""
    t = _col(c)
    day = F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(
        t.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.date_from_unix_date(day)
    )


def calendar_parts(date: str | Column) -> dict[str, Column]:
    """Calendar year, month and day, and the ISO-8601 week number.

    The year is the calendar year, not the ISO week-based year, so
    2021-01-01 has year 2021 and week 53.
    """
    d = _col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
    }
