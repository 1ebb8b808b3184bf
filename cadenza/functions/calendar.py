"""Event-time helpers.

Log times are epoch milliseconds. The warehouse keeps whole seconds as a zone-free timestamp:
1970-01-01 00:00:00 plus floor(ts / 1000) seconds. The expression below uses integer arithmetic
and interval addition on TIMESTAMP_NTZ, so it never depends on the session time zone and never
keeps milliseconds (which would split one second into several rows of the time dimension).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_seconds(ts_ms: str | Column) -> Column:
    """floor(ts / 1000) as a bigint, exact for negative times too.

    ts - pmod(ts, 1000) is an exact multiple of 1000, so the division has no fraction to round.
    """
    ts = _col(ts_ms)
    return ((ts - F.pmod(ts, F.lit(1000))) / F.lit(1000)).cast("bigint")


def epoch_ms_to_start_time(ts_ms: str | Column) -> Column:
    """Epoch milliseconds to a whole-second TIMESTAMP_NTZ."""
    return F.expr(EPOCH) + floor_seconds(ts_ms) * F.expr("INTERVAL '1' SECOND")


def event_day(start_time: str | Column) -> Column:
    """Calendar date of a zone-free timestamp."""
    return _col(start_time).cast("date")


def week_start(start_time: str | Column) -> Column:
    """The Monday on or before the date of the timestamp."""
    d = _col(start_time).cast("date")
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def calendar_parts(start_time: str = "start_time") -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Sunday = 0)."""
    t = F.col(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        (F.dayofweek(t) - 1).alias("weekday"),
    ]
