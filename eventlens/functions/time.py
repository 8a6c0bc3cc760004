"""Event-time expressions.

Everything is computed from epoch numbers so that results never depend on the
session time zone: a calendar day is the UTC day, a window end is an epoch
millisecond count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _holds(c: Column, units_per_second: int) -> Column:
    """Whether a TIMESTAMP, which counts microseconds in 64 bits, can hold an epoch number."""
    most = (2 ** 63 - 1) * units_per_second // 1_000_000
    return c.between(-most, most)


def event_time_from_seconds(c: Column | str) -> Column:
    """Epoch seconds -> TIMESTAMP instant (the event-time column that streams use); null if too far off."""
    return F.when(_holds(_col(c), 1), F.timestamp_seconds(_col(c)))


def millis_from_seconds(c: Column | str) -> Column:
    """Epoch seconds -> epoch milliseconds, for batch windows; null if 64 bits can't hold them."""
    return F.try_multiply(_col(c), F.lit(1000).cast("bigint"))


def event_time_from_millis(c: Column | str) -> Column:
    """Epoch milliseconds -> TIMESTAMP instant; null if too far off."""
    return F.when(_holds(_col(c), 1000), F.timestamp_millis(_col(c)))


def window_end_ms(window: Column | str = "window") -> Column:
    """Exclusive end of a ``window`` struct as epoch milliseconds (BIGINT)."""
    return F.unix_millis(_col(window).getField("end"))


def utc_day_from_seconds(c: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session zone; null if there is none."""
    return F.date_from_unix_date(F.floor(_col(c) / SECONDS_PER_DAY).try_cast("int"))


def utc_day_from_millis(c: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(_col(c) / (SECONDS_PER_DAY * 1000)).try_cast("int"))


def utc_day_from_timestamp(c: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(c)) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))
