"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert a TIMESTAMP_NTZ through the session
time zone, which shifts timestamps that fall in a daylight saving gap. Counting seconds and adding
intervals avoids this. Seconds are counted from the origin 0001-01-01 00:00:00, so they are never
negative and minute, hour and day boundaries fall on multiples of those durations.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
EPOCH = datetime(1970, 1, 1)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def timestamp_ntz_lit(time: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would interpret ``time`` in the system time zone."""
    return F.lit(time.isoformat(" ")).cast("timestamp_ntz")


def subtract_seconds(time: datetime, seconds: int) -> datetime:
    """Subtract ``seconds`` from ``time``, clamping the result to the origin."""
    return time - min(timedelta(seconds=seconds), time - datetime.min)


def to_seconds(time: Column | str) -> Column:
    """Convert a date or a whole-second timestamp to seconds since the origin."""
    time = F.col(time) if isinstance(time, str) else time
    return F.unix_timestamp(time.cast("timestamp_ntz")) + seconds_at(EPOCH)


def seconds_at(time: datetime) -> int:
    """Convert a Python datetime to seconds since the origin, matching :func:`to_seconds`."""
    return (time - datetime.min) // timedelta(seconds=1)


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since the origin to a timestamp; the inverse of :func:`to_seconds`."""
    return F.expr(_ORIGIN) + seconds.cast("interval second")


def time_bucket(seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``seconds``."""
    return F.call_function("div", seconds, F.lit(bucket_seconds))


def slot_start(time: Column | str, bucket_seconds: int) -> Column:
    """Truncate ``time`` to the start of its fixed-width time bucket."""
    return from_seconds(time_bucket(to_seconds(time), bucket_seconds) * bucket_seconds)


def round_to_second(time: str) -> Column:
    """Round ``time`` half up to a whole second."""
    return from_seconds(F.expr(f"bigint({time} - {_ORIGIN} + INTERVAL '0.5' SECOND)"))


def day_column(time: str) -> Column:
    """Return the date of ``time``, aliased as ``day``."""
    return F.col(time).cast("date").alias("day")
