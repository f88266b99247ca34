"""Time arithmetic that does not depend on the session time zone.

Timestamps are instants; days and hours here are UTC days and hours,
computed from microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_floor(ts, micros: int) -> Column:
    """The timestamp truncated to a multiple of ``micros`` since the epoch (UTC-aligned)."""
    m = F.lit(micros).cast("long")
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / m).cast("long") * m)


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))
