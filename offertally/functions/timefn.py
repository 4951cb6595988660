"""Event-time helpers: epoch-aligned tumbling windows and hour buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def window_start(ts: Column | str, seconds: int = 30) -> Column:
    """Start of the half-open tumbling window holding ``ts``.

    Windows are aligned to 1970-01-01 00:00:00 UTC; a time on a boundary
    opens the later window.  Pure integer arithmetic on microseconds.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    size = F.lit(seconds * MICROS)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(c) + F.lit(seconds * MICROS))


def utc_hour_bucket(ts: Column | str) -> Column:
    """The UTC hour of ``ts`` as ``yyyy-MM-dd--HH``, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    utc_wall = F.to_utc_timestamp(c, F.current_timezone())
    return F.date_format(utc_wall, "yyyy-MM-dd--HH")


def timestamp_at(start_micros: int, offset_micros: Column) -> Column:
    return F.timestamp_micros(F.lit(start_micros) + offset_micros)
