"""Arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``timestamp_diff`` and ``date_format`` convert these values through the session time
zone and give incorrect results around DST transitions. These helpers use intervals instead.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit returned by ``to_epoch_micros``.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_CALENDAR_SECONDS = (-62_135_596_800, 253_402_300_799)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since 1970-01-01 00:00:00."""
    return F.expr(f"(`{col_name}` - {_EPOCH}) DIV INTERVAL 1 MICROSECOND")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_epoch_micros``."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    return from_epoch_micros(
        F.when(seconds.between(*_CALENDAR_SECONDS), seconds) * SECOND
    )


def floor_to_multiple(micros: Column, step: int) -> Column:
    """Round down to a multiple of ``step``, including for negative values."""
    return micros - F.pmod(micros, F.lit(step))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return F.timestamp_add("SECOND", seconds, timestamp)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with six fractional digits, omitting the fraction if it is zero."""
    iso_string = F.translate(timestamp.cast("string"), " ", "T")
    return F.when(iso_string.contains("."), F.rpad(iso_string, 26, "0")).otherwise(
        iso_string
    )
