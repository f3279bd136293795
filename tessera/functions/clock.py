"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 ns ticks from 0001-01-01 to 1970-01-01 (UTC).
TICKS_AT_UNIX_EPOCH = 621355968000000000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def ticks(ts: Column) -> Column:
    """A timestamp as 100 ns ticks since 0001-01-01 UTC."""
    return F.unix_micros(ts) * 10 + F.lit(TICKS_AT_UNIX_EPOCH)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def elapsed_ms(start: Column, end: Column) -> Column:
    """Whole milliseconds from start to end, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1000)).otherwise(-F.floor(-micros / 1000)).cast("long")
