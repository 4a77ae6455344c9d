"""Timestamp rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when microseconds are non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", base).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def hour_start(ts: Column) -> Column:
    """The zone-less timestamp truncated to its hour, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double, computed on the zone-less values."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def as_utc_instant(ts: Column) -> Column:
    """A zone-less timestamp as the instant with the same wall-clock time in UTC,
    for event-time operations (watermarks, windows) that need ``TIMESTAMP``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))
