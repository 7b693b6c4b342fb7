"""Date and time helpers; timestamps are UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(_col(c))


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def midnight(day) -> Column:
    """Timestamp literal for 00:00 UTC of a date, for comparisons that Parquet
    statistics can prune on."""
    return F.to_timestamp(F.lit(str(day)))
