"""Epoch-millisecond helpers. All times are UTC; the session zone is pinned by the jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch millisecond that is still a timestamp (9999-12-31 23:59:59.999 UTC).
MAX_EPOCH_MS = 253402300799999
MS_PER = {"minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def in_range(ms: Column) -> Column:
    return ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def ms_to_ts(ms: Column) -> Column:
    """Timestamp of an epoch-ms value; NULL instead of an overflow error when out of range."""
    return F.when(in_range(ms), F.timestamp_millis(ms))


def ms_to_date_str(ms: Column) -> Column:
    return F.date_format(ms_to_ts(ms), "yyyy-MM-dd")


def ms_to_hour_str(ms: Column) -> Column:
    return F.date_format(ms_to_ts(ms), "HH")


def ts_to_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def interval_ms(every: str) -> int:
    """Milliseconds of an interval such as ``1 minute``, ``5 minutes``, ``1 hour``, ``1 day``."""
    count, unit = every.strip().split()
    unit = unit.rstrip("s")
    if unit not in MS_PER:
        raise ValueError(f"unsupported interval {every!r}")
    return int(count) * MS_PER[unit]


def bucket_start_ms(ms: Column, every_ms: int) -> Column:
    """Start of the epoch-aligned window of ``every_ms`` holding ``ms`` ([start, end))."""
    return ms - F.pmod(ms, F.lit(every_ms))


def first_last_key(ms: Column, tie: Column) -> Column:
    """Single fixed-width ordering key for ``(ms, tie)``, both longs.

    ``min_by``/``max_by`` over this decimal keep a hash aggregate, where a struct key would force a
    sort-based one. ``ms * 2^64 + (tie + 2^63)`` fits DECIMAL(38,0) for every valid timestamp.
    """
    d = "decimal(38,0)"
    return (ms.cast(d) * F.lit(Decimal(2**64)).cast(d) + (tie.cast(d) + F.lit(Decimal(2**63)).cast(d))).cast(d)
