"""Time parameters: literals, offsets and resolution of restore targets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` (or pass a naive datetime through)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return dt.datetime.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def minus_millis(now: str | dt.datetime, offset_ms: int) -> dt.datetime:
    """``now`` minus a whole number of milliseconds, exactly (microsecond arithmetic)."""
    return to_datetime(now) - dt.timedelta(microseconds=int(offset_ms) * 1000)


def minus_interval(now: str | dt.datetime, offset: dt.timedelta) -> dt.datetime:
    return to_datetime(now) - offset


def resolve_target(now: str | dt.datetime, explicit: str | dt.datetime | None = None, offset_ms: int | None = None, offset: dt.timedelta | None = None) -> dt.datetime:
    """Explicit time first, else ``now`` minus the offset; giving neither is an error."""
    if explicit is not None:
        return to_datetime(explicit)
    if offset_ms is not None:
        return minus_millis(now, offset_ms)
    if offset is not None:
        return minus_interval(now, offset)
    raise ValueError("a restore needs an explicit time or an offset before now")
