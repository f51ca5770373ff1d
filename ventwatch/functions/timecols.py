"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (seconds * 1_000_000)) * seconds)


def utc_iso_seconds(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` in UTC."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    minutes = F.when(diff >= 0, F.floor(diff / 60_000_000)).otherwise(F.ceil(diff / 60_000_000))
    return minutes.cast("bigint")


def as_utc(value) -> dt.datetime:
    """A naive or aware datetime, or ISO text, as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_literal(value) -> Column:
    """A UTC timestamp literal from a datetime or ISO text."""
    micros = int(round(as_utc(value).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def ms_literal(ms: int) -> Column:
    return F.timestamp_millis(F.lit(int(ms)))


def resolve_range(from_ms, to_ms, now=None, hours: int = 24) -> tuple[int, int]:
    """The dashboard range rule, as inclusive epoch-millisecond bounds.

    Both bounds given and non-zero are used as they are; otherwise the range
    is the ``hours`` up to ``now`` (default: the current time).
    """
    if from_ms and to_ms:
        return int(from_ms), int(to_ms)
    now_dt = as_utc(now) if now is not None else dt.datetime.now(tz=UTC)
    end = int(round(now_dt.timestamp() * 1000))
    return end - hours * 3_600_000, end
