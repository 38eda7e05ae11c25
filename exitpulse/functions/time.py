"""Time bucketing that does not depend on the session time zone.

Buckets are computed from epoch microseconds. Local buckets shift the instant
to wall-clock time in ``tz``, floor it, and map the floored wall time back to
the earliest instant showing it, so both passes through a repeated autumn hour
fall in the first one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_MICROS = 3600 * MICROS_PER_SECOND
DAY_MICROS = 24 * HOUR_MICROS
PANE_SECONDS = 10
WINDOW_SECONDS = 3600


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def pane_start(ts: Column, seconds: int = PANE_SECONDS) -> Column:
    """Start of the epoch-aligned pane (default 10 s) holding ``ts``."""
    return floor_seconds(ts, seconds)


def pane_index(ts: Column, seconds: int = PANE_SECONDS) -> Column:
    """Integer index of the epoch-aligned pane holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def local_floor(ts: Column, unit: str, tz: str = "UTC") -> Column:
    """Start of the local ``unit`` ('hour' or 'day') of ``ts`` in zone ``tz``.

    The earliest instant whose wall-clock time in ``tz`` equals the wall time
    of ``ts`` truncated to the unit.
    """
    step = {"hour": HOUR_MICROS, "day": DAY_MICROS}[unit]
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        us = F.unix_micros(ts)
        return F.timestamp_micros(us - F.pmod(us, F.lit(step)))
    wall = F.unix_micros(F.from_utc_timestamp(ts, tz))
    floored = wall - F.pmod(wall, F.lit(step))
    return F.to_utc_timestamp(F.timestamp_micros(floored), tz)


def hour_start(ts: Column, tz: str = "UTC") -> Column:
    return local_floor(ts, "hour", tz)


def day_start(ts: Column, tz: str = "UTC") -> Column:
    return local_floor(ts, "day", tz)


def bucket_start(ts: Column, granularity: str, tz: str = "UTC") -> Column:
    """Bucket start for a rollup granularity ('HOUR' or 'DAY')."""
    g = granularity.upper()
    if g == "HOUR":
        return hour_start(ts, tz)
    if g == "DAY":
        return day_start(ts, tz)
    raise ValueError(f"not a rollup granularity: {granularity}")


def floor_to_second(ts: Column) -> Column:
    return floor_seconds(ts, 1)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, floored (exact for whole-second data)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def as_timestamp(value) -> Column:
    """A timestamp literal from a string ('YYYY-MM-DD HH:MM:SS', UTC), a
    datetime, or epoch milliseconds."""
    import datetime as _dt
    if isinstance(value, Column):
        return value
    if isinstance(value, (int,)) and not isinstance(value, bool):
        return F.timestamp_millis(F.lit(value))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    s = str(value).strip().replace("T", " ")
    if s.endswith(" UTC"):
        s = s[:-4]
    d = _dt.datetime.fromisoformat(s)
    if d.tzinfo is None:
        d = d.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(d.timestamp() * 1_000_000)))
