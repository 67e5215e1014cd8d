"""Epoch-aligned time floors computed on microseconds.

They do not depend on the session time zone, and they floor correctly before
1970 (the '1969-12-31 23:59:59.999' marker of old producers falls into the
window that starts at 1969-12-31 23:59:55).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MS = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_timestamp(iso: str) -> Column:
    """A timestamp literal from ISO text (a missing zone means UTC), independent of the session zone."""
    t = dt.datetime.fromisoformat(iso.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    us = (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(us))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def window_start(ts: Column | str, seconds: int = 5) -> Column:
    """Start of the tumbling window of ``seconds`` holding ``ts``."""
    return floor_micros(ts, seconds * MICROS_PER_SECOND)


def hour_start(ts: Column | str) -> Column:
    """UTC clock hour of ``ts``."""
    return floor_micros(ts, MICROS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds, negative before 1970."""
    return F.unix_millis(_col(ts))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole milliseconds."""
    return F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))
