"""Scalar column expressions shared by every job.

All time arithmetic is done on epoch values, so results do not depend on the
session time zone: a UTC day is ``floor(epoch_ms / 86_400_000)`` and its
midnight is that day number times 86 400 000 ms.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
US_PER_MS = 1_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_id(c: Column | str = "id") -> Column:
    """Coin ids compared trimmed and lower-cased (landed ids may be upper case with a trailing space)."""
    return F.lower(F.trim(col_of(c)))


def nan_to_null(c: Column | str) -> Column:
    """NaN read as null, so NaN never wins an ordering or enters a return."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_ms_to_utc(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant."""
    return F.timestamp_millis(col_of(ms))


def ts_to_ms(ts: Column | str) -> Column:
    """Timestamp instant to epoch milliseconds."""
    return F.unix_millis(col_of(ts))


def utc_day_number(ms: Column | str) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-ms value."""
    return F.floor(col_of(ms) / F.lit(MS_PER_DAY)).cast("int")


def utc_date_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.date_from_unix_date(utc_day_number(ms))


def utc_date_of_ts(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return utc_date_of_ms(ts_to_ms(ts))


def midnight_ms(date: Column | str) -> Column:
    """Epoch ms of 00:00 UTC of a date."""
    return F.unix_date(col_of(date)).cast("long") * F.lit(MS_PER_DAY)


def distance_to_midnight(ms: Column | str, date: Column | str) -> Column:
    """Absolute distance in ms from that date's 00:00 UTC."""
    return F.abs(col_of(ms) - midnight_ms(date))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    ms = ts_to_ms(ts)
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)).cast("long") * F.lit(MS_PER_HOUR))


def pct_return(now: Column | str, past: Column | str) -> Column:
    """``(now / past - 1) * 100``; null when either side is null or the base is zero."""
    now, past = col_of(now), col_of(past)
    return F.when(past.isNull() | now.isNull() | (past == 0), F.lit(None).cast("double")).otherwise(
        (now / past - F.lit(1.0)) * F.lit(100.0)
    )


def row_pct_return(now: Column | str, past: Column | str) -> Column:
    """Percent change with float semantics: a zero base gives +/-inf, and 0/0 gives null."""
    now, past = col_of(now), col_of(past)
    inf = F.lit(float("inf"))
    return (
        F.when(now.isNull() | past.isNull(), F.lit(None).cast("double"))
        .when((past == 0) & (now == 0), F.lit(None).cast("double"))
        .when((past == 0) & (now > 0), inf)
        .when(past == 0, -inf)
        .otherwise((now / past - F.lit(1.0)) * F.lit(100.0))
    )


def lookback_days(today: Column, oldest: Column, buffer: int = 2, floor: int = 2, cap: int = 90) -> Column:
    """Days of history to request: ``today - oldest + buffer``, clamped to ``floor..cap``."""
    return F.greatest(F.lit(floor), F.least(F.lit(cap), F.datediff(today, oldest) + F.lit(buffer))).cast("int")


def is_success_status(status: Column | str = "http_status") -> Column:
    """A usable HTTP status: 200..399 (a null status is a transport error)."""
    s = col_of(status)
    return s.isNotNull() & (s >= 200) & (s < 400)


def to_day(text: Column | str) -> Column:
    """Date or timestamp text to its date as written, without shifting zones."""
    t = col_of(text)
    return F.to_date(F.substring(F.trim(t), 1, 10), "yyyy-MM-dd")


def run_stamp_text(ts: Column | str) -> Column:
    """A run's UTC time as ISO-8601 text, for CSV exchange files."""
    ms = ts_to_ms(ts)
    day = F.date_format(F.date_from_unix_date(utc_day_number(ms)), "yyyy-MM-dd")
    rem = F.pmod(F.unix_micros(col_of(ts)), F.lit(MS_PER_DAY * US_PER_MS))
    hh = F.lpad((rem / F.lit(3_600_000_000)).cast("long").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(rem, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("long").cast("string"), 2, "0")
    ss = F.lpad((F.pmod(rem, F.lit(60_000_000)) / F.lit(1_000_000)).cast("long").cast("string"), 2, "0")
    us = F.lpad(F.pmod(rem, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), us, F.lit("+00:00"))


def utc_instant(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO-8601 instant (``Z`` or offset) into an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        d = value
    else:
        d = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return d.astimezone(dt.timezone.utc)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant, built from epoch micros so no zone applies."""
    d = utc_instant(value)
    micros = (d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def first_label(symbol: str = "symbol", name: str = "name") -> Column:
    """The smallest (symbol, name) pair of a group, used when a dimension key repeats."""
    return F.min(F.struct(F.col(symbol).alias("symbol"), F.col(name).alias("name")))
