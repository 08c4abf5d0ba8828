"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DEFAULT_SPAN = dt.timedelta(minutes=10)

# Statistics windows: 40 s long, starting 20 s past each multiple of 40 s since
# the epoch, labelled by their end.
STATS_WINDOW = "40 seconds"
STATS_WINDOW_OFFSET = "20 seconds"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_datetime(value) -> dt.datetime | None:
    """A bound given as a datetime, ISO text or epoch seconds (fractions allowed)."""
    if value is None:
        return None
    if isinstance(value, bool):
        raise ValueError(f"not a time: {value!r}")
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(seconds=value)
    if isinstance(value, str):
        text = value.strip()
        try:
            return to_datetime(float(text))
        except ValueError:
            pass
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    raise ValueError(f"not a time: {value!r}")


def from_micros(us: int | None) -> dt.datetime | None:
    """An aware UTC datetime from epoch microseconds (no local-zone guessing)."""
    if us is None:
        return None
    return dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=us)


def resolve_interval(start=None, end=None, now=None, span: dt.timedelta = DEFAULT_SPAN):
    """Half-open interval bounds: `end` defaults to `now`, `start` to `now - span`.

    Each bound defaults on its own, so an old `end` without `start` yields an
    empty interval. A given start after a given end is an error.
    """
    now_t = to_datetime(now) if now is not None else dt.datetime.now(UTC)
    lo = to_datetime(start) if start is not None else now_t - span
    hi = to_datetime(end) if end is not None else now_t
    if lo > hi and start is not None and end is not None:
        raise ValueError(f"start {lo} is after end {hi}")
    return lo, hi


def in_interval(c: str | Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    """`lo <= c < hi` on the bare column, so Parquet can skip row groups."""
    col = _col(c)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def truncate_seconds(c: str | Column) -> Column:
    """Drop the fraction of a second, toward the past."""
    return F.date_trunc("second", _col(c))


def utc_text(c: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss` in UTC whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(_col(c)))).cast("string")


def hour_start(c: str | Column) -> Column:
    """Start of the UTC hour, by epoch arithmetic."""
    secs = F.unix_seconds(_col(c))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date, by epoch arithmetic."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(((secs - F.pmod(secs, F.lit(86400))) / 86400).cast("int"))


def stats_window_end(c: str | Column) -> Column:
    """End of the 40-second statistics window holding the time."""
    return F.window(_col(c), STATS_WINDOW, STATS_WINDOW, STATS_WINDOW_OFFSET).end
