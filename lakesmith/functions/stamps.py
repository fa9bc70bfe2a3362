"""Processing stamps and month labels.

Month labels are taken in UTC whatever the session time zone, by working from
the instant's epoch microseconds rather than its local rendering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakesmith.functions.text import _col

_MICROS_PER_DAY = 86_400_000_000


def _to_utc(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.UTC)
    return ts.astimezone(dt.UTC)


def parse_run_ts(run_ts: str | dt.datetime | None) -> dt.datetime | None:
    """Accept an ISO string or datetime; naive values are taken as UTC."""
    if run_ts is None or isinstance(run_ts, dt.datetime):
        return None if run_ts is None else _to_utc(run_ts)
    text = run_ts.strip().replace(" UTC", "").replace("Z", "+00:00")
    return _to_utc(dt.datetime.fromisoformat(text))


def run_stamp(run_ts: str | dt.datetime | None = None) -> Column:
    """The processing instant: a literal ``run_ts`` when given, else the clock.

    ``current_timestamp()`` is folded once per query, so every row of one write
    carries the same instant.
    """
    ts = parse_run_ts(run_ts)
    if ts is None:
        return F.current_timestamp()
    micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_label(d: Column | str) -> Column:
    """A date as ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First day of a ``yyyy-MM`` month and first day of the next one."""
    start = dt.date.fromisoformat(f"{month}-01")
    nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, nxt


def in_month(d: Column | str, month: str) -> Column:
    """True for dates in the ``yyyy-MM`` month: a range predicate, so it is
    pushed down to the scan (row-group and partition pruning)."""
    start, nxt = month_bounds(month)
    d = _col(d)
    return (d >= F.lit(start)) & (d < F.lit(nxt))


def utc_month(ts: Column | str) -> Column:
    """A timestamp's UTC month as ``yyyy-MM``."""
    return month_label(utc_date(ts))
