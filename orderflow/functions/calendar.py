"""Business days and load windows.

The business day of the source runs from 03:00 UTC to 02:59:59.999999 UTC the
next day: a fixed UTC-3 day with no daylight-saving rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_OFFSET_HOURS = 3
DEFAULT_BATCH_DAYS = 3


def business_day(ts="creationtime", offset_hours: int = DEFAULT_OFFSET_HOURS) -> Column:
    """Business day of a timestamp: its calendar date after subtracting ``offset_hours``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col - F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def window_days(today: dt.date, lookback_days: int) -> tuple[dt.date, dt.date]:
    """First and last day (inclusive) of the look-back window ending yesterday."""
    return today - dt.timedelta(days=lookback_days), today - dt.timedelta(days=1)


def batch_ranges(today: dt.date, lookback_days: int,
                 batch_days: int = DEFAULT_BATCH_DAYS) -> list[tuple[int, dt.date, dt.date]]:
    """Consecutive batches of ``batch_days`` days over the window, the last clipped."""
    first, last = window_days(today, lookback_days)
    out, n, start = [], 1, first
    while start <= last:
        end = min(start + dt.timedelta(days=batch_days - 1), last)
        out.append((n, start, end))
        n += 1
        start = end + dt.timedelta(days=1)
    return out
