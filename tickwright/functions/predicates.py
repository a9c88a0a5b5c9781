"""Dashboard filters: inclusive time ranges and the date bounds that prune partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def in_time_range(ts: Column | str, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """``start <= ts <= end``, both inclusive, ``None`` meaning unbounded.

    With any bound given, a NULL time is outside; with none, every row counts.
    Naive datetimes are taken as UTC.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(_as_utc(start)))
    if end is not None:
        cond = cond & (c <= F.lit(_as_utc(end)))
    if start is not None or end is not None:
        cond = cond & c.isNotNull()
    return cond


def date_bounds(date_col: Column | str, start: dt.datetime | None, end: dt.datetime | None) -> Column:
    """The same range on the ``date`` partition column, so the scan skips folders.

    Implied by :func:`in_time_range` for UTC dates; adding it changes no result.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(_as_utc(start).date()))
    if end is not None:
        cond = cond & (c <= F.lit(_as_utc(end).date()))
    return cond
