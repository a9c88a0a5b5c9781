"""UTC calendar parts of instants, computed from epoch microseconds.

These do not depend on the session time zone, so hour and day buckets are the
same whatever zone a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts: Column | str, unit_us: int) -> Column:
    """Start of the UTC bucket of ``unit_us`` microseconds holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def bucket_index(ts: Column | str, unit_us: int) -> Column:
    """Whole ``unit_us`` buckets since the epoch (floor), as a BIGINT."""
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(unit_us))) / F.lit(unit_us)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(bucket_index(ts, DAY_US).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(DAY_US)) / F.lit(HOUR_US)).cast("int")


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def utc_clock(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    """UTC hour, minute, second and microsecond of an instant, as BIGINT columns."""
    us = F.pmod(F.unix_micros(_col(ts)), F.lit(DAY_US))
    return (
        (us / F.lit(HOUR_US)).cast("long"),
        (F.pmod(us, F.lit(HOUR_US)) / F.lit(MINUTE_US)).cast("long"),
        (F.pmod(us, F.lit(MINUTE_US)) / F.lit(1_000_000)).cast("long"),
        F.pmod(us, F.lit(1_000_000)),
    )


def utc_minute_key(ts: Column | str) -> Column:
    """``yyyyMMdd'T'HHmm`` of the instant in UTC, whatever the session time zone."""
    hh, mm, _, _ = utc_clock(ts)
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("T"), _two(hh), _two(mm))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS+00:00`` of the instant, whatever the session time zone."""
    hh, mm, ss, micro = utc_clock(ts)
    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        _two(hh),
        F.lit(":"),
        _two(mm),
        F.lit(":"),
        _two(ss),
        F.lit("."),
        F.lpad(micro.cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
