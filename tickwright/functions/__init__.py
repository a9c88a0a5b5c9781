"""Column expressions shared by every job: parsing, time buckets and predicates."""

from tickwright.functions.parsing import parse_price, parse_timestamp, has_quote
from tickwright.functions.timeparts import utc_date, utc_floor, HOUR_US, MINUTE_US, DAY_US
from tickwright.functions.predicates import in_time_range, date_bounds
from tickwright.functions.arithmetic import pct_change, change_from

__all__ = [
    "parse_price",
    "parse_timestamp",
    "has_quote",
    "utc_date",
    "utc_floor",
    "HOUR_US",
    "MINUTE_US",
    "DAY_US",
    "in_time_range",
    "date_bounds",
    "pct_change",
    "change_from",
]
