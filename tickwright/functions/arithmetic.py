"""Percent changes with the feed's arithmetic order and types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(price: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous``: subtract in 32-bit float, divide in double, × 100.

    NULL when ``previous`` is NULL; infinities and NaN follow IEEE rules.
    Prices are positive, so the divisor is never zero.
    """
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(previous) if isinstance(previous, str) else previous
    diff = (p.cast("float") - q.cast("float")).cast("float")
    return diff.cast("double") / q.cast("double") * F.lit(100.0)


def change_from(new: Column | str, base: Column | str) -> Column:
    """``(new - base) / base * 100`` computed wholly in double (IEEE rules).

    Callers pass positive bases (valid prices), so the division is defined.
    """
    n = F.col(new) if isinstance(new, str) else new
    b = F.col(base) if isinstance(base, str) else base
    return (n.cast("double") - b.cast("double")) / b.cast("double") * F.lit(100.0)
