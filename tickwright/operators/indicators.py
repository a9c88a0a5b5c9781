"""The processed rows: valid ticks with moving average, previous price and percent change.

Windows count rows, not hours: they run after cleaning, over all history, so
they skip dropped ticks and cross gaps and midnight. The first rows of a
series average the rows available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.arithmetic import pct_change
from tickwright.functions.timeparts import utc_date
from tickwright.operators.series import (
    CTX,
    DEFAULT_TARGET_ROWS,
    segment,
    with_context,
)
from tickwright.operators.clean import CLEAN_TICKS_SQL
from tickwright.schema import PROCESSED_COLUMNS


def add_indicators(
    clean: DataFrame,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Clean ticks (symbol, timestamp, price) → processed rows.

    ``moving_avg`` is the mean of the row and up to ``periods - 1`` rows before
    it, ``previous_price`` the price of the row before, ``price_change_pct`` the
    change from it, and ``date`` the UTC day of the timestamp. One shuffle, on
    (symbol, segment), serves both windows. ``rows_at_most`` and ``sizes`` bound
    the input when known (see :func:`tickwright.operators.series.segment`).
    """
    ticks = clean.select("symbol", "timestamp", "price")
    sdf = segment(ticks, target_rows=target_rows, rows_at_most=rows_at_most, sizes=sizes)
    rows = with_context(sdf, max(periods - 1, 1), ["timestamp", "price"])
    w = sdf.window()
    out = rows.select(
        "symbol",
        "timestamp",
        "price",
        F.avg("price").over(w.rowsBetween(1 - periods, 0)).alias("moving_avg"),
        F.lag("price").over(w).alias("previous_price"),
        CTX,
    ).where(~F.col(CTX))
    return out.select(
        "symbol",
        "timestamp",
        "price",
        "moving_avg",
        "previous_price",
        pct_change("price", "previous_price").alias("price_change_pct"),
        utc_date("timestamp").alias("date"),
    ).select(*PROCESSED_COLUMNS)


# Reference SQL (DuckDB dialect, over a view named raw_ticks) for the processed rows.
PROCESSED_ROWS_SQL = (
    "WITH clean AS ("
    + CLEAN_TICKS_SQL
    + r"""), windowed AS (
  SELECT symbol, timestamp, price,
         AVG(CAST(price AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY timestamp ASC NULLS FIRST, price ASC
                                          ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg,
         LAG(price) OVER (PARTITION BY symbol ORDER BY timestamp ASC NULLS FIRST, price ASC) AS previous_price
  FROM clean
)
SELECT symbol, timestamp, price, moving_avg, previous_price,
       CAST(CAST(price - previous_price AS FLOAT) AS DOUBLE) / CAST(previous_price AS DOUBLE) * 100 AS price_change_pct,
       CAST(timezone('UTC', timestamp) AS DATE) AS date
FROM windowed
"""
)


def moving_average(clean: DataFrame, periods: int = 5, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Clean ticks with ``moving_avg``: the mean of the row and up to ``periods - 1`` rows before it."""
    sdf = segment(clean.select("symbol", "timestamp", "price"), target_rows=target_rows)
    rows = with_context(sdf, max(periods - 1, 1), ["timestamp", "price"])
    frame = sdf.window().rowsBetween(1 - periods, 0)
    return rows.select("symbol", "timestamp", "price", F.avg("price").over(frame).alias("moving_avg"), CTX).where(
        ~F.col(CTX)
    ).drop(CTX)


def previous_price(clean: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Clean ticks with ``previous_price``: the price of the symbol's preceding valid tick."""
    sdf = segment(clean.select("symbol", "timestamp", "price"), target_rows=target_rows)
    rows = with_context(sdf, 1, ["timestamp", "price"])
    return rows.select(
        "symbol", "timestamp", "price", F.lag("price").over(sdf.window()).alias("previous_price"), CTX
    ).where(~F.col(CTX)).drop(CTX)
