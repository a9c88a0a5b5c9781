"""Per-tick series analytics over processed rows: rolling deviation, 24-hour change,
exponential moving average, moving-average crossovers and drawdown.

All of them run on symbol segments (see :mod:`tickwright.operators.series`),
so a dominant symbol is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.arithmetic import change_from, pct_change
from tickwright.functions.timeparts import DAY_US
from tickwright.operators.series import (
    CTX,
    DEFAULT_TARGET_ROWS,
    SEG,
    join_carry,
    segment,
    segment_carry,
    with_context,
)


def rolling_volatility(
    ticks: DataFrame,
    rows: int = 24,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Sample standard deviation of the last ``rows`` percent changes at every tick (rows, not hours).

    Changes are taken in the same window as the deviation, so repeated ticks keep
    one order in both and the result does not depend on how rows are stored.
    """
    sdf = segment(ticks.select("symbol", "timestamp", "price"), target_rows=target_rows, rows_at_most=rows_at_most)
    w = sdf.window()
    data = with_context(sdf, rows, ["timestamp", "price"]).select("*", pct_change("price", F.lag("price").over(w)).alias("_change"))
    deviation = F.stddev_samp("_change").over(w.rowsBetween(1 - rows, 0)).alias("rolling_volatility")
    return data.select("symbol", "timestamp", "price", deviation, CTX).where(~F.col(CTX)).drop(CTX)


def moving_average_crossovers(
    ticks: DataFrame,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Ticks where the price crosses its ``periods``-row moving average, ``up`` or ``down``, compared in double."""
    sdf = segment(ticks.select("symbol", "timestamp", "price"), target_rows=target_rows, rows_at_most=rows_at_most)
    w = sdf.window()
    average = F.avg("price").over(w.rowsBetween(1 - periods, 0)).alias("moving_avg")
    data = with_context(sdf, periods, ["timestamp", "price"]).select("*", average)
    p, ma = F.col("price").cast("double"), F.col("moving_avg")
    pp, pma = F.lag(F.col("price").cast("double")).over(w), F.lag("moving_avg").over(w)
    marked = data.select(
        "symbol",
        "timestamp",
        "price",
        "moving_avg",
        CTX,
        F.when((pp <= pma) & (p > ma), F.lit("up")).when((pp >= pma) & (p < ma), F.lit("down")).alias("direction"),
    )
    return marked.where(~F.col(CTX) & F.col("direction").isNotNull()).drop(CTX)


def as_of_prices(
    events: DataFrame, target_rows: int = DEFAULT_TARGET_ROWS, rows_at_most: int | None = None, sizes: DataFrame | None = None
) -> DataFrame:
    """For every question in ``events``, the symbol's newest tick at or before its time, as ``ref``.

    An as-of lookup without a join. ``events`` holds ticks and questions alike,
    with symbol, ``at`` and ``tick``: a struct that begins with the tick's time
    and price, or NULL for a question. A running maximum of the ticks in time
    order, those before questions at equal times, answers each question;
    segments take the maximum of earlier segments as a carry. Columns of
    questions stay.
    """
    rows = events.withColumn("_asks", F.col("tick").isNull().cast("int"))
    sdf = segment(rows, ts="at", price="_asks", target_rows=target_rows, rows_at_most=rows_at_most, sizes=sizes)
    w = sdf.window().rowsBetween(Window.unboundedPreceding, 0)
    local = sdf.df.withColumn("ref", F.max("tick").over(w)).where("_asks = 1")
    carry = segment_carry(sdf, {"_carry": (F.max("tick"), "max")})
    if carry is not None:
        local = local.join(carry, ["symbol", SEG], "left").withColumn("ref", F.greatest("ref", "_carry"))
    return local.select(*[c for c in events.columns if c != "tick"], "ref")


def rolling_24h_change(
    ticks: DataFrame,
    target_rows: int = DEFAULT_TARGET_ROWS,
    lookback_us: int = DAY_US,
    rows_at_most: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Percent change from the symbol's last price at least 24 hours earlier.

    Read once, every tick becomes a tick at its own time and a question about
    its time minus 24 hours. ``rows_at_most`` bounds both together, ``sizes``
    the ticks per symbol.
    """
    us = F.unix_micros("timestamp")
    tick = F.struct(us.alias("us"), F.col("price").alias("price"))
    nothing = F.lit(None).cast("struct<us:bigint,price:float>")
    roles = F.array(
        F.struct(F.col("timestamp").alias("at"), tick.alias("tick")),
        F.struct(F.timestamp_micros(us - F.lit(lookback_us)).alias("at"), nothing.alias("tick")),
    )
    events = ticks.where(F.col("timestamp").isNotNull()).select("symbol", "timestamp", "price", F.inline(roles))
    doubled = None if sizes is None else sizes.select("symbol", (F.col("count") * 2).alias("count"))
    found = as_of_prices(events, target_rows=target_rows, rows_at_most=rows_at_most, sizes=doubled)
    return found.select(
        "symbol",
        "timestamp",
        "price",
        F.col("ref.price").alias("ref_price"),
        change_from(F.col("price"), F.col("ref.price")).alias("change_24h_pct"),
    )


def max_drawdown(
    processed: DataFrame,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Per symbol, the largest percent fall from the running peak, with that peak and trough.

    Infinite prices are left out. Ties go to the first row in series order.
    """
    finite = processed.where(F.col("price") != F.lit(float("inf"))).select("symbol", "timestamp", "price")
    sdf = segment(finite, target_rows=target_rows, rows_at_most=rows_at_most)
    w = sdf.window().rowsBetween(Window.unboundedPreceding, 0)
    local = sdf.df.select("symbol", SEG, "timestamp", "price", F.max("price").over(w).alias("_peak_local"))
    carry = segment_carry(sdf, {"_peak_before": (F.max("price"), "max")})
    local = join_carry(local, carry, "symbol", ["_peak_before"])
    peak = F.greatest(F.col("_peak_local"), F.col("_peak_before").cast("float"))
    rows = local.select("symbol", "timestamp", "price", peak.alias("peak"))
    dd = (F.col("peak").cast("double") - F.col("price").cast("double")) / F.col("peak").cast("double") * F.lit(100.0)
    # Larger drawdown first; among equals the earliest row: NULL time, then earlier time, then lower price.
    key = F.struct(
        dd.alias("dd"),
        F.col("timestamp").isNull().alias("no_time"),
        (-F.unix_micros("timestamp")).alias("neg_us"),
        (-F.col("price")).alias("neg_price"),
        F.col("peak").alias("peak"),
        F.col("price").alias("price"),
    )
    best = rows.groupBy("symbol").agg(F.max(key).alias("_b"))
    return best.select(
        "symbol",
        F.col("_b.dd").alias("max_drawdown_pct"),
        F.col("_b.peak").alias("peak_price"),
        F.col("_b.price").alias("trough_price"),
    )


EMA_BLOCK = 256


def _decayed_sums(prices: np.ndarray, alpha: float, before: float) -> np.ndarray:
    """``e[i] = alpha * prices[i] + (1 - alpha) * e[i - 1]`` with ``before`` ahead of the first, block by block."""
    keep = 1.0 - alpha
    steps = np.arange(EMA_BLOCK)
    gaps = steps[:, None] - steps
    weights = np.where(gaps >= 0, alpha * keep ** np.maximum(gaps, 0), 0.0)
    padded = np.zeros(-(-len(prices) // EMA_BLOCK) * EMA_BLOCK)
    padded[: len(prices)] = prices
    out = padded.reshape(-1, EMA_BLOCK) @ weights.T
    fade = keep ** (steps + 1)
    for row in out:
        row += fade * before
        before = row[-1]
    return out.reshape(-1)[: len(prices)]


def _ema_of_segments(alpha: float):
    """Each tick's average over its own segment, and its place there; infinite prices stay out."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_null", "descending"), ("_us", "ascending"), ("price", "ascending")])
        prices = rows["price"].to_numpy().astype(np.float64)
        finite = np.where(np.isinf(prices), 0.0, prices)
        # A series starts at its first price, a later segment of it at zero.
        if rows["_first"][0].as_py():
            local = np.concatenate((finite[:1], _decayed_sums(finite[1:], alpha, float(finite[0]))))
        else:
            local = _decayed_sums(finite, alpha, 0.0)
        local[np.logical_or.accumulate(np.isinf(prices))] = np.inf
        columns = {c: rows[c] for c in ("symbol", SEG, "_us", "price")}
        return pa.table({**columns, "_local": pa.array(local), "_place": pa.array(np.arange(1, len(prices) + 1))})

    return run


def exponential_moving_average(
    processed: DataFrame,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """EMA of price per symbol with alpha = 2 / (periods + 1), seeded with the first price.

    Over a segment the recurrence is a linear map of the average before it:
    the segment's own part plus (1 - alpha) ** n times that average. Segments
    are therefore worked out side by side, and a split symbol's maps are then
    chained over its few segments. An infinite price keeps the average infinite.
    """
    alpha = 2.0 / (periods + 1)
    sdf = segment(processed.select("symbol", "timestamp", "price"), target_rows=target_rows, rows_at_most=rows_at_most, sizes=sizes)
    rows = sdf.df
    if sdf.hot is None:
        rows = rows.withColumn("_first", F.lit(True))
    else:
        first = rows.groupBy("symbol").agg(F.min(SEG).alias("_least"))
        rows = rows.join(first, "symbol").withColumn("_first", F.col(SEG) == F.col("_least"))
    us = F.unix_micros("timestamp")
    local = rows.select("symbol", SEG, us.alias("_us"), us.isNull().cast("int").alias("_null"), "price", "_first").groupBy("symbol", SEG).applyInArrow(
        _ema_of_segments(alpha), f"symbol string, {SEG} long, _us long, price float, _local double, _place long"
    )
    average = F.col("_local")
    if sdf.hot is not None:
        local = local.checkpoint()
        ends = local.groupBy("symbol", SEG).agg(F.max_by("_local", "_place").alias("part"), F.max("_place").alias("n"))
        earlier = F.collect_list(F.struct("part", "n")).over(Window.partitionBy("symbol").orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1))
        endless = F.lit(float("inf"))
        chained = F.aggregate(
            earlier, F.lit(0.0), lambda e, s: F.when(e == endless, e).otherwise(s["part"] + e * F.pow(F.lit(1.0 - alpha), s["n"]))
        )
        local = local.join(ends.select("symbol", SEG, chained.alias("_before")), ["symbol", SEG])
        faded = F.pow(F.lit(1.0 - alpha), F.col("_place"))
        average = F.when(F.col("_before") == endless, endless).otherwise(average + F.col("_before") * faded)
    return local.select("symbol", F.timestamp_micros("_us").alias("timestamp"), "price", average.alias("ema"))


__all__ = [
    "rolling_volatility",
    "moving_average_crossovers",
    "as_of_prices",
    "rolling_24h_change",
    "max_drawdown",
    "exponential_moving_average",
]
