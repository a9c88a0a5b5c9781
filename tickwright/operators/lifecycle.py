"""Listing, delisting, staleness, gaps and halts of each symbol's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.parsing import has_quote, parse_price, parse_timestamp
from tickwright.functions.timeparts import HOUR_US, utc_date
from tickwright.operators.series import (
    CTX,
    DEFAULT_TARGET_ROWS,
    SEG,
    join_carry,
    segment,
    segment_carry,
    with_context,
)


def symbol_lifecycle(clean: DataFrame) -> DataFrame:
    """Per symbol: first and last valid tick, tick count and distinct active UTC days."""
    return clean.groupBy("symbol").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct(utc_date("timestamp")).alias("active_days"),
    )


def stale_symbols(clean: DataFrame, max_quiet_hours: float = 24.0) -> DataFrame:
    """Symbols whose last valid tick is more than ``max_quiet_hours`` before the feed's newest."""
    timed = clean.where(F.col("timestamp").isNotNull())
    newest = timed.select(F.max(F.unix_micros("timestamp"))).scalar()
    per_symbol = timed.groupBy("symbol").agg(F.max("timestamp").alias("last_seen"))
    quiet_us = newest - F.unix_micros("last_seen")
    return per_symbol.where(quiet_us > F.lit(max_quiet_hours * HOUR_US)).select(
        "symbol", "last_seen", (quiet_us.cast("double") / F.lit(float(HOUR_US))).alias("hours_stale")
    )


def series_gaps(
    processed: DataFrame,
    min_gap_hours: float = 2.0,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Holes longer than ``min_gap_hours`` between consecutive distinct timestamps of a symbol."""
    instants = processed.where(F.col("timestamp").isNotNull()).select("symbol", "timestamp").distinct()
    sdf = segment(instants, price=None, target_rows=target_rows, rows_at_most=rows_at_most, sizes=sizes)
    rows = with_context(sdf, 1, ["timestamp"])
    prev = F.lag("timestamp").over(sdf.window())
    gaps = rows.select("symbol", prev.alias("gap_start"), F.col("timestamp").alias("gap_end"), CTX).where(
        ~F.col(CTX) & F.col("gap_start").isNotNull()
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps.where(gap_us > F.lit(min_gap_hours * HOUR_US)).select(
        "symbol", "gap_start", "gap_end", (gap_us.cast("double") / F.lit(float(HOUR_US))).alias("gap_hours")
    )


def halted_periods(
    landed: DataFrame,
    quote: str = "USDT",
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """Runs of consecutive zero-price ticks per symbol (the exchange quotes 0 while halted).

    Considers quoted rows with a parsed time and a price that is a non-negative
    number (zero included, minus zero counting as zero). Runs are found as
    islands: within a run, the row number and the count of zero rows so far
    rise together, so their difference names the run.
    """
    price = parse_price(F.col("price"))
    rows = (
        landed.where(has_quote(F.col("symbol"), quote))
        .select("symbol", parse_timestamp(F.col("timestamp")).alias("timestamp"), price.alias("price"))
        .where(F.col("timestamp").isNotNull() & (F.col("price") >= 0) & ~F.isnan("price"))
        .withColumn("_zero", (F.col("price") == 0).cast("long"))
    )
    sdf = segment(rows, target_rows=target_rows, rows_at_most=rows_at_most)
    w = sdf.window()
    local = sdf.df.select(
        "symbol",
        SEG,
        "timestamp",
        "_zero",
        F.row_number().over(w).alias("_rn"),
        F.sum("_zero").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_zn"),
    ).where(F.col("_zero") == 1)
    carry = segment_carry(sdf, {"_rows_before": (F.count(F.lit(1)), "sum"), "_zeros_before": (F.sum("_zero"), "sum")})
    local = join_carry(local, carry, "symbol", ["_rows_before", "_zeros_before"])
    island = (F.col("_rn") + F.coalesce(F.col("_rows_before"), F.lit(0))) - (
        F.col("_zn") + F.coalesce(F.col("_zeros_before"), F.lit(0))
    )
    return (
        local.groupBy("symbol", island.alias("_island"))
        .agg(
            F.min("timestamp").alias("halt_start"),
            F.max("timestamp").alias("halt_end"),
            F.count(F.lit(1)).alias("zero_ticks"),
        )
        .select("symbol", "halt_start", "halt_end", "zero_ticks")
    )


__all__ = ["symbol_lifecycle", "stale_symbols", "series_gaps", "halted_periods"]
