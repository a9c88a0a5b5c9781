"""Abnormal moves: each pair's normal range of percent change, and the ticks outside it.

A pair with too short a history for a range of its own is judged by the range of all pairs' changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tukey's far-out fences: beyond 3 interquartile ranges from the quartiles.
FENCE_IQRS = 3.0
# A pair needs this many finite changes before its own range is trusted.
MIN_CHANGES = 20
QUANTILE_ACCURACY = 10_000


def _finite(chg: Column) -> Column:
    return chg.isNotNull() & ~F.isnan(chg) & (F.abs(chg) != F.lit(float("inf")))


def change_ranges(processed: DataFrame, fence_iqrs: float = FENCE_IQRS, min_changes: int = MIN_CHANGES) -> DataFrame:
    """Per symbol with any percent change: its finite changes and the fences of normal moves.

    The fences come from the quartiles of the symbol's finite changes, or with
    fewer than ``min_changes`` of those from the quartiles over all symbols; they
    are NULL if no symbol has a finite change. Quartiles come from mergeable
    quantile sketches, so a dominant symbol is summarised map-side like any other.
    """
    chg = F.col("price_change_pct")
    finite = F.when(_finite(chg), chg)
    q = F.percentile_approx(finite, [0.25, 0.75], QUANTILE_ACCURACY)
    own = processed.where(chg.isNotNull()).groupBy("symbol").agg(F.count(finite).alias("changes"), q.alias("_own"))
    stats = own.crossJoin(F.broadcast(processed.agg(q.alias("_all"))))
    stats = stats.withColumn("_q", F.coalesce(F.when(F.col("changes") >= min_changes, F.col("_own")), F.col("_all")))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return stats.select(
        "symbol",
        "changes",
        (F.col("_q")[0] - F.lit(fence_iqrs) * iqr).alias("lower_fence"),
        (F.col("_q")[1] + F.lit(fence_iqrs) * iqr).alias("upper_fence"),
        iqr.alias("iqr"),
    )


def price_jumps(processed: DataFrame, fence_iqrs: float = FENCE_IQRS, min_changes: int = MIN_CHANGES) -> DataFrame:
    """Ticks whose percent change falls outside their pair's fences, or is NaN or infinite.

    ``score`` is the distance beyond the nearer fence in interquartile ranges
    (infinite for non-finite changes or a zero range). The ranges, one row per
    pair, are sent to the ticks, so that a dominant pair's ticks stay spread out.
    """
    ranges = change_ranges(processed, fence_iqrs, min_changes)
    chg = F.col("price_change_pct")
    beyond = F.greatest(F.col("lower_fence") - chg, chg - F.col("upper_fence"))
    non_finite = ~_finite(chg)
    score = F.when(non_finite | (F.col("iqr") == 0), F.lit(float("inf"))).otherwise(beyond / F.col("iqr"))
    return (
        processed.where(chg.isNotNull())
        .join(F.broadcast(ranges), "symbol", "left")
        .where(non_finite | (chg < F.col("lower_fence")) | (chg > F.col("upper_fence")))
        .select("symbol", "timestamp", "price", "previous_price", "price_change_pct", "lower_fence", "upper_fence", score.alias("score"))
    )
