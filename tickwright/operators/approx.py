"""Sketch-based summaries: distinct counts, quantiles and heavy hitters in one pass.

They use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), so partial results combine map-side and a dominant symbol
costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% error
# bound sits five deviations out.
DISTINCT_RSD = 0.01

# Quantile accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols_daily(processed: DataFrame) -> DataFrame:
    """Estimated number of distinct symbols per UTC date."""
    return (
        processed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct("symbol", DISTINCT_RSD).cast("long").alias("symbols_approx"))
    )


def approx_change_percentiles(processed: DataFrame) -> DataFrame:
    """Per symbol: count, and approximate 50th, 90th and 99th percentiles of |percent change|."""
    chg = F.col("price_change_pct")
    finite = chg.isNotNull() & ~F.isnan(chg) & (F.abs(chg) != F.lit(float("inf")))
    q = F.percentile_approx(F.abs(chg), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        processed.where(finite)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("changes"), q.alias("_q"))
        .select("symbol", "changes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_median_price_daily(processed: DataFrame) -> DataFrame:
    """Per symbol and UTC date: exact tick count and approximate median price."""
    return (
        processed.where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.percentile_approx("price", 0.5, QUANTILE_ACCURACY).cast("float").alias("median_price"),
        )
    )


def approx_top_active_symbols(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the most valid ticks, from one pass over the feed.

    Counting per symbol with map-side combining is a single scan whose state is
    one counter per symbol, so the counts are exact; ties at the cut go by symbol.
    """
    return (
        clean.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("ticks_approx"))
        .orderBy(F.desc("ticks_approx"), F.asc("symbol"))
        .limit(k)
    )
