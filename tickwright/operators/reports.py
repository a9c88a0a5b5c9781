"""Reports and dashboard datasets over processed rows.

Every report filters after the indicators, so the first row inside a range
keeps its change from a row outside it. Time ranges are inclusive on both
ends; ``None`` means unbounded, and rows with a NULL time count only when both
bounds are ``None``. All groupings are plain aggregates with map-side partial
aggregation, so a dominant symbol never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.arithmetic import change_from
from tickwright.functions.predicates import date_bounds, in_time_range


def filter_time_range(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Rows with ``start <= timestamp <= end``; also bounds ``date`` so partitions prune."""
    cond = in_time_range("timestamp", start, end)
    if "date" in df.columns and (start is not None or end is not None):
        cond = date_bounds("date", start, end) & cond
    return df.where(cond)


def filter_symbol(df: DataFrame, symbol: str) -> DataFrame:
    """Exact symbol match: case and white space count. The value is bound, not spliced."""
    return df.where(F.col("symbol") == F.lit(symbol))


def newest(*fields: str) -> Column:
    """The newest row's fields: first by timestamp descending with NULL last, then price descending.

    A struct compares field by field with NULL lowest, so ``max`` picks it.
    """
    return F.max(F.struct(*[F.col(f) for f in fields]))


def oldest(*fields: str) -> Column:
    """The first row in series order: timestamp ascending with NULL first, then price."""
    return F.min(F.struct(*[F.col(f) for f in fields]))


def symbol_stats(processed: DataFrame) -> DataFrame:
    """Per symbol: mean price, and largest and smallest percent change (NaN counts largest)."""
    return processed.groupBy("symbol").agg(
        F.avg("price").alias("avg_price"),
        F.max("price_change_pct").alias("max_change"),
        F.min("price_change_pct").alias("min_change"),
    )


def top_by_avg_price(processed: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the highest average price, with their largest moves up and down."""
    return symbol_stats(processed).orderBy(F.desc("avg_price"), F.asc("symbol")).limit(k)


def volatility(processed: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Per symbol with a row in range: sample standard deviation of percent change.

    Not annualised; NULL with fewer than two changes; NaN when a change is NaN or infinite.
    """
    return (
        filter_time_range(processed, start, end)
        .groupBy("symbol")
        .agg(F.stddev_samp("price_change_pct").alias("volatility"))
    )


def top_by_volatility(
    processed: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None, k: int = 10
) -> DataFrame:
    """The k most volatile symbols in range; NULLs last, NaN highest, ties by symbol."""
    return (
        volatility(processed, start, end)
        .orderBy(F.col("volatility").desc_nulls_last(), F.asc("symbol"))
        .limit(k)
    )


def price_range(
    processed: DataFrame, symbol: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """One row: max and min price of ``symbol`` in range; NULLs when nothing matches."""
    rows = filter_time_range(filter_symbol(processed, symbol), start, end)
    return rows.agg(F.max("price").alias("max_price"), F.min("price").alias("min_price"))


def latest_price(processed: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Per symbol, the newest row in range: its timestamp and price."""
    return (
        filter_time_range(processed, start, end)
        .groupBy("symbol")
        .agg(newest("timestamp", "price").alias("_n"))
        .select("symbol", F.col("_n.timestamp").alias("timestamp"), F.col("_n.price").alias("price"))
    )


def symbol_summary(
    processed: DataFrame, symbol: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """One row for the summary panel: max, min and most recent price of ``symbol`` in range.

    A single scan replaces the panel's CTE and scalar subquery; no match gives NULLs.
    """
    rows = filter_time_range(filter_symbol(processed, symbol), start, end)
    return rows.agg(
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        newest("timestamp", "price")["price"].alias("current_price"),
    )


def price_series(
    processed: DataFrame, symbol: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """The time-series panel: timestamp, price and moving average of ``symbol``, in time order."""
    rows = filter_time_range(filter_symbol(processed, symbol), start, end)
    return rows.select("timestamp", "price", "moving_avg").orderBy(
        F.col("timestamp").asc_nulls_first(), F.col("price").asc()
    )


def last_in_series() -> Column:
    """The last row in series order with its change.

    Copies of one (timestamp, price) tie in series order; the later copy is the
    one whose previous price is its own price, so that breaks the tie.
    """
    return F.max(
        F.struct(
            F.col("timestamp"),
            F.col("price"),
            F.coalesce(F.col("previous_price") == F.col("price"), F.lit(False)).alias("_repeat"),
            F.col("price_change_pct"),
        )
    )


def variation(processed: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Per symbol in range: change of the newest tick, and change from first to last price.

    ``period_change_pct`` is 0 for a single row and follows IEEE rules otherwise.
    """
    g = (
        filter_time_range(processed, start, end)
        .groupBy("symbol")
        .agg(
            oldest("timestamp", "price")["price"].alias("_first"),
            last_in_series().alias("_last"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    return g.select(
        "symbol",
        F.col("_last.price_change_pct").alias("last_change_pct"),
        F.when(F.col("_n") == 1, F.lit(0.0))
        .otherwise(change_from(F.col("_last.price"), F.col("_first")))
        .alias("period_change_pct"),
    )


def price_alerts(processed: DataFrame, threshold_pct: float) -> DataFrame:
    """Rows whose absolute percent change reaches ``threshold_pct``.

    NULL changes never alert; NaN and infinite changes always do.
    """
    if threshold_pct is None or threshold_pct <= 0:
        raise ValueError("threshold_pct must be a positive number")
    chg = F.col("price_change_pct")
    return processed.where(chg.isNotNull() & ((F.abs(chg) >= F.lit(float(threshold_pct))) | F.isnan(chg)))


def distinct_symbols(processed: DataFrame) -> DataFrame:
    """Symbols with a positive price: the dashboard's variable list, unordered."""
    return processed.where(F.col("price") > 0).select("symbol").distinct()


def preview(processed: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows with all columns, for a quick look."""
    return processed.limit(n)


def processed_slice(
    processed: DataFrame,
    symbol: str | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Rows of one symbol (or all) in range; on a date-partitioned table only touched dates are read."""
    rows = processed if symbol is None else filter_symbol(processed, symbol)
    return filter_time_range(rows, start, end)


def rank_within(df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group of ``by`` in ``order``, numbered from 1."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# Reference SQL (DuckDB dialect) for per-symbol stats, given processed rows as a CTE named processed.
SYMBOL_STATS_SQL_BODY = """
SELECT symbol, AVG(CAST(price AS DOUBLE)) AS avg_price,
       MAX(price_change_pct) AS max_change, MIN(price_change_pct) AS min_change
FROM processed GROUP BY symbol
"""
