"""Valid USDT ticks: quote filter, text → float32 price, and price validity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.parsing import has_quote, parse_price, parse_timestamp, parsed_once, valid_price


def filter_quote(df: DataFrame, quote: str = "USDT") -> DataFrame:
    """Keep symbols ending in ``quote`` (case-sensitive, untrimmed)."""
    return df.where(has_quote("symbol", quote))


def cast_price(df: DataFrame) -> DataFrame:
    """Price text → 32-bit float; text that is not a number becomes NULL."""
    return df.withColumn("price", parse_price("price"))


def filter_valid_price(df: DataFrame) -> DataFrame:
    """Drop NULL, NaN, zero and negative prices; positive infinity stays."""
    return df.where(valid_price("price"))


def tick_counts(raw: DataFrame, quote: str = "USDT") -> DataFrame:
    """Per symbol of landed rows, how many valid ticks it has at most: (symbol, count), from a scan of one column."""
    return filter_quote(raw, quote).groupBy("symbol").count()


def clean_ticks(raw: DataFrame, quote: str = "USDT", timestamp_is_text: bool = True) -> DataFrame:
    """Landed rows → valid ticks (symbol, timestamp, price), repeats kept.

    ``raw`` carries ``symbol`` and ``price`` as text and ``timestamp`` as text
    (or already parsed when ``timestamp_is_text`` is false). A malformed time
    becomes NULL and the row stays.
    """
    ticks = raw.where(has_quote("symbol", quote)).select("symbol", "timestamp", parse_price("price").alias("price")).transform(filter_valid_price)
    if not timestamp_is_text:
        return ticks
    return ticks.select("symbol", parsed_once(timestamp=parse_timestamp("timestamp")), "price")


# Reference SQL (DuckDB dialect, over a view named raw_ticks) for the valid ticks.
# A text that DuckDB cannot hold as a float but that is a number (too large or
# too small) follows the float rules: infinity above the range, 0 below it.
CLEAN_TICKS_SQL = r"""
WITH parsed AS (
  SELECT symbol,
         CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN timestamp ELSE timestamp || 'Z' END AS TIMESTAMPTZ)
         END AS timestamp,
         NULLIF(regexp_extract(price, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|[+-]?NaN)\s*$', 1), '') AS txt
  FROM raw_ticks
  WHERE suffix(symbol, 'USDT')
), typed AS (
  SELECT symbol, timestamp,
         COALESCE(TRY_CAST(txt AS FLOAT),
                  CASE WHEN TRY_CAST(txt AS DOUBLE) > 1 THEN CAST('inf' AS FLOAT)
                       WHEN TRY_CAST(txt AS DOUBLE) < -1 THEN CAST('-inf' AS FLOAT)
                       WHEN TRY_CAST(txt AS DOUBLE) IS NOT NULL THEN CAST(0 AS FLOAT) END) AS price
  FROM parsed
)
SELECT symbol, timestamp, price FROM typed WHERE price > 0 AND NOT isnan(price)
"""
