"""A symbol holding a large share of all ticks is spread over many tasks, with unchanged results."""

import datetime as dt

from pyspark.sql import functions as F

from tickwright.functions.parsing import parsed_once
from tickwright.operators.indicators import add_indicators
from tickwright.operators.series import SEG, segment, with_context


def _feed(spark, hot_rows=60_000, cold_symbols=60, cold_rows=1_000):
    # Invented feed: one densely polled pair with half of all ticks, and many quiet pairs.
    t0 = dt.datetime(2025, 1, 1)
    hot = spark.range(hot_rows).select(
        F.lit("HOTUSDT").alias("symbol"),
        (F.lit(t0) + F.make_interval(secs=F.col("id").cast("int") * 7)).alias("timestamp"),
        (F.lit(100.0) + F.sin(F.col("id") / 50.0)).cast("float").alias("price"),
    )
    cold = spark.range(cold_symbols * cold_rows).select(
        F.concat(F.lit("C"), (F.col("id") % cold_symbols).cast("string"), F.lit("USDT")).alias("symbol"),
        (F.lit(t0) + F.make_interval(secs=(F.col("id") / cold_symbols).cast("int") * 3600)).alias("timestamp"),
        (F.lit(1.0) + (F.col("id") % 97) / 100.0).cast("float").alias("price"),
    )
    return hot.unionByName(cold)


def test_hot_symbol_segments_are_balanced(spark):
    feed = _feed(spark)
    sdf = segment(feed, target_rows=5_000)
    sizes = sdf.df.groupBy("symbol", SEG).count()
    hot = sizes.where(F.col("symbol") == "HOTUSDT")
    assert hot.count() >= 10
    assert hot.agg(F.max("count")).first()[0] <= 2 * 5_000
    rows = with_context(sdf, 4, ["timestamp", "price"])
    per_task = rows.repartition(16, "symbol", SEG).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_task < 0.25 * feed.count()


def test_hot_symbol_results_equal_one_window(spark):
    feed = _feed(spark, hot_rows=20_000, cold_symbols=10, cold_rows=500)
    split = add_indicators(feed, target_rows=3_000)
    whole = add_indicators(feed, target_rows=10**9)
    assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0


def test_other_symbols_times_are_not_parsed_to_cut_a_long_series(spark):
    # Invented ticks: one long series, and a short one whose time raises an error when it is worked out.
    rows = spark.range(40).select(F.when(F.col("id") < 39, "LONGUSDT").otherwise("SHORTUSDT").alias("symbol"), "id")
    bad = F.when(F.col("symbol") == "SHORTUSDT", F.raise_error(F.lit("parsed"))).otherwise(F.timestamp_seconds("id"))
    ticks = rows.select("symbol", parsed_once(timestamp=bad), F.lit(1.0).cast("float").alias("price"))
    sizes = spark.createDataFrame([("LONGUSDT", 39), ("SHORTUSDT", 1)], "symbol string, count long")
    cut = segment(ticks, target_rows=10, sizes=sizes)
    assert cut.split_rows(cut.df).select(SEG).distinct().count() == 4
