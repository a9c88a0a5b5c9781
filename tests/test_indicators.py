
from pyspark.sql import functions as F

from golden import PROCESSED, raw_frame, rounded
from tickwright.operators.clean import clean_ticks
from tickwright.operators.indicators import add_indicators
from tickwright.plans.etl import processed_rows
from tickwright.schema import PROCESSED_COLUMNS


def _rows(df):
    return sorted(rounded(tuple(r)) for r in df.collect())


def test_golden_series(spark):
    got = processed_rows(raw_frame(spark))
    assert got.columns == PROCESSED_COLUMNS
    assert _rows(got) == sorted(rounded(r) for r in PROCESSED)


def test_segments_match_one_window_per_symbol(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_ticks.parquet")
    clean = clean_ticks(raw)
    whole = add_indicators(clean)
    split = add_indicators(clean, target_rows=50)
    assert whole.exceptAll(split).count() == 0
    assert split.exceptAll(whole).count() == 0


def test_null_times_come_first_and_ties_order_by_price(spark):
    # Invented ticks: one without a time, and two at the same instant.
    rows = [
        ("XUSDT", "5", "2024-01-01 10:00:00"),
        ("XUSDT", "4", "2024-01-01 10:00:00"),
        ("XUSDT", "9", "not-a-time"),
    ]
    df = spark.createDataFrame(rows, "symbol string, price string, timestamp string")
    got = processed_rows(df).orderBy(F.col("timestamp").asc_nulls_first(), "price").collect()
    assert [r.price for r in got] == [9.0, 4.0, 5.0]
    assert got[0].previous_price is None and got[0].date is None
    assert got[1].previous_price == 9.0
    assert got[2].moving_avg == (9.0 + 4.0 + 5.0) / 3


def test_single_shuffle_for_both_windows(spark):
    plan = processed_rows(raw_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "Python" not in plan


def test_single_indicator_operators_agree_with_the_full_set(spark):
    from tickwright.operators.indicators import moving_average, previous_price

    clean = clean_ticks(raw_frame(spark))
    full = add_indicators(clean)
    ma = moving_average(clean)
    prev = previous_price(clean)
    assert ma.exceptAll(full.select("symbol", "timestamp", "price", "moving_avg")).count() == 0
    assert prev.exceptAll(full.select("symbol", "timestamp", "price", "previous_price")).count() == 0
