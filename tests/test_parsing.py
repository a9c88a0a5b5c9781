import math

import pytest
from pyspark.sql import functions as F

from tickwright.operators.clean import clean_ticks, tick_counts
from tickwright.functions.parsing import has_quote, parse_price, parse_timestamp

PRICES = [
    ("abc", None),
    ("", None),
    ("null", None),
    ("1_000", None),
    ("1,234.50", None),
    ("12.5.1", None),
    ("1.5f", None),
    ("0x1p3", None),
    (None, None),
    ("1e-50", 0.0),
    ("0E-8", 0.0),
    ("Infinity", math.inf),
    ("-Infinity", -math.inf),
    ("1e50", math.inf),
    ("9" * 60 + ".0", math.inf),
    (" 1.5 ", 1.5),
    ("\t2.5\n", 2.5),
    ("16777217", 16777216.0),
    ("94123.45678901", 94123.453125),
    ("0.00000001", 9.99999993922529e-09),
    ("-1.00000000", -1.0),
]


def test_price_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICES], "p string")
    got = [r[0] for r in df.select(parse_price("p")).collect()]
    for (text, want), value in zip(PRICES, got):
        if want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want, rel=1e-12) or value == want, text
    nan = spark.createDataFrame([("NaN",)], "p string").select(parse_price("p")).first()[0]
    assert math.isnan(nan)


TIMES = [
    ("2025-06-11 04:00:17.123456+00:00", "2025-06-11 04:00:17.123456"),
    ("2025-06-11T04:00:17.123456Z", "2025-06-11 04:00:17.123456"),
    ("2025-06-11 04:00:17+02:00", "2025-06-11 02:00:17"),
    ("2025-06-11 04:00:17", "2025-06-11 04:00:17"),
    ("2025-06-11 04:00:17.5-01:30", "2025-06-11 05:30:17.5"),
    ("11/06/2025 04:00", None),
    ("not-a-time", None),
    ("2025-06-11", None),
    ("2025-02-30 01:00:00", None),
    ("2025-06-11 04:00:17.1234567Z", None),
    ("2025-06-11 04:00:17+00:00\n", None),
    (None, None),
]


def test_timestamp_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = df.select(F.date_format(parse_timestamp("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("v")).collect()
    for (text, want), row in zip(TIMES, got):
        if want is None:
            assert row.v is None, text
        else:
            assert row.v.rstrip("0").rstrip(".") == want.rstrip("0").rstrip("."), text


def test_quote_suffix(spark):
    symbols = ["AAAUSDT", "USDT", "USDTTRY", "AAABTC", "aaausdt", "SDT", "AAAUSDT ", None]
    df = spark.createDataFrame([(s,) for s in symbols], "s string")
    got = [r[0] for r in df.select(has_quote("s")).collect()]
    assert got == [True, True, False, False, False, False, False, False]


def test_utc_texts_ignore_the_session_zone(spark):
    import datetime as dt

    from tickwright.functions.timeparts import utc_minute_key, utc_text

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        t = dt.datetime(2025, 6, 11, 4, 0, 17, 123, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(t,)], "t timestamp").select(utc_minute_key("t").alias("k"), utc_text("t").alias("x")).first()
        assert row.k == "20250611T0400"
        assert row.x == "2025-06-11 04:00:17.000123+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_valid_ticks_parse_each_price_once_to_filter_and_once_to_keep(spark):
    raw = spark.createDataFrame([("AUSDT", p, None) for p in ("1.5", "0", "-1", "NaN", "Infinity", None)], "symbol string, price string, timestamp string")
    # The random filter keeps the plan from being worked out in advance.
    ticks = clean_ticks(raw.where("length(symbol) > rand()"))
    assert ticks._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract") == 2
    assert sorted(r.price for r in ticks.collect()) == [1.5, float("inf")]


def test_possible_ticks_are_counted_from_symbols_alone(spark):
    raw = spark.createDataFrame([("AUSDT", "1", None), ("AUSDT", "x", None), ("AEUR", "1", None)], "symbol string, price string, timestamp string")
    assert [tuple(r) for r in tick_counts(raw).collect()] == [("AUSDT", 2)]


def test_filters_on_the_time_do_not_parse_it_again(spark):
    raw = spark.createDataFrame([("AUSDT", "1.5", "2025-06-11 04:00:17Z"), ("AUSDT", "2.5", "no time")], "symbol string, price string, timestamp string")
    # The random filter keeps the plan from being worked out in advance.
    ticks = clean_ticks(raw.where("length(symbol) > rand()")).where("timestamp is not null")
    assert [r.price for r in ticks.collect()] == [1.5]
    plan = ticks._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and not any("RLIKE" in step for step in plan.splitlines() if "Filter" in step)
