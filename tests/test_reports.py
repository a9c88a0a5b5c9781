import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import raw_frame
from tickwright.operators import analytics, reports
from tickwright.plans.etl import processed_rows


@pytest.fixture(scope="module")
def processed(spark):
    return processed_rows(raw_frame(spark)).cache()


def _by_symbol(df, col):
    return {r.symbol: r[col] for r in df.collect()}


def test_symbol_stats(processed):
    stats = reports.symbol_stats(processed)
    avg = _by_symbol(stats, "avg_price")
    assert avg["AAAUSDT"] == pytest.approx(98.3571, abs=1e-4)
    assert avg["BBBUSDT"] == pytest.approx(2.5)
    mx = _by_symbol(stats, "max_change")
    assert mx["AAAUSDT"] == pytest.approx(33.3333, abs=1e-4) and mx["CCCUSDT"] is None


def test_top_by_avg_price_orders_and_limits(processed):
    top = reports.top_by_avg_price(processed, k=2).collect()
    assert [r.symbol for r in top] == ["AAAUSDT", "BBBUSDT"]


def test_volatility_range_is_inclusive_and_after_indicators(processed):
    got = reports.volatility(processed, dt.datetime(2024, 1, 2, 1), dt.datetime(2024, 1, 2, 3)).collect()
    assert [(r.symbol, round(r.volatility, 4)) for r in got] == [("AAAUSDT", 41.9435)]
    whole = _by_symbol(reports.volatility(processed), "volatility")
    assert whole["AAAUSDT"] == pytest.approx(29.7474, abs=1e-4)
    assert whole["BBBUSDT"] is None


def test_summary_and_unknown_symbol(processed):
    row = reports.symbol_summary(processed, "AAAUSDT").first()
    assert (row.max_price, row.min_price, row.current_price) == (132.0, 66.0, 82.5)
    none = reports.symbol_summary(processed, "NOPEUSDT").collect()
    assert len(none) == 1 and none[0].max_price is None


def test_variation(processed):
    got = {r.symbol: r for r in reports.variation(processed).collect()}
    assert got["AAAUSDT"].last_change_pct == pytest.approx(25.0)
    assert got["AAAUSDT"].period_change_pct == pytest.approx(-17.5)
    assert got["CCCUSDT"].period_change_pct == 0.0 and got["CCCUSDT"].last_change_pct is None


def test_alerts_threshold(processed):
    got = sorted((r.symbol, r.timestamp.hour) for r in reports.price_alerts(processed, 50).collect())
    assert got == [("AAAUSDT", 3), ("BBBUSDT", 22)]
    with pytest.raises(ValueError):
        reports.price_alerts(processed, 0)


def test_drawdown_and_crossovers(processed):
    dd = {r.symbol: r for r in analytics.max_drawdown(processed).collect()}
    assert dd["AAAUSDT"].max_drawdown_pct == pytest.approx(50.0)
    assert dd["AAAUSDT"].peak_price == 132.0 and dd["AAAUSDT"].trough_price == 66.0
    split = analytics.max_drawdown(processed, target_rows=2)
    assert split.exceptAll(analytics.max_drawdown(processed)).count() == 0


def test_ema_recurrence(processed):
    got = sorted((r.timestamp, r.ema) for r in analytics.exponential_moving_average(processed).collect() if r.symbol == "AAAUSDT")
    prices = [100, 110, 99, 99, 132, 66, 82.5]
    ema, want = None, []
    for p in prices:
        ema = p if ema is None else p / 3 + (1 - 1 / 3) * ema
        want.append(ema)
    assert [e for _, e in got] == pytest.approx(want, rel=1e-12)
    split = analytics.exponential_moving_average(processed, target_rows=2).collect()
    assert sorted(r.ema for r in split if r.symbol == "AAAUSDT") == pytest.approx(sorted(want), rel=1e-12)


def test_rolling_24h_change_brute_force(spark, data_dir):
    p = processed_rows(spark.read.parquet(f"{data_dir}/sf0.001/raw_ticks.parquet"))
    got = analytics.rolling_24h_change(p, target_rows=100)
    timed = p.where(F.col("timestamp").isNotNull()).select("symbol", "timestamp", "price")
    a, b = timed.alias("a"), timed.alias("b")
    pairs = a.join(b, (F.col("a.symbol") == F.col("b.symbol")) & (F.col("b.timestamp") <= F.col("a.timestamp") - F.expr("INTERVAL 24 HOURS")), "left")
    ref = pairs.groupBy("a.symbol", "a.timestamp", "a.price").agg(F.max(F.struct("b.timestamp", "b.price")).alias("r"))
    want = ref.select("symbol", "timestamp", "price", F.col("r.price").alias("ref_price"))
    mine = got.select("symbol", "timestamp", "price", "ref_price").distinct()
    assert mine.exceptAll(want).count() == 0 and want.exceptAll(mine).count() == 0
    assert got.count() == timed.count()
