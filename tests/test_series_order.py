"""Series results do not depend on how rows are stored, repeated or split. All ticks are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tickwright.operators import analytics
from tickwright.operators.series import SEG, segment

TICKS = "symbol string, us long, price float"
YEAR_ONE, YEAR_9999 = -62_135_596_800_000_000, 253_402_300_799_000_000


def _ticks(spark, rows):
    return spark.createDataFrame(rows, TICKS).select("symbol", F.timestamp_micros("us").alias("timestamp"), "price")


@pytest.fixture(scope="module")
def repeated() -> list[tuple]:
    draw = random.Random(4)
    rows = [("AUSDT", i // 2 * 3_600_000_000, float(draw.randint(1, 999))) for i in range(400)]
    return rows + draw.sample(rows, 150) + [("BUSDT", i, 1.0 + i) for i in range(20)] + [("AUSDT", None, 5.0)]


def _rows(df) -> list[tuple]:
    exact = [F.unix_micros(c) if c == "timestamp" else F.round(c, 6) if t == "double" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(*exact).collect()), key=repr)


@pytest.mark.parametrize(
    "compute",
    [
        analytics.rolling_volatility,
        analytics.moving_average_crossovers,
        lambda t, **k: analytics.exponential_moving_average(t, periods=5, **k),
        lambda t, **k: analytics.exponential_moving_average(t, periods=500, **k),
    ],
    ids=["volatility", "crossovers", "short average", "long average"],
)
def test_order_and_splits_change_nothing(spark, repeated, compute):
    shuffled = random.Random(5).sample(repeated, len(repeated))
    whole = _rows(compute(_ticks(spark, repeated), target_rows=10**9))
    assert whole == _rows(compute(_ticks(spark, shuffled).repartition(5), target_rows=50))


def test_averages_pass_the_first_and_last_year(spark):
    rows = [("AUSDT", YEAR_ONE, 2.0), ("AUSDT", 0, 4.0), ("AUSDT", YEAR_9999, 8.0)]
    for target in (1, 10**9):
        found = analytics.exponential_moving_average(_ticks(spark, rows), periods=3, target_rows=target)
        assert _rows(found.select("timestamp", "ema")) == sorted([(YEAR_ONE, 2.0), (0, 3.0), (YEAR_9999, 5.5)], key=repr)


def test_a_stray_tick_leaves_segments_balanced(spark):
    rows = [("AUSDT", 1_700_000_000_000_000 + i, 1.0) for i in range(5_000)] + [("AUSDT", 5, 1.0), ("AUSDT", YEAR_9999, 1.0)]
    sizes = segment(_ticks(spark, rows), target_rows=500).df.groupBy("symbol", SEG).count().collect()
    assert max(r["count"] for r in sizes) <= 1_000 and len(sizes) >= 8
