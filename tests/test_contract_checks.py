"""Jobs without reference SQL, checked against brute force in Python or their error bounds."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwright.plans import queries as q


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_distinct_within_five_percent(spark, folder):
    p = q.processed(spark, folder).where(F.col("date").isNotNull())
    exact = {r.date: r.n for r in p.groupBy("date").agg(F.countDistinct("symbol").alias("n")).collect()}
    got = {r.date: r.symbols_approx for r in q.approx_distinct_symbols_daily(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_percentiles_within_rank_bound(spark, folder):
    p = q.processed(spark, folder)
    values = {}
    for r in p.select("symbol", "price_change_pct").collect():
        v = r.price_change_pct
        if v is not None and math.isfinite(v):
            values.setdefault(r.symbol, []).append(abs(v))
    got = {r.symbol: r for r in q.approx_change_percentiles(spark, folder).collect()}
    assert got.keys() == values.keys()
    for sym, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sym].changes == n
        for qq, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[sym][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_top_active_symbols(spark, folder):
    counts = Counter(r.symbol for r in q.clean(spark, folder).select("symbol").collect())
    total = sum(counts.values())
    got = {r.symbol: r.ticks_approx for r in q.approx_top_active_symbols(spark, folder).collect()}
    assert len(got) == min(10, len(counts))
    assert all(abs(got[s] - counts[s]) <= 0.001 * total for s in got)
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    assert all(s in got for s, c in counts.items() if c > kth + 0.002 * total)


def test_ema_matches_the_recurrence_in_series_order(spark, folder):
    import datetime as dt

    rows = q.processed(spark, folder).select("symbol", "timestamp", "price").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append((r.timestamp is not None, r.timestamp or dt.datetime.min, r.price))
    want = Counter()
    for sym, ticks in by_symbol.items():
        ema = None
        for _, ts, p in sorted(ticks):
            ema = p if ema is None else (1 / 3) * p + (1 - 1 / 3) * ema
            want[(sym, ts, p, float(f"{ema:.10g}"))] += 1
    got = Counter(
        (r.symbol, r.timestamp or dt.datetime.min, r.price, float(f"{r.ema:.10g}"))
        for r in q.exponential_moving_average(spark, folder).collect()
    )
    assert got == want
