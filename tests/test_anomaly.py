import datetime as dt

from tickwright.operators.anomaly import price_jumps
from tickwright.plans.etl import processed_rows


def test_injected_jumps_are_found(spark):
    # Invented series: a gentle zig-zag with three injected spikes.
    rows = []
    price = 100.0
    spikes = {40, 90, 150}
    for i in range(200):
        if i in spikes:
            p = price * 1.8
        else:
            price = price * (1.002 if i % 2 else 0.998)
            p = price
        rows.append(("ZUSDT", f"{p:.8f}", (dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)).isoformat(sep=" ")))
    df = spark.createDataFrame(rows, "symbol string, price string, timestamp string")
    flagged = {r.timestamp for r in price_jumps(processed_rows(df)).collect()}
    spike_times = {dt.datetime(2025, 1, 1) + dt.timedelta(hours=i) for i in spikes}
    after = {t + dt.timedelta(hours=1) for t in spike_times}
    assert spike_times <= flagged
    assert flagged <= spike_times | after


def test_short_series_are_judged_too(spark):
    # Invented series: a long gentle one, a short one with a jump, and one whose only change is infinite.
    start = dt.datetime(2025, 1, 1)
    prices = {"LONGUSDT": [100 + i % 3 for i in range(60)], "SHORTUSDT": [1] * 6 + [1_000_000] * 5}
    rows = [(s, float(p), start + dt.timedelta(hours=i), 0.0) for s, own in prices.items() for i, p in enumerate(own)]
    rows = [(s, t, p, b, 100 * (p / b - 1)) for (s, p, t, _), (r, b, _, _) in zip(rows[1:], rows) if r == s]
    rows.append(("ZEROUSDT", start, 5.0, 0.0, float("inf")))
    columns = "symbol string, timestamp timestamp, price double, previous_price double, price_change_pct double"
    found = price_jumps(spark.createDataFrame(rows, columns)).collect()
    assert sorted((r.symbol, r.price) for r in found) == [("SHORTUSDT", 1_000_000.0), ("ZEROUSDT", 5.0)]
    alone = price_jumps(spark.createDataFrame(rows[-1:], columns)).collect()
    assert [(r.symbol, r.score) for r in alone] == [("ZEROUSDT", float("inf"))]


def test_ranges_are_sent_to_the_ticks(spark):
    # Invented ticks; a join by pair would bring all ticks of one pair into one task.
    rows = [("AUSDT", dt.datetime(2025, 1, 1, i), 2.0 + i, 1.0 + i, 10.0) for i in range(5)]
    ticks = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double, previous_price double, price_change_pct double")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = price_jumps(ticks)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
