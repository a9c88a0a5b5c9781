import datetime as dt

from pyspark.sql import functions as F

from tickwright.operators.direction import next_move_predictions
from tickwright.plans.etl import processed_rows


def test_learns_an_alternating_pattern_on_held_out_ticks(spark):
    # Invented series that alternates up and down: the previous change predicts the next.
    rows, price = [], 100.0
    for i in range(300):
        price *= 1.01 if i % 2 else 0.99
        rows.append(("ALTUSDT", f"{price:.8f}", (dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)).isoformat(sep=" ")))
    df = spark.createDataFrame(rows, "symbol string, price string, timestamp string")
    got = next_move_predictions(processed_rows(df))
    n = got.count()
    right = got.where(F.col("predicted_up") == F.col("went_up")).count()
    assert n > 30 and right / n > 0.95
    # Predictions read the examples that the model was fitted to; the series are not sorted again.
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()
