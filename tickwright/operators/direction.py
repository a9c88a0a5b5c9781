"""Next-move direction: predict whether a pair's next tick goes up from its recent changes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.arithmetic import pct_change
from tickwright.operators.series import CTX, DEFAULT_TARGET_ROWS, segment, with_context
from tickwright.session import new_work_path

LAGS = 3
TRAIN_SHARE = 0.8


def _compressed(change: Column) -> Column:
    """Sign and order of magnitude of a change, so that one extreme move does not set the scale of all others."""
    return F.signum(change) * F.log1p(F.abs(change))


def direction_examples(ticks: DataFrame, lags: int = LAGS, target_rows: int = DEFAULT_TARGET_ROWS,
                       rows_at_most: int | None = None) -> DataFrame:
    """One example per tick with ``lags`` earlier finite changes: features and whether it went up."""
    sdf = segment(ticks.select("symbol", "timestamp", "price"), target_rows=target_rows, rows_at_most=rows_at_most)
    w = sdf.window()
    rows = with_context(sdf, lags + 1, ["timestamp", "price"])
    changes = rows.select("*", pct_change("price", F.lag("price").over(w)).alias("price_change_pct"))
    earlier = [F.lag("price_change_pct", i).over(w).alias(f"chg_{i}") for i in range(1, lags + 1)]
    lagged = changes.select("symbol", "timestamp", "price", "price_change_pct", CTX, *earlier).where(~F.col(CTX))
    cols = ["price_change_pct"] + [f"chg_{i}" for i in range(1, lags + 1)]
    finite = F.lit(True)
    for c in cols:
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
    examples = lagged.where(finite & F.col("timestamp").isNotNull())
    return examples.withColumns({c: _compressed(F.col(c)) for c in cols[1:]}).withColumn(
        "label", (F.col("price_change_pct") > 0).cast("double")
    ).drop(CTX)


def next_move_predictions(ticks: DataFrame, lags: int = LAGS, train_share: float = TRAIN_SHARE,
                          rows_at_most: int | None = None) -> DataFrame:
    """Fit on the earlier ``train_share`` of the time span, predict every later tick.

    Returns held-out ticks with the predicted probability of an up move, the
    predicted and the actual direction. Features are standardised by the model.
    Examples are written once below the work folder, because fitting reads them
    several times.
    """
    spark = ticks.sparkSession
    path = new_work_path(spark, "direction-examples")
    found = direction_examples(ticks, lags, rows_at_most=rows_at_most)
    found.drop("price").write.parquet(path)
    examples = spark.read.schema(found.drop("price").schema).parquet(path)
    span = examples.select(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if span["lo"] is None:
        raise ValueError("no tick has enough history to learn from")
    cut = span["lo"] + int((span["hi"] - span["lo"]) * train_share)
    features = VectorAssembler(inputCols=[f"chg_{i}" for i in range(1, lags + 1)], outputCol="features")
    data = features.transform(examples)
    train = data.where(F.unix_micros("timestamp") <= F.lit(cut))
    held_out = data.where(F.unix_micros("timestamp") > F.lit(cut))
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(held_out)
    return scored.select(
        "symbol",
        "timestamp",
        "price_change_pct",
        vector_to_array("probability")[1].alias("probability_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
        (F.col("label") == 1.0).alias("went_up"),
    )
