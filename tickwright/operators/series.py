"""Per-symbol series windows that stay balanced when one symbol dominates the feed.

A window partitioned by symbol alone sorts a symbol's whole history in one
task, and adaptive execution cannot split a window partition. A densely
polled pair can hold a large share of all rows, so series work here runs on
*segments*: each symbol with more than ``target_rows`` valid ticks is cut into
time slices of roughly ``target_rows`` rows, and every other symbol is one
segment. The window is then partitioned by (symbol, segment). Slices end at time
quantiles of the symbol's own ticks, so a stray tick decades away or a burst of
polling leaves no segment much larger than the others. Ticks of one instant stay
together.

Row-counted frames (moving average, previous price, rolling deviation) need
the last few rows of the preceding segments; :func:`with_context` copies them
in as context rows that feed the frame but are dropped from the output.
Running aggregates (peak so far, any infinity so far) take a per-segment
carry from :func:`segment_carry`, a prefix over the small table of segments.

Series order is timestamp ascending with NULL first, then price ascending.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
CTX = "_ctx"
HOT = "_hot"

# Segments of a split symbol aim at this many rows: enough to amortise the
# context rows, small enough for one task to sort in memory.
DEFAULT_TARGET_ROWS = 4_000_000

# The table of split symbols and their cuts is broadcast only up to this many
# cuts (8 bytes each) and joined normally above.
BROADCAST_CUTS_LIMIT = 2_000_000

# Up to this many split symbols are picked by name, which happens before the times of other symbols are parsed.
MOST_NAMES = 1_000

# A symbol is cut at most this often; the quantile sketch keeps a few entries per cut.
MOST_CUTS = 10_000

_NULL_TS_SEGMENT = -1


def series_order(ts: str = "timestamp", price: str | None = "price") -> list[Column]:
    order = [F.col(ts).asc_nulls_first()]
    return order + ([F.col(price).asc()] if price else [])


def reverse_series_order(ts: str = "timestamp", price: str | None = "price") -> list[Column]:
    order = [F.col(ts).desc_nulls_last()]
    return order + ([F.col(price).desc()] if price else [])


@dataclass
class Segmented:
    """Rows tagged with ``_seg`` and ``_hot``, and the table of split symbols."""

    df: DataFrame
    hot: DataFrame | None
    key: str
    ts: str
    price: str | None
    names: list | None = None

    def split_rows(self, df: DataFrame) -> DataFrame:
        """The rows of split symbols among tagged rows."""
        rows = df.where(F.col(HOT))
        return rows if self.names is None else rows.where(F.col(self.key).isin(self.names))

    def window(self) -> Window:
        return Window.partitionBy(self.key, SEG).orderBy(*series_order(self.ts, self.price))


def segment(
    df: DataFrame,
    key: str = "symbol",
    ts: str = "timestamp",
    price: str | None = "price",
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
    sizes: DataFrame | None = None,
) -> Segmented:
    """Tag rows with a segment of their symbol's series.

    One small aggregate finds the symbols above ``target_rows``, and a quantile
    sketch over those symbols alone finds where to cut them. Both are
    checkpointed to the shared checkpoint folder so the plan does not recompute
    them. Rows with a NULL time come first in a series, so for split symbols
    they form segment -1.

    ``rows_at_most`` is an upper bound on the input rows when one is known
    cheaply; at or below ``target_rows`` no symbol can need splitting, and the
    aggregate is skipped. ``sizes`` (key, count) gives upper bounds per symbol
    from a cheaper scan than that of ``df``.
    """
    unsplit = Segmented(df.withColumn(SEG, F.lit(0).cast("long")).withColumn(HOT, F.lit(False)), None, key, ts, price)
    if rows_at_most is not None and rows_at_most <= target_rows:
        return unsplit
    counts = df.groupBy(key).count() if sizes is None else sizes
    large = counts.where(F.col("count") > target_rows).checkpoint()
    n_large, most = large.agg(F.count(F.lit(1)), F.max("count")).first()
    if not n_large:
        return unsplit
    us = F.unix_micros(F.col(ts))
    n_cuts = min(MOST_CUTS, 2 * -(-most // target_rows))
    side = large.select(key)
    names = None
    if n_large <= MOST_NAMES:
        names = [r[0] for r in side.where(F.col(key).isNotNull()).collect()]
        rows = df.where(F.col(key).isin(names))
    else:
        rows = df.join(F.broadcast(side) if n_large <= BROADCAST_CUTS_LIMIT else side, key, "left_semi")
    probabilities = F.array(*[F.lit(i / n_cuts) for i in range(1, n_cuts)])
    found = rows.where(F.col(ts).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(us, probabilities, 20 * n_cuts).alias("_all")
    )
    # Of the common quantiles each symbol takes as many as it needs.
    pieces = F.least(F.ceil(F.col("_n") / F.lit(target_rows)), F.lit(n_cuts)).cast("int")
    own = F.when(
        pieces > 1,
        F.array_distinct(
            F.transform(F.sequence(F.lit(1), pieces - 1), lambda i: F.get("_all", F.floor(i * n_cuts / pieces).cast("int") - 1))
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    hot = found.select(key, own.alias("_cuts")).checkpoint()
    few = n_large * n_cuts <= BROADCAST_CUTS_LIMIT
    seg = F.when(F.col("_cuts").isNull(), 0).when(F.col(ts).isNull(), _NULL_TS_SEGMENT).otherwise(_cuts_up_to(us)).cast("long")
    tagged = df.join(F.broadcast(hot) if few else hot, key, "left")
    tagged = tagged.withColumn(SEG, seg).withColumn(HOT, F.col("_cuts").isNotNull()).drop("_cuts")
    return Segmented(tagged, hot.select(key), key, ts, price, names)


def _cuts_up_to(us: Column) -> Column:
    """How many of the sorted ``_cuts`` are at or before ``us``: first in strides of about their square root, then one by one."""
    cuts = F.col("_cuts")
    stride = F.greatest(F.ceil(F.sqrt(F.size(cuts))), F.lit(1)).cast("int")
    strides = F.size(F.filter(cuts, lambda c, i: ((i + 1) % stride == 0) & (c <= us)))
    return strides * stride + F.size(F.filter(F.slice(cuts, strides * stride + 1, stride), lambda c: c <= us))


def with_context(sdf: Segmented, rows: int, columns: Sequence[str]) -> DataFrame:
    """Rows of ``sdf`` plus, per segment of a split symbol, the ``rows`` rows before it.

    Context rows carry ``_ctx = true`` and only ``columns`` (plus key and
    segment); everything else is NULL. They precede the segment's own rows in
    series order because segments are time slices.
    """
    base = sdf.df.withColumn(CTX, F.lit(False))
    if sdf.hot is None or rows <= 0:
        return base
    key = sdf.key
    hot_rows = sdf.split_rows(base)
    last_first = Window.partitionBy(key, SEG).orderBy(*reverse_series_order(sdf.ts, sdf.price))
    tails = hot_rows.withColumn("_rn", F.row_number().over(last_first)).where(F.col("_rn") <= rows)
    along = Window.partitionBy(key).orderBy(F.col(SEG), *series_order(sdf.ts, sdf.price))
    tails = tails.select(
        key,
        SEG,
        F.lag(SEG).over(along).alias("_prev_seg"),
        F.collect_list(F.struct(*[F.col(c) for c in columns])).over(along.rowsBetween(-rows, -1)).alias("_c"),
    )
    firsts = tails.where(F.col("_prev_seg").isNull() | (F.col("_prev_seg") != F.col(SEG)))
    ctx = (
        firsts.select(key, SEG, F.explode("_c").alias("_r"))
        .select(key, SEG, *[F.col(f"_r.{c}").alias(c) for c in columns])
        .withColumn(CTX, F.lit(True))
        .withColumn(HOT, F.lit(True))
    )
    return base.unionByName(ctx, allowMissingColumns=True)


def segment_carry(sdf: Segmented, aggregates: dict[str, tuple[Column, str]]) -> DataFrame | None:
    """Per segment of a split symbol, running aggregates of all *earlier* segments.

    ``aggregates`` maps an output name to (per-segment aggregate, combiner),
    the combiner being ``max``, ``min`` or ``sum``. Returns (key, _seg, names…),
    or None when no symbol is split. The table has one row per segment.
    """
    if sdf.hot is None:
        return None
    combine = {"max": F.max, "min": F.min, "sum": F.sum}
    per_seg = sdf.split_rows(sdf.df).groupBy(sdf.key, SEG).agg(
        *[agg.alias(name) for name, (agg, _) in aggregates.items()]
    )
    before = Window.partitionBy(sdf.key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    return per_seg.select(
        sdf.key,
        SEG,
        *[combine[how](F.col(name)).over(before).alias(name) for name, (_, how) in aggregates.items()],
    )


def join_carry(rows: DataFrame, carry: DataFrame | None, key: str, names: Sequence[str]) -> DataFrame:
    """Attach each segment's carry (NULL for unsplit symbols and first segments)."""
    if carry is None:
        out = rows
        for n in names:
            out = out.withColumn(n, F.lit(None))
        return out
    return rows.join(carry, [key, SEG], "left")
