"""Ready-to-run jobs over a folder of archive tables.

Each function takes a SparkSession and the folder holding ``raw_ticks.parquet``
(landed CSV rows: source_file, landed_at, symbol, price, timestamp as text),
``ticker_payloads.parquet`` and ``panel_requests.parquet``, and returns the
job's result as a DataFrame plan. Jobs that must write (the processed table,
landed snapshots, streams) write below ``spark.checkpoint.dir`` in a fresh
folder and return what they wrote, read back.

Dashboard jobs use the panel defaults below: the flagship pair and a fixed
week of the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import (
    analytics,
    anomaly,
    approx,
    direction,
    lifecycle,
    reports,
)
from tickwright.functions.timeparts import utc_date
from tickwright.operators.clean import clean_ticks as clean_rows
from tickwright.operators.clean import tick_counts
from tickwright.operators.indicators import add_indicators
from tickwright.plans.etl import hourly_run, processed_rows, rebuild
from tickwright.schema import PROCESSED_SCHEMA
from tickwright.session import new_work_path, use_utc
from tickwright.sources.raw import read_landed_table, read_raw_csv, type_raw

UTC = dt.timezone.utc

# Panel defaults: the flagship pair and one week of the feed.
FLAGSHIP = "QZVOUSDT"
PANEL_START = dt.datetime(2025, 2, 5, 0, 0, 0, tzinfo=UTC)
PANEL_END = dt.datetime(2025, 2, 11, 23, 59, 59, 999999, tzinfo=UTC)
ALERT_THRESHOLD_PCT = 5.0


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one archive table of ``data_dir`` in a UTC session."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of landed raw rows."""
    use_utc(spark)
    return read_landed_table(spark, f"{data_dir.rstrip('/')}/raw_ticks.parquet")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid USDT ticks of the landed archive, as a plan."""
    return clean_rows(landed(spark, data_dir))


def processed(spark: SparkSession, data_dir: str, rows_at_most: int | None = None) -> DataFrame:
    """Processed rows as a plan (not written)."""
    return processed_rows(landed(spark, data_dir), rows_at_most=rows_at_most)


def _rows_at_most(spark: SparkSession, data_dir: str) -> int:
    """Landed row count: an upper bound on valid ticks, read without reading a column."""
    return landed(spark, data_dir).count()


# --- sources and cleaning -------------------------------------------------


def read_raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row as (symbol, price text, parsed capture time), malformed times NULL."""
    return type_raw(landed(spark, data_dir))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid USDT ticks: quote filter, float price, and no missing, NaN, zero or negative prices."""
    return clean(spark, data_dir)


# --- reports ----------------------------------------------------------------


def symbol_stats_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: average price and largest moves up and down, for every symbol."""
    return reports.symbol_stats(processed(spark, data_dir))


def volatility_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: sample deviation of percent change within the panel week."""
    return reports.volatility(processed(spark, data_dir), PANEL_START, PANEL_END)


def dashboard_volatility_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility panel: the ten most volatile symbols within the panel week."""
    return reports.top_by_volatility(processed(spark, data_dir), PANEL_START, PANEL_END)


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max and min stat panels: the flagship's highest and lowest price in the panel week."""
    return reports.price_range(processed(spark, data_dir), FLAGSHIP, PANEL_START, PANEL_END)


def latest_price_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-price gauge: every symbol's newest price within the panel week."""
    return reports.latest_price(processed(spark, data_dir), PANEL_START, PANEL_END)


def dashboard_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary panel: the flagship's max, min and newest price in the panel week."""
    return reports.symbol_summary(processed(spark, data_dir), FLAGSHIP, PANEL_START, PANEL_END)


def dashboard_symbol_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's symbol variable: distinct symbols with a positive price."""
    return reports.distinct_symbols(processed(spark, data_dir))


def dashboard_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-series panel: the flagship's price and moving average in the panel week, in time order."""
    return reports.price_series(processed(spark, data_dir), FLAGSHIP, PANEL_START, PANEL_END)


def dashboard_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variation stat: per symbol, the newest tick's change and the first-to-last change in the panel week."""
    return reports.variation(processed(spark, data_dir), PANEL_START, PANEL_END)


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert list: processed ticks whose absolute change reaches the alert threshold."""
    return reports.price_alerts(processed(spark, data_dir), ALERT_THRESHOLD_PCT)


def preview_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick look at ten processed rows.

    The rows come from ten of the least active symbols that the first ticks
    name, so only their series are worked out. A feed that does not begin with
    ten symbols is processed whole.
    """
    ticks = clean(spark, data_dir)
    some = ticks.select("symbol").limit(10_000).groupBy("symbol").count().orderBy("count", "symbol").limit(10)
    names = [r["symbol"] for r in some.collect()]
    if len(names) == 10:
        ticks = ticks.where(F.col("symbol").isin(names))
    return reports.preview(add_indicators(ticks, rows_at_most=_rows_at_most(spark, data_dir)))


# --- candles and calendar statistics ---------------------------------------


# --- series analytics -------------------------------------------------------


def rolling_volatility_24(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every tick, the deviation of the symbol's last 24 changes."""
    bound = _rows_at_most(spark, data_dir)
    return analytics.rolling_volatility(clean(spark, data_dir), rows=24, rows_at_most=bound)


def rolling_24h_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every tick, the change from the symbol's last price at least 24 hours earlier."""
    bound = _rows_at_most(spark, data_dir)
    return analytics.rolling_24h_change(clean(spark, data_dir), rows_at_most=2 * bound, sizes=tick_counts(landed(spark, data_dir)))


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every tick, the symbol's 5-period exponential moving average."""
    bound = _rows_at_most(spark, data_dir)
    return analytics.exponential_moving_average(clean(spark, data_dir), periods=5, rows_at_most=bound, sizes=tick_counts(landed(spark, data_dir)))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where the price crosses its moving average, up or down."""
    bound = _rows_at_most(spark, data_dir)
    return analytics.moving_average_crossovers(clean(spark, data_dir), rows_at_most=bound)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the largest fall from a running peak."""
    bound = _rows_at_most(spark, data_dir)
    return analytics.max_drawdown(clean(spark, data_dir), rows_at_most=bound)


# --- lifecycle and quality --------------------------------------------------


def symbol_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: first and last tick, tick count and active days (listings and delistings)."""
    return lifecycle.symbol_lifecycle(clean(spark, data_dir))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose last tick is more than a day older than the feed's newest."""
    return lifecycle.stale_symbols(clean(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes longer than two hours in each symbol's series."""
    bound = _rows_at_most(spark, data_dir)
    sizes = tick_counts(landed(spark, data_dir))
    return lifecycle.series_gaps(processed(spark, data_dir, bound), min_gap_hours=2.0, rows_at_most=bound, sizes=sizes)


def halted_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of zero-price ticks per symbol, as the exchange quotes while halted."""
    return lifecycle.halted_periods(landed(spark, data_dir), rows_at_most=_rows_at_most(spark, data_dir))


# --- payloads and landing ---------------------------------------------------


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive of fetched ticker responses."""
    return _table(spark, data_dir, "ticker_payloads")


def hourly_collect_and_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly run: land the archived responses, then rebuild from all landed rows.

    The rebuild reads the new snapshot files from the landing folder together
    with the rows landed before, starts only after landing has finished, and
    holds a lock so that runs never overlap.
    """
    landing = new_work_path(spark, "landing")
    out = new_work_path(spark, "processed")
    earlier = landed(spark, data_dir)
    result = hourly_run(spark, payloads(spark, data_dir), landing, out, earlier=earlier)
    return result if result is not None else spark.createDataFrame([], PROCESSED_SCHEMA)


# --- sketches -----------------------------------------------------------------


def approx_distinct_symbols_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct symbols per UTC date."""
    return approx.approx_distinct_symbols_daily(processed(spark, data_dir))


def approx_change_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, approximate 50th, 90th and 99th percentiles of absolute change, for alert thresholds."""
    return approx.approx_change_percentiles(processed(spark, data_dir))


def approx_median_price_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC date, the approximate median price."""
    return approx.approx_median_price_daily(processed(spark, data_dir))


def approx_top_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with the most valid ticks, from one pass."""
    return approx.approx_top_active_symbols(clean(spark, data_dir), k=10)


# --- incremental upkeep --------------------------------------------------------

# Rows landed from this instant on are the new batch of the refresh job.
REFRESH_CUTOFF = dt.datetime(2025, 2, 10, 0, 0, 0, tzinfo=UTC)


def _landed_before(rows: DataFrame, days: int) -> dt.datetime | None:
    """The instant ``days`` before the newest landing, or None without a row."""
    newest = rows.select(F.max("landed_at")).first()[0]
    return None if newest is None else newest - dt.timedelta(days=days)


# --- answering logged panel requests ------------------------------------------


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of dashboard panel requests."""
    return _table(spark, data_dir, "panel_requests")


def price_jump_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose change lies outside the symbol's normal range."""
    return anomaly.price_jumps(processed(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of whether each symbol's next tick goes up."""
    bound = _rows_at_most(spark, data_dir)
    return direction.next_move_predictions(clean(spark, data_dir), rows_at_most=bound)
