"""The processed-table job: landed rows → valid ticks → indicators → a new version of the date-partitioned table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.parsing import has_quote
from tickwright.operators.clean import clean_ticks, tick_counts
from tickwright.operators.indicators import add_indicators
from tickwright.operators.quality import quarantine_bad_rows
from tickwright.operators.series import DEFAULT_TARGET_ROWS
from tickwright.plans.incremental import without_files
from tickwright.plans.lock import exclusive_run, table_lock
from tickwright.sources.payloads import land_ticker_snapshots
from tickwright.sources.processed import read_processed, write_processed
from tickwright.sources.raw import read_raw_csv
from tickwright.sources.versions import current_version

log = logging.getLogger(__name__)


def processed_rows(
    landed: DataFrame,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    rows_at_most: int | None = None,
) -> DataFrame:
    """The processed rows of landed text rows (symbol, price, timestamp), as a plan.

    The landed row count (a scan that reads no column, or ``rows_at_most`` when
    the caller already has it) bounds the valid ticks, so small inputs skip the
    search for symbols that need splitting. Larger ones look for them by the
    landed symbols alone, before any text is parsed.
    """
    bound = landed.count() if rows_at_most is None else rows_at_most
    sizes = tick_counts(landed)
    return add_indicators(clean_ticks(landed), periods=periods, target_rows=target_rows, rows_at_most=bound, sizes=sizes)


def rebuild(
    landed: DataFrame,
    out_path: str,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    quarantine_path: str | None = None,
) -> int | None:
    """Full rebuild of the processed table at ``out_path`` from landed text rows, under the table's lock.

    When there is no valid tick the write is not put in force, so the previous
    table stays. Rows
    of withdrawn files are left out. Rows the cleaning drops can be set aside at
    ``quarantine_path``. Returns the raw row count, or None when the table was
    left as it was.
    """
    with exclusive_run(landed.sparkSession, table_lock(out_path)):
        return rebuild_locked(landed, out_path, periods, target_rows, quarantine_path)


def rebuild_locked(
    landed: DataFrame,
    out_path: str,
    periods: int = 5,
    target_rows: int = DEFAULT_TARGET_ROWS,
    quarantine_path: str | None = None,
) -> int | None:
    """:func:`rebuild` for a run that holds the table's lock already."""
    version = current_version(landed.sparkSession, out_path)
    landed = without_files(landed, version.withdrawn if version else [])
    # One scan of one column tells the raw rows and how many ticks a symbol can have at most.
    sizes = landed.groupBy("symbol").count().checkpoint()
    raw_rows = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    ticks = clean_ticks(landed)
    processed = add_indicators(ticks, periods=periods, target_rows=target_rows, sizes=sizes.where(has_quote("symbol")))
    if write_processed(processed, out_path, keep_if_empty=True) is None:
        log.warning("no valid tick in the landed rows; the processed table is left as it was")
        return None
    log.info("processed table rebuilt from %s raw rows", raw_rows)
    if quarantine_path is not None and {"source_file", "landed_at"} <= set(landed.columns):
        quarantine_bad_rows(landed).write.mode("overwrite").parquet(quarantine_path)
    return raw_rows


def run_etl(
    spark: SparkSession,
    raw_path: str,
    out_path: str,
    periods: int = 5,
    quarantine_path: str | None = None,
) -> DataFrame | None:
    """The hourly job: read every landed CSV below ``raw_path`` and rebuild ``out_path``.

    Rows the cleaning drops, or keeps without a time, are set aside with their
    reason at ``quarantine_path`` when one is given. Returns the processed table
    as written, or None when the input had no valid tick.
    """
    landed = read_raw_csv(spark, raw_path, with_file=quarantine_path is not None)
    if rebuild(landed, out_path, periods=periods, quarantine_path=quarantine_path) is None:
        return None
    return read_processed(spark, out_path)


def hourly_run(spark: SparkSession, payloads: DataFrame, landing_path: str, out_path: str, earlier: DataFrame | None = None) -> DataFrame | None:
    """The hourly run: land archived responses as snapshots, then rebuild from every landed row.

    Landing finishes before the rebuild starts, the rebuild reads the landing
    folder (plus ``earlier`` landed rows kept elsewhere, if given), and the
    table's lock keeps runs from overlapping. Returns the processed table,
    or None when nothing valid was landed.
    """
    with exclusive_run(spark, table_lock(out_path)):
        land_ticker_snapshots(payloads, landing_path)
        landed = read_raw_csv(spark, landing_path)
        if earlier is not None:
            landed = earlier.select("symbol", "price", "timestamp").unionByName(landed)
        if rebuild_locked(landed, out_path) is None:
            return None
    return read_processed(spark, out_path)
