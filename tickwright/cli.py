"""Command line for scheduled runs, e.g. ``spark-submit --py-files tickwright.zip tickwright/cli.py etl RAW OUT``.

Commands:

* ``etl RAW OUT [--quarantine Q]``: rebuild the processed table at OUT from every landed CSV
  below RAW, setting rejected rows aside at Q.
* ``hourly PAYLOADS RAW OUT``: land archived responses (Parquet at PAYLOADS) as snapshots
  below RAW, then rebuild OUT; one run at a time.
* ``refresh TABLE LANDED BATCH``: fold the landed CSV files below LANDED into TABLE; BATCH names
  them, so the same command again, after a failure too, applies them once.
* ``withdraw TABLE ARCHIVE FILE...`` and ``restore TABLE ARCHIVE FILE...``: take landed files out of
  TABLE or bring them back; ARCHIVE is the Parquet table of all landed rows.
* ``stream KIND LANDED OUT CHECKPOINT``: take up the landed CSV files not seen before and stop. KIND is
  ``ticks``, ``indicators``, ``candles``, ``latest`` or ``quarantine``.
* ``job NAME DATA_DIR OUT``: run a catalog job of :mod:`tickwright.plans.queries` over the
  archive tables in DATA_DIR and write its result as Parquet to OUT.

The session is the one spark-submit configures; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from tickwright.plans import incremental, queries
from tickwright.plans.etl import hourly_run, run_etl
from tickwright.session import use_utc
from tickwright.sources.raw import read_raw_csv
from tickwright.streaming import intake, state

STREAMS = {
    "ticks": intake.start_clean_ticks,
    "indicators": state.start_indicators,
    "candles": intake.start_hourly_candles,
    "latest": state.start_latest_prices,
    "quarantine": intake.start_quarantine,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwright")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="rebuild the processed table from landed CSV files")
    etl.add_argument("raw")
    etl.add_argument("out")
    etl.add_argument("--quarantine", help="where to set aside rejected rows with their reasons")
    hourly = sub.add_parser("hourly", help="land archived responses, then rebuild")
    hourly.add_argument("payloads")
    hourly.add_argument("raw")
    hourly.add_argument("out")
    refresh = sub.add_parser("refresh", help="fold newly landed files into the processed table")
    for name in ("table", "landed", "batch"):
        refresh.add_argument(name)
    for command in ("withdraw", "restore"):
        files = sub.add_parser(command, help=f"{command} landed files")
        files.add_argument("table")
        files.add_argument("archive")
        files.add_argument("files", nargs="+")
    stream = sub.add_parser("stream", help="take up newly landed files")
    stream.add_argument("kind", choices=sorted(STREAMS))
    for name in ("landed", "out", "checkpoint"):
        stream.add_argument(name)
    job = sub.add_parser("job", help="run a catalog job and write its result")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("out")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tickwright-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "etl":
        run_etl(spark, args.raw, args.out, quarantine_path=args.quarantine)
        return 0
    if args.command == "hourly":
        hourly_run(spark, spark.read.parquet(args.payloads), args.raw, args.out)
        return 0
    if args.command == "refresh":
        incremental.incremental_refresh(spark, args.table, read_raw_csv(spark, args.landed, with_file=True), args.batch)
        return 0
    if args.command in ("withdraw", "restore"):
        change = incremental.withdraw_landed_files if args.command == "withdraw" else incremental.restore_landed_files
        change(spark, args.table, spark.read.parquet(args.archive), args.files)
        return 0
    if args.command == "stream":
        query = STREAMS[args.kind](intake.landed_csv_stream(spark, args.landed), args.out, args.checkpoint)
        query.awaitTermination()
        return 0
    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name}")
    fn(spark, args.data_dir).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
