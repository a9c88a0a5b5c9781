"""Landed raw ticks: CSV snapshot folders, or an archive table of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.parsing import parse_timestamp
from tickwright.schema import RAW_CSV_SCHEMA


# How landed snapshots are written and read: a quote within text is doubled, and text may hold line breaks.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}

# No text is this, so that a reader takes only a missing field for NULL and "" for empty text.
MISSING = "\x01"


def tolerant_reader(spark: SparkSession):
    """A reader that carries on past corrupt files and files that vanish after listing."""
    return (
        spark.read.option("ignoreCorruptFiles", "true")
        .option("ignoreMissingFiles", "true")
    )


def read_raw_csv(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read every landed CSV below ``path`` as text (symbol, price, timestamp).

    Works for a flat folder and for ``snapshot=KEY`` subfolders alike: files are
    found recursively and folder names add no columns. Malformed rows keep NULL
    fields. A missing folder raises. ``with_file`` adds ``source_file`` (the
    file's path) and ``landed_at`` (its modification time).
    """
    df = (
        tolerant_reader(spark)
        .schema(RAW_CSV_SCHEMA)
        .options(**CSV_OPTIONS, nullValue=MISSING)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
    cols = [F.col("symbol"), F.col("price"), F.col("timestamp")]
    if with_file:
        cols = [
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        ] + cols
    return df.select(*cols)


def read_landed_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive of landed rows (source_file, landed_at, symbol, price, timestamp)."""
    return spark.read.parquet(path)


def type_raw(raw: DataFrame) -> DataFrame:
    """Landed text rows → (symbol, price text, timestamp instant), malformed times NULL."""
    return raw.select(
        F.col("symbol"),
        F.col("price"),
        parse_timestamp(F.col("timestamp")).alias("timestamp"),
    )
