"""Session settings the jobs rely on, and where jobs may write scratch tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar days and hours of ticks are UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage output write there, because every executor
    and the driver can reach it. A machine-local folder would not survive the
    loss of an executor, so there is no fallback: the setting must exist.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return value.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder below the shared work folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
