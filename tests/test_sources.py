"""Landed CSV folders: layouts, corrupt files, missing folders, empty input and the CSV stream."""

import os
import tempfile
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tickwright.operators.clean import clean_ticks
from tickwright.sources.raw import read_raw_csv

# Invented snapshot files; the second lands under a snapshot=KEY folder.
FLAT = "symbol,price,timestamp\nAAAUSDT,100.0,2024-01-01 21:00:00+00:00\nAAABTC,0.002,2024-01-01 21:00:00+00:00\n"
KEYED = "symbol,price,timestamp\nAAAUSDT,110.0,2024-01-01T22:00:00Z\nAAAUSDT,abc,2024-01-01 23:00:00\nBBBUSDT,2,11/06/2025 04:00,extra\n"


def _landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/raw"
    os.makedirs(f"{root}/snapshot=20240101T2200")
    with open(f"{root}/tick_20240101T2100.csv", "w") as f:
        f.write(FLAT)
    with open(f"{root}/snapshot=20240101T2200/part-0.csv", "w") as f:
        f.write(KEYED)
    with open(f"{root}/broken.csv.gz", "wb") as f:
        f.write(b"this is not gzip")
    return root


def test_flat_and_keyed_folders_read_alike(spark):
    df = read_raw_csv(spark, _landing())
    assert df.columns == ["symbol", "price", "timestamp"]
    rows = sorted((r.symbol, r.price) for r in df.collect())
    assert rows == [("AAABTC", "0.002"), ("AAAUSDT", "100.0"), ("AAAUSDT", "110.0"), ("AAAUSDT", "abc"), ("BBBUSDT", "2")]


def test_missing_folder_is_an_error(spark):
    with pytest.raises(AnalysisException):
        read_raw_csv(spark, "/tmp/no-such-landing-folder-for-tests").collect()
