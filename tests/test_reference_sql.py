"""Jobs against their DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from tickwright.plans import queries as q
from tickwright.plans.reference_sql import REFERENCE_SQL

TABLES = ["raw_ticks", "ticker_payloads", "panel_requests"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.8g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A session zone other than UTC shows that the statements do not depend on it.
    con.execute("SET TimeZone = 'America/New_York'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def compare(spark, folder: str, name: str):
    want = _rows(duck(folder).execute(REFERENCE_SQL[name]).fetchall())
    got = _rows(getattr(q, name)(spark, folder).collect())
    return got, want


# Jobs of the library catalog; statements for jobs driven from elsewhere are checked there.
LIBRARY_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(q, n))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_reference_sql(spark, data_dir, name):
    got, want = compare(spark, f"{data_dir}/sf0.001", name)
    assert got == want, (got - want, want - got)
