"""tickwright: a Spark-native engine for exchange ticker price time series.

Landed ticker snapshots become a clean, date-partitioned price table with
per-symbol indicators (moving average, previous price, percent change), and a
set of reports, dashboard datasets, data-quality checks and streaming jobs are
built on top of it, all as DataFrame / SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
