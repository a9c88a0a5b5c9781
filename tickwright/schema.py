"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A landed CSV snapshot holds text only; typing happens in the cleaning step.
RAW_CSV_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", StringType()),
        StructField("timestamp", StringType()),
    ]
)

# Raw ticks as read: text symbol and price, parsed capture instant.
RAW_TICKS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", StringType()),
        StructField("timestamp", TimestampType()),
    ]
)

CLEAN_TICKS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("price", FloatType()),
    ]
)

# The processed table, in stored column order; ``date`` is the partition column.
PROCESSED_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("price", FloatType()),
        StructField("moving_avg", DoubleType()),
        StructField("previous_price", FloatType()),
        StructField("price_change_pct", DoubleType()),
        StructField("date", DateType()),
    ]
)

PROCESSED_COLUMNS = [f.name for f in PROCESSED_SCHEMA.fields]
