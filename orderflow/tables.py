"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed message topics, each with log_offset, log_partition, arrived_at, value.
HEADER_CHANGES = "header_changes"
DETAIL_CHANGES = "detail_changes"
PAID_LINE_FEED = "paid_line_feed"
# A second paid-line topic, sent by another job for the orders of the change logs.
ORDER_LINE_FEED = "order_line_feed"
# The key-value snapshot holding the lookup dimensions.
KV_SNAPSHOT = "kv_snapshot"
# The log of keyed-metric write calls.
METRIC_WRITES = "metric_writes"
# The stored hourly sales table.
HOUR_SALE_CURRENT = "hour_sale_current"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table, stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))
