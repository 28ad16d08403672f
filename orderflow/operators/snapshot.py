"""Current order tables from change logs.

Each change carries the whole row, so the state of a key is its latest change
in source commit order ``(es, log_offset)``; a DELETE as the latest change
removes the key. The stored tables keep that order and the deletes, so changes
can be merged in any pieces and in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.exprs import TOTAL_MONEY
from orderflow.sources.stored import DELETED, StoredTable

HEADER_ROW = ("order_id string, consumer_id string, pay_time string, buyer_province string, buyer_city string, "
              "order_type string, channel_id string, shop_id string, es bigint, modify_ts timestamp")
LINE_ROW = ("sub_order_id string, order_id string, sub_order_status string, original_sub_order_id string, "
            "item_id string, barcode string, buy_count bigint, total_price decimal(18,2), minus_value decimal(18,2), "
            "bus_type string, store_code string, shop_type string, es bigint, modify_ts timestamp")
COMMIT_ORDER = ("es", "log_offset")


def changed_table(spark: SparkSession, path: str, row: str, key: str, parts: int = 16) -> StoredTable:
    return StoredTable(spark, path, [key], f"{row}, log_offset bigint, {DELETED} boolean", COMMIT_ORDER, parts=parts)


def header_table(spark: SparkSession, path: str, parts: int = 16) -> StoredTable:
    """The stored order headers, by ``order_id``."""
    return changed_table(spark, path, HEADER_ROW, "order_id", parts)


def line_table(spark: SparkSession, path: str, parts: int = 16) -> StoredTable:
    """The stored order lines, by ``sub_order_id``."""
    return changed_table(spark, path, LINE_ROW, "sub_order_id", parts)


def changed_rows(changes: DataFrame) -> DataFrame:
    """Decoded changes as rows for these tables."""
    return changes.withColumns({"es": F.col("es").try_cast("bigint"), DELETED: F.col("tp") == "DELETE"})


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per order of either table, with its payment and the totals of its lines."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("buy_count").alias("units"), F.sum("total_price").alias("total_sale"))
    found = headers.select("order_id", "pay_time", F.lit(True).alias("has_header"))
    none = F.lit(0)
    return found.join(per_order, "order_id", "full").select(
        "order_id", F.coalesce("has_header", F.lit(False)).alias("has_header"), "pay_time",
        F.coalesce("lines", none).cast("long").alias("lines"), F.coalesce("units", none).cast("long").alias("units"),
        F.coalesce("total_sale", none).cast(TOTAL_MONEY).alias("total_sale"))
