"""Shaping joined pairs into order lines and feed lines into sales tuples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.exprs import MONEY, wall_clock_text

HEADER_LINE_FIELDS = (
    "order_id", "consumer_id", "pay_time", "buyer_province", "buyer_city", "order_type", "es",
    "channel_id", "shop_id",
)
DETAIL_LINE_FIELDS = (
    "sub_order_id", "item_id", "barcode", "buy_count", "total_price", "bus_type", "store_code", "shop_type",
)
LOOKUP_FIELDS = ("buyer", "dept_id", "dept_name", "buyer_group_name", "cid1", "brand_id")
PAID_ORDER_LINE_COLUMNS = (
    *HEADER_LINE_FIELDS, "sub_order_id", "item_id", "barcode", "buy_count", "total_price", "deal_price",
    "bus_type", "store_code", "shop_type", "json_create_time", *LOOKUP_FIELDS,
)


def deal_price(total_price: str = "total_price", minus_value: str = "minus_value"):
    """Price after the line's discount; a NULL discount is 0 and there is no floor."""
    return (F.col(total_price) - F.coalesce(F.col(minus_value), F.lit(0))).cast(MONEY)


def order_lines(pairs: DataFrame) -> DataFrame:
    """The 19-field order line of each pair, with the pair's two offsets."""
    return pairs.select(
        "header_log_offset", "detail_log_offset",
        *HEADER_LINE_FIELDS,
        "sub_order_id", "item_id", "barcode", "buy_count", "total_price",
        deal_price().alias("deal_price"),
        "bus_type", "store_code", "shop_type",
        wall_clock_text().alias("json_create_time"),
    )


def sales_tuples(lines: DataFrame) -> DataFrame:
    """What the hourly aggregate needs from each counted sales line."""
    return lines.select("log_offset", "arrived_at", "pay_hour", "total_price", "buy_count", "order_id")
