"""Predicates that decide which changes and lines the jobs use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAID_HEADER_COLUMNS = (
    "log_offset", "arrived_at", "tp", "es", "order_id", "consumer_id", "pay_time",
    "buyer_province", "buyer_city", "order_type", "channel_id", "shop_id", "modify_ts",
)
PAID_DETAIL_COLUMNS = (
    "log_offset", "arrived_at", "tp", "es", "order_id", "sub_order_id", "item_id", "barcode",
    "buy_count", "total_price", "minus_value", "bus_type", "store_code", "shop_type", "modify_ts",
)


def is_paid_header() -> Column:
    """The order was just paid.

    Either an UPDATE whose old ``pay_time`` is present, non-NULL and empty
    (whatever the new value is), or an INSERT that arrives already paid.
    """
    old_pay_time = F.try_element_at(F.col("updata"), F.lit("pay_time"))
    payment = (F.col("tp") == "UPDATE") & F.coalesce(old_pay_time == "", F.lit(False))
    paid_insert = (F.col("tp") == "INSERT") & F.coalesce(F.col("pay_time") != "", F.lit(False))
    return payment | paid_insert


def is_paid_detail() -> Column:
    """The line just became paid (status ``4``) and is not split from another line.

    The old status is not compared; an UPDATE without ``updata`` never passes.
    """
    touched_status = F.coalesce(F.map_contains_key(F.col("updata"), F.lit("sub_order_status")), F.lit(False))
    return ((F.col("tp") == "UPDATE") & touched_status
            & F.coalesce(F.col("sub_order_status") == "4", F.lit(False))
            & F.coalesce(F.col("original_sub_order_id") == "", F.lit(False)))


def paid_headers(headers: DataFrame) -> DataFrame:
    return headers.filter(is_paid_header()).select(*PAID_HEADER_COLUMNS)


def paid_details(details: DataFrame) -> DataFrame:
    return details.filter(is_paid_detail()).select(*PAID_DETAIL_COLUMNS)


def is_counted_sale() -> Column:
    """Lines counted in hourly sales: business type 0 or 1, category not 293.

    A NULL category passes; a NULL business type fails.
    """
    return ~F.col("cid1").eqNullSafe("293") & F.coalesce(F.col("bus_type").isin("0", "1"), F.lit(False))


def counted_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(is_counted_sale())


def is_counted_sale_text(value: str | Column = "value") -> Column:
    """The raw-text form of the sales rule, on compact JSON with quoted values.

    Spacing, bare numbers and longer values sharing the prefix make it differ
    from the parsed rule.
    """
    v = F.col(value) if isinstance(value, str) else value
    keep = (~v.contains('"cid1":"293"')
            & (v.contains('"bus_type":"0"') | v.contains('"bus_type":"1"')))
    return F.coalesce(keep, F.lit(False))
