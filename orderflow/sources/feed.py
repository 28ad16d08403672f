"""Decoding the paid-line feed read by the hourly sales job.

Each message is one flat JSON object of string fields (numbers may be bare).
Only the fields the hourly job needs are declared; camel-case variants of
field names are other fields and are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.exprs import (
    MONEY,
    is_decimal_text,
    is_integer_text,
    pay_hour,
    quoted_fractions,
    strict_utc_time,
)
from orderflow.sources.changelog import parse_once

CORRUPT = "_corrupt_record"
FEED_FIELDS = ("order_id", "sub_order_id", "pay_time", "bus_type", "cid1", "total_price", "buy_count")
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}

PAID_LINE_COLUMNS = (
    "log_offset", "arrived_at", "order_id", "sub_order_id", "pay_time", "pay_hour",
    "bus_type", "cid1", "total_price", "buy_count",
)


def _parsed(landed: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Landed messages with their fields as text in the struct ``m``."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, CORRUPT)])
    return parse_once(landed.select("log_offset", "log_partition", "arrived_at", "value"),
                      F.from_json(quoted_fractions("value"), schema, JSON_OPTIONS))


def _reason() -> Column:
    """Why the parsed message ``m`` cannot be used; NULL if it can."""
    line = F.col("m")
    return (
        F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty message"))
        .when(line.isNull() | line[CORRUPT].isNotNull(), F.lit("malformed JSON"))
        .when(F.coalesce(line["order_id"], F.lit("")) == "", F.lit("order_id missing or empty"))
        .when(strict_utc_time(line["pay_time"]).isNull(), F.lit("pay_time not yyyy-MM-dd HH:mm:ss"))
        .when(~is_decimal_text(line["total_price"]), F.lit("total_price not a decimal number"))
        .when(~is_integer_text(line["buy_count"]), F.lit("buy_count not an integer"))
    )


def usable_texts(landed: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Usable messages as ``log_offset`` and a struct ``line`` with ``fields`` as they were sent."""
    return _parsed(landed, fields).filter(_reason().isNull()).select(
        "log_offset", F.struct(*[F.col(f"m.{f}").alias(f) for f in fields]).alias("line"))


def decode_paid_lines(landed: DataFrame) -> DataFrame:
    """Every landed feed message with its typed fields and ``reason``.

    ``reason`` is NULL for a usable line and names the failed rule otherwise.
    """
    line = F.col("m")
    return _parsed(landed, FEED_FIELDS).select(
        "log_offset", "log_partition", "arrived_at", "value",
        line["order_id"].alias("order_id"),
        line["sub_order_id"].alias("sub_order_id"),
        line["pay_time"].alias("pay_time"),
        pay_hour(line["pay_time"]).alias("pay_hour"),
        line["bus_type"].alias("bus_type"),
        line["cid1"].alias("cid1"),
        line["total_price"].try_cast(MONEY).alias("total_price"),
        line["buy_count"].try_cast("bigint").alias("buy_count"),
        _reason().alias("reason"),
    )


def paid_lines(decoded: DataFrame) -> DataFrame:
    """Usable feed lines, typed, without the raw text."""
    return decoded.filter(F.col("reason").isNull()).select(*PAID_LINE_COLUMNS)


def paid_line_rejects(decoded: DataFrame) -> DataFrame:
    """Quarantined feed messages, text unchanged."""
    return decoded.filter(F.col("reason").isNotNull()).select("log_offset", "value", "reason")
