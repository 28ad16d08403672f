"""Decoding the order-header and order-line change logs.

Each message is an envelope ``{"tp", "es", "data", "updata"}``. It is parsed
once with a declared schema; every message either yields one typed row or is
quarantined with a reason, so a bad message never fails the job. Numbers may
come quoted or bare: all data fields are read as they are written and
validated before any cast. ``updata`` is a map so that an absent key and a JSON null stay
distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.exprs import (
    MONEY,
    is_decimal_text,
    is_integer_text,
    quoted_fractions,
    strict_utc_time,
)

CORRUPT = "_corrupt_record"

HEADER_FIELDS = (
    "order_id", "consumer_id", "pay_time", "modify_time", "buyer_province",
    "buyer_city", "order_type", "channel_id", "shop_id",
)
DETAIL_FIELDS = (
    "order_id", "sub_order_id", "sub_order_status", "original_sub_order_id",
    "modify_time", "item_id", "barcode", "buy_count", "total_price",
    "minus_value", "bus_type", "store_code", "shop_type",
)


def envelope_schema(data_fields: tuple[str, ...]) -> T.StructType:
    """The declared schema of a change message; unknown fields are ignored."""
    return T.StructType([
        T.StructField("tp", T.VariantType()),
        T.StructField("es", T.StringType()),
        T.StructField("data", T.StructType([T.StructField(f, T.StringType()) for f in data_fields])),
        T.StructField("updata", T.MapType(T.StringType(), T.StringType(), True)),
        T.StructField(CORRUPT, T.StringType()),
    ])


JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def parse_once(landed: DataFrame, parsed: Column, name: str = "m") -> DataFrame:
    """Add ``parsed`` (a ``from_json`` result) as a column, computed once per row.

    It is NULL where ``value`` is not exactly one JSON document.

    Filters on the parsed fields would otherwise be pushed below the
    projection with ``from_json`` substituted into every field reference, so
    each message would be parsed once per rule. A one-element ``explode`` is a
    generator, which filters on its output are not pushed through.
    """
    # Text after the object, or a second one, makes the array invalid or longer.
    single = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1
    return landed.select("*", F.explode(F.array(F.when(single, parsed))).alias(name))


def _decode(landed: DataFrame, data_fields: tuple[str, ...]) -> DataFrame:
    msg = F.from_json(quoted_fractions("value"), envelope_schema(data_fields), JSON_OPTIONS)
    return parse_once(landed.select("log_offset", "arrived_at", "value"), msg)


def _envelope_reason() -> Column:
    m = F.col("m")
    return (
        F.when(F.col("value").isNull() | (F.col("value") == ""), F.lit("empty message"))
        .when(m.isNull() | m[CORRUPT].isNotNull(), F.lit("malformed JSON"))
        .when(m["tp"].isNull() | F.is_variant_null(m["tp"]), F.lit("tp missing"))
        .when(F.schema_of_variant(m["tp"]) != "STRING", F.lit("tp not a string"))
        .when(m["data"].isNull(), F.lit("data missing"))
        .when(F.coalesce(m["data"]["order_id"], F.lit("")) == "", F.lit("order_id missing or empty"))
    )


def decode_header_changes(landed: DataFrame) -> DataFrame:
    """Every landed header message with its typed fields and ``reason``.

    ``reason`` is NULL for a usable message and names the failed rule otherwise.
    """
    d = _decode(landed, HEADER_FIELDS)
    modify_ts = strict_utc_time(F.col("m.data.modify_time"))
    reason = _envelope_reason().when(modify_ts.isNull(), F.lit("modify_time not yyyy-MM-dd HH:mm:ss"))
    return d.select(
        "log_offset", "arrived_at", "value",
        F.try_variant_get("m.tp", "$", "string").alias("tp"), F.col("m.es").alias("es"),
        *[F.col(f"m.data.{f}").alias(f) for f in HEADER_FIELDS],
        F.col("m.updata").alias("updata"),
        modify_ts.alias("modify_ts"),
        reason.alias("reason"),
    )


HEADER_COLUMNS = (
    "log_offset", "arrived_at", "tp", "es", *HEADER_FIELDS, "updata", "modify_ts",
)


def decode_detail_changes(landed: DataFrame) -> DataFrame:
    """Every landed order-line message with its typed fields and ``reason``."""
    d = _decode(landed, DETAIL_FIELDS)
    data = F.col("m.data")
    modify_ts = strict_utc_time(data["modify_time"])
    reason = (
        _envelope_reason()
        .when(F.coalesce(data["sub_order_id"], F.lit("")) == "", F.lit("sub_order_id missing or empty"))
        .when(modify_ts.isNull(), F.lit("modify_time not yyyy-MM-dd HH:mm:ss"))
        .when(~is_integer_text(data["buy_count"]), F.lit("buy_count not an integer"))
        .when(~is_decimal_text(data["total_price"]), F.lit("total_price not a decimal number"))
        .when(data["minus_value"].isNotNull() & ~is_decimal_text(data["minus_value"]),
              F.lit("minus_value not a decimal number"))
    )
    typed = {
        "buy_count": data["buy_count"].try_cast("bigint"),
        "total_price": data["total_price"].try_cast(MONEY),
        "minus_value": data["minus_value"].try_cast(MONEY),
    }
    return d.select(
        "log_offset", "arrived_at", "value",
        F.try_variant_get("m.tp", "$", "string").alias("tp"), F.col("m.es").alias("es"),
        *[typed.get(f, data[f]).alias(f) for f in DETAIL_FIELDS],
        F.col("m.updata").alias("updata"),
        modify_ts.alias("modify_ts"),
        reason.alias("reason"),
    )


DETAIL_COLUMNS = (
    "log_offset", "arrived_at", "tp", "es", *DETAIL_FIELDS, "updata", "modify_ts",
)


def usable(decoded: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The usable messages of a decoded log, without the raw text."""
    return decoded.filter(F.col("reason").isNull()).select(*columns)


def rejected(decoded: DataFrame, source: str) -> DataFrame:
    """The quarantined messages of a decoded log, text unchanged."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), "log_offset", "value", "reason")
