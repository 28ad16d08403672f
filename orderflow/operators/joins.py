"""The sliding-window join of paid headers and paid lines.

Two records of one order meet when they share at least one event-time window
``[s, s + size)`` with ``s`` a multiple of ``slide``. For event seconds
``lo <= hi`` the number of shared windows has a closed form,

    shared = floor(lo / slide) - floor((hi - size) / slide),

so the join is an equi-join on ``order_id`` with a filter instead of a join on
replicated window rows. The explicit range ``|hi - lo| < size`` is kept beside
it: it is implied, but it lets a streaming join evict state by watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.operators.eventtime import SLIDE_SECONDS, WINDOW_SECONDS

HEADER_SIDE = {
    "log_offset": "header_log_offset", "arrived_at": "header_arrived_at", "modify_ts": "header_ts",
    "es": "es", "order_id": "order_id", "consumer_id": "consumer_id", "pay_time": "pay_time",
    "buyer_province": "buyer_province", "buyer_city": "buyer_city", "order_type": "order_type",
    "channel_id": "channel_id", "shop_id": "shop_id",
}
DETAIL_SIDE = {
    "log_offset": "detail_log_offset", "arrived_at": "detail_arrived_at", "modify_ts": "detail_ts",
    "order_id": "d_order_id", "sub_order_id": "sub_order_id", "item_id": "item_id", "barcode": "barcode",
    "buy_count": "buy_count", "total_price": "total_price", "minus_value": "minus_value",
    "bus_type": "bus_type", "store_code": "store_code", "shop_type": "shop_type",
}


def shared_windows(a_ts: Column, b_ts: Column, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> Column:
    """How many ``size``/``slide`` sliding windows hold both instants (0 when none)."""
    a, b = F.unix_seconds(a_ts), F.unix_seconds(b_ts)
    lo, hi = F.least(a, b), F.greatest(a, b)
    shared = F.floor(lo / F.lit(slide)) - F.floor((hi - F.lit(size)) / F.lit(slide))
    return F.greatest(shared, F.lit(0)).cast("int")


def join_sides(headers: DataFrame, details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename paid headers and paid lines to the pair's column names."""
    h = headers.select(*[F.col(k).alias(v) for k, v in HEADER_SIDE.items() if k in headers.columns])
    d = details.select(*[F.col(k).alias(v) for k, v in DETAIL_SIDE.items() if k in details.columns])
    return h, d


def window_join(headers: DataFrame, details: DataFrame, size: int = WINDOW_SECONDS,
                slide: int = SLIDE_SECONDS) -> DataFrame:
    """Every (header, line) pair of one order sharing a window, once per pair.

    All combinations count: two headers and three lines in one window give six
    pairs. ``shared_windows`` says how many windows the pair shares.
    """
    h, d = join_sides(headers, details)
    return join_renamed(h, d, size, slide)


def join_renamed(h: DataFrame, d: DataFrame, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> DataFrame:
    """:func:`window_join` over sides already renamed by :func:`join_sides`.

    Streams set their watermarks on ``header_ts`` and ``detail_ts`` in between.
    """
    shared = shared_windows(F.col("header_ts"), F.col("detail_ts"), size, slide)
    cond = [
        F.col("order_id") == F.col("d_order_id"),
        F.col("detail_ts") > F.col("header_ts") - F.expr(f"INTERVAL {size} SECONDS"),
        F.col("detail_ts") < F.col("header_ts") + F.expr(f"INTERVAL {size} SECONDS"),
        shared > 0,
    ]
    return h.join(d, cond, "inner").drop("d_order_id").withColumn("shared_windows", shared)


def pair_window_rows(pairs: DataFrame, slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per pair and per shared window, as a windowed co-group emits them."""
    lo = F.least(F.unix_seconds("header_ts"), F.unix_seconds("detail_ts"))
    last_start = F.floor(lo / F.lit(slide)) * F.lit(slide)
    starts = F.sequence(last_start - (F.col("shared_windows") - 1) * F.lit(slide), last_start, F.lit(slide))
    return pairs.select("*", F.explode(starts).alias("_start")).withColumn(
        "window_start", F.timestamp_seconds("_start")).drop("_start")


def gap_profile(headers: DataFrame, details: DataFrame, max_gap: int = 9, size: int = WINDOW_SECONDS,
                slide: int = SLIDE_SECONDS) -> DataFrame:
    """Per whole-second gap up to ``max_gap``: candidate pairs and window matches."""
    h, d = join_sides(headers.select("log_offset", "order_id", "modify_ts"),
                  details.select("log_offset", "order_id", "modify_ts"))
    gap = F.abs(F.unix_seconds("header_ts") - F.unix_seconds("detail_ts"))
    cond = [
        F.col("order_id") == F.col("d_order_id"),
        F.col("detail_ts") >= F.col("header_ts") - F.expr(f"INTERVAL {max_gap} SECONDS"),
        F.col("detail_ts") <= F.col("header_ts") + F.expr(f"INTERVAL {max_gap} SECONDS"),
    ]
    matched = shared_windows(F.col("header_ts"), F.col("detail_ts"), size, slide) > 0
    return (h.join(d, cond, "inner")
            .groupBy(gap.alias("gap_seconds"))
            .agg(F.count(F.lit(1)).alias("candidates"), F.count_if(matched).alias("matched")))
