"""Choosing one joined pair per sub-order.

Repeated messages and overlapping windows give a sub-order several pairs. In
a batch the first pair wins, in a fixed total order, so reruns agree. Over
longer spans a sub-order may be emitted again once its marker has expired.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lifetime of the marker that suppresses a sub-order's repeats, in seconds.
SUPPRESSION_SECONDS = 72 * 3600


def pair_order() -> Column:
    """Total order of the pairs of one sub-order: earliest completed pair first.

    By the later of the two event times, then the line's event time and
    offset, then the header's event time and offset.
    """
    return F.struct(
        F.greatest("header_ts", "detail_ts").alias("later_ts"),
        F.col("detail_ts"), F.col("detail_log_offset"),
        F.col("header_ts"), F.col("header_log_offset"),
    )


def first_pairs(pairs: DataFrame, key: str = "sub_order_id") -> DataFrame:
    """The first pair of each sub-order, all its columns, plus ``pairs``.

    ``min_by`` aggregates partially on the map side, so a sub-order with many
    pairs sends one row per map task through the shuffle.
    """
    cols = [c for c in pairs.columns if c != key]
    chosen = F.min_by(F.struct(*cols), pair_order())
    return (pairs.groupBy(key)
            .agg(chosen.alias("_first"), F.count(F.lit(1)).alias("pairs"))
            .select(key, "_first.*", "pairs"))


EMISSION_SCHEMA = T.StructType([
    T.StructField("sub_order_id", T.StringType()),
    T.StructField("emission", T.IntegerType()),
    T.StructField("header_log_offset", T.LongType()),
    T.StructField("detail_log_offset", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
])
LATER_SCHEMA = T.StructType(EMISSION_SCHEMA.fields[:-1] + [T.StructField("arrival_us", T.LongType())])


def _later_emissions(ttl_seconds: int):
    ttl_us = ttl_seconds * 1_000_000

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["arrival_us", "later_ts", "detail_ts", "detail_log_offset",
                               "header_ts", "header_log_offset"], kind="mergesort")
        last = int(pdf["first_arrival_us"].iloc[0])
        emission, out = 1, []
        for row in pdf.itertuples(index=False):
            if row.arrival_us >= last + ttl_us:
                emission += 1
                last = int(row.arrival_us)
                out.append((row.sub_order_id, emission, row.header_log_offset,
                            row.detail_log_offset, row.arrival_us))
        return pd.DataFrame(out, columns=[f.name for f in LATER_SCHEMA.fields])

    return fold


def ttl_emissions(pairs: DataFrame, ttl_seconds: int = SUPPRESSION_SECONDS) -> DataFrame:
    """Emitted pairs when a sub-order's marker lasts ``ttl_seconds`` of arrival time.

    A pair arrives when the later of its two records arrived. The marker is set
    at an emission and is not renewed by suppressed pairs. The first emission
    of every sub-order is one aggregate; only the rare pairs arriving a whole
    lifetime after it go through a per-sub-order fold, which sees just those
    pairs.
    """
    p = pairs.select(
        "sub_order_id", "header_log_offset", "detail_log_offset", "header_ts", "detail_ts",
        F.greatest("header_arrived_at", "detail_arrived_at").alias("arrival"),
    ).withColumn("later_ts", F.greatest("header_ts", "detail_ts"))
    order = F.struct("arrival", "later_ts", "detail_ts", "detail_log_offset", "header_ts", "header_log_offset")
    first = (p.groupBy("sub_order_id")
             .agg(F.min_by(F.struct("header_log_offset", "detail_log_offset", "arrival"), order).alias("f"))
             .select("sub_order_id", F.lit(1).alias("emission"), "f.header_log_offset",
                     "f.detail_log_offset", "f.arrival"))
    after = (p.join(first.select("sub_order_id", F.col("arrival").alias("first_arrival")), "sub_order_id")
             .filter(F.col("arrival") >= F.col("first_arrival") + F.make_interval(secs=F.lit(ttl_seconds)))
             .select("sub_order_id", "header_log_offset", "detail_log_offset",
                     F.unix_micros("arrival").alias("arrival_us"),
                     F.unix_micros("first_arrival").alias("first_arrival_us"),
                     F.unix_micros("later_ts").alias("later_ts"), F.unix_micros("detail_ts").alias("detail_ts"),
                     F.unix_micros("header_ts").alias("header_ts")))
    later = (after.groupBy("sub_order_id").applyInPandas(_later_emissions(ttl_seconds), LATER_SCHEMA)
             .select("sub_order_id", "emission", "header_log_offset", "detail_log_offset",
                     F.timestamp_micros("arrival_us").alias("arrival")))
    return first.unionByName(later)
