"""Landed message topics.

A landed topic is a table of ``log_offset, log_partition, arrived_at, value``.
Producer retries are separate messages with new offsets and are kept; rows
landed twice share their offset and are identical, so they are collapsed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDED_COLUMNS = ("log_offset", "log_partition", "arrived_at", "value")


def distinct_messages(df: DataFrame, *extra_keys: str) -> DataFrame:
    """One row per offset.

    Copies of an offset are identical, so any of them will do. ``extra_keys``
    are columns that are functions of the message (such as ``order_id``):
    when the input is already hash-partitioned on them, grouping on
    ``(*extra_keys, log_offset)`` reuses that partitioning instead of adding a
    shuffle on ``log_offset``.
    """
    return df.dropDuplicates([*extra_keys, "log_offset"])


def landed_copy_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (source, log_offset) with the number of stored copies.

    ``tables`` maps a source name to its landed table. The aggregate is
    partial on the map side, so a heavily copied offset costs one row per
    map task in the shuffle.
    """
    parts = [
        t.groupBy("log_offset").agg(
            F.first("arrived_at").alias("arrived_at"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("copies"),
        ).select(F.lit(name).alias("source"), "log_offset", "arrived_at", "value", "copies")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
