"""A global shuffle of a table into shards of equal row counts, in two passes.

The first pass scatters rows by a seeded hash into buckets small enough for a
task's memory. The second shuffles each bucket (Fisher-Yates, Spark's
``shuffle``) and writes it. Buckets laid end to end are one random order of the
table; equal stretches of it are the shards, so their row counts differ by one
at most, and within a shard the slots run from 0 without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import run_folder

# Text in a bucket, in bytes, on average.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(df: DataFrame, shards: int, text_col: str = "text", key_cols: list[str] | None = None,
                        seed: int = 17, bucket_bytes: int = BUCKET_BYTES, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` as randomly ordered shards and return the written table.

    It has all columns of ``df`` and ``shard`` and ``slot``, which replace
    columns of these names. ``key_cols`` (default: all but the text) decide the
    bucket of a row. Nulls, repeated rows and empty texts are rows like any
    other; an empty table gives an empty one. Without a ``path`` a new folder
    of the shared checkpoint area is used.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    path = path or run_folder(spark, "shards")
    keys = [F.col(f"`{c}`") for c in (key_cols or [c for c in df.columns if c != text_col] or df.columns)]
    total = df.agg(F.count("*").alias("rows"), F.sum(F.octet_length(F.col(f"`{text_col}`"))).alias("bytes")).first()
    buckets = int((total["bytes"] or 0) // bucket_bytes) + 1
    place = F.xxhash64(F.lit(seed), *keys)
    scattered = df.select(F.struct(place.alias("place"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
                          .alias("record"), F.pmod(place, F.lit(buckets)).alias("bucket"))
    # One row per bucket: where it begins in the order of all rows.
    begins = scattered.groupBy("bucket").count().select("bucket", (F.sum("count").over(
        Window.orderBy("bucket")) - F.col("count")).alias("begin"))
    shuffled = (scattered.repartition(buckets, "bucket")
                .groupBy("bucket").agg(F.shuffle(F.sort_array(F.collect_list("record")), F.lit(seed)).alias("records"))
                .join(begins, "bucket")
                .select("begin", F.posexplode("records").alias("turn", "record")))
    order = F.col("begin") + F.col("turn")
    rows = max(total["rows"], 1)
    shard = F.expr(f"((begin + turn + 1) * {shards} - 1) div {rows}")
    (shuffled.select("record.row.*", shard.cast("int").alias("shard"), order.alias("slot"))
     .withColumn("slot", F.col("slot") - F.expr(f"(shard * {rows}L) div {shards}"))
     .write.partitionBy("shard").parquet(path))
    return spark.read.schema(df.withColumns({"slot": F.lit(0).cast("long"), "shard": F.lit(0)}).schema).parquet(path)
