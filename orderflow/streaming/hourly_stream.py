"""The hourly sales job as a stream with idempotent upserts.

There is no window and no watermark: an hour never closes, and a line of any
age updates it. Every micro-batch writes its counted lines, in folders by pay
hour and batch, and then computes the hours it touched anew from the lines
stored for them. A message counts once, however often and however much later it is
landed again, and a replayed batch replaces its own folders. No hour's order
ids are held in memory, and a batch writes nothing but its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators import hourly
from orderflow.operators.filters import counted_sales
from orderflow.sources import feed
from orderflow.sources.sinks import batch_name
from orderflow.sources.stored import StoredTable
from orderflow.streaming.sources import started

LINE_ROW = ("log_partition int, log_offset bigint, order_id string, total_price decimal(18,2), buy_count bigint, "
            "pay_hour string, batch string")


def commit_hours(batch: DataFrame, name: str, lines_folder: str, hours: StoredTable, quarantine: str) -> None:
    """Quarantine, store the batch's lines, then merge the totals of the hours they belong to."""
    spark = batch.sparkSession
    decoded = feed.decode_paid_lines(batch).persist()
    feed.paid_line_rejects(decoded).write.mode("overwrite").parquet(f"{quarantine}/batch={name}")
    lines = counted_sales(decoded.filter("reason IS NULL")).select(
        "log_partition", "log_offset", "order_id", "total_price", "buy_count", "pay_hour", F.lit(name).alias("batch"))
    touched = [r[0] for r in lines.select("pay_hour").distinct().collect()]
    if touched:
        (lines.repartition("pay_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("pay_hour", "batch").parquet(lines_folder))
        stored = spark.read.schema(LINE_ROW).parquet(lines_folder).filter(F.col("pay_hour").isin(touched))
        hours.merge(hourly.hourly_sales(stored.dropDuplicates(["log_partition", "log_offset", "pay_hour"])), name)
    decoded.unpersist()


def start_hourly_sales(landed: DataFrame, hours: StoredTable, lines_folder: str, quarantine: str, checkpoint: str,
                       **trigger) -> StreamingQuery:
    """Start the stream; ``hours`` keeps the rows it already has for hours without new lines."""
    def commit(batch: DataFrame, batch_id: int) -> None:
        commit_hours(batch, batch_name(checkpoint, batch_id), lines_folder, hours, quarantine)

    return started(landed.writeStream.foreachBatch(commit), checkpoint, **trigger)
