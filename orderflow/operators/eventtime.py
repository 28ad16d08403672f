"""Event time of change records, the log's progress, and sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.ordered import MAX, offset_block, with_running

# Length and slide of the event-time windows of the order splice, in seconds.
WINDOW_SECONDS = 5
SLIDE_SECONDS = 2
# Lateness the splice allows, in seconds.
ALLOWED_LATENESS_SECONDS = 30 * 60
# Offsets per block when scanning a log in offset order.
OFFSET_BLOCK = 1 << 16


def event_records(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Paid headers and paid lines as ``source, log_offset, order_id, event_ts``.

    The event time is the change's ``modify_ts``, not its pay time.
    """
    cols = ["log_offset", "order_id", F.col("modify_ts").alias("event_ts")]
    return (headers.select(F.lit("header").alias("source"), *cols)
            .unionByName(details.select(F.lit("detail").alias("source"), *cols)))


def with_progress(records: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``max_event_before``: the greatest event time earlier in the same log.

    This is what ascending timestamp assignment sees as the watermark before a
    record. Records must be unique on ``(source, log_offset)``.
    """
    return with_running(records, ["source"], offset_block("log_offset", block_size), ["log_offset"],
                        {"max_event_before": (F.col("event_ts"), MAX)}, include_current=False)


def late_records(progress: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Records that trail their log's progress by more than the allowed lateness."""
    lag = F.unix_seconds(F.col("max_event_before")) - F.unix_seconds(F.col("event_ts"))
    return (progress.filter(lag > F.lit(lateness_seconds))
            .select("source", "log_offset", "event_ts", "max_event_before", lag.alias("lag_seconds")))


def assign_windows(records: DataFrame, ts: str = "event_ts", size: int = WINDOW_SECONDS,
                   slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per record and sliding window ``[start, start + size)`` holding it.

    Window starts are multiples of ``slide`` since the epoch.
    """
    w = F.window(F.col(ts), f"{size} seconds", f"{slide} seconds")
    return records.select("*", w.alias("_w")).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")).drop("_w")
