"""The paid-order splice as two streams.

The pairing stream decodes and filters both change logs as the batch job
does, watermarks them on event time with the allowed lateness, and joins them
on ``order_id`` with the sliding-window predicate and its explicit time range,
from which Spark evicts join state as the watermark advances. It appends the
pairs to a folder.

The lines stream publishes the first pair of every sub-order. What it has
published is the marker that suppresses repeats: each batch looks its
sub-orders up in the lines of the last 72 hours, stored in folders by day.
Lookups are joined from the store as it stands when the batch is published. A batch first
stores its lines and then sends them, so a batch that is run again sends the
same lines, once. One stream at a time writes a lines folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.exprs import wall_clock_text
from orderflow.operators import filters, joins, lookups, project
from orderflow.operators.dedup import SUPPRESSION_SECONDS, first_pairs
from orderflow.operators.eventtime import ALLOWED_LATENESS_SECONDS
from orderflow.session import materialize, state_partitions
from orderflow.sources import changelog
from orderflow.sources.sinks import batch_name, commit_folder, json_messages, make_folder, path_exists
from orderflow.streaming.sources import landed_files, started

PAIR_COLUMNS = (
    "header_log_offset", "detail_log_offset", "header_ts", "detail_ts", "arrival",
    "order_id", "consumer_id", "pay_time", "buyer_province", "buyer_city", "order_type", "es", "channel_id",
    "shop_id", "sub_order_id", "item_id", "barcode", "buy_count", "total_price", "minus_value", "bus_type",
    "store_code", "shop_type",
)
_PAIR_TYPES = {
    "header_log_offset": T.LongType(), "detail_log_offset": T.LongType(), "header_ts": T.TimestampType(),
    "detail_ts": T.TimestampType(), "arrival": T.TimestampType(), "buy_count": T.LongType(),
    "total_price": T.DecimalType(18, 2), "minus_value": T.DecimalType(18, 2),
}
_LINE_TYPES = {"buy_count": "bigint", "total_price": "decimal(18,2)", "deal_price": "decimal(18,2)"}
PUBLISHED_ROW = ", ".join([*[f"{c} {_LINE_TYPES.get(c, 'string')}" for c in project.PAID_ORDER_LINE_COLUMNS],
                           "published_at timestamp", "day date", "batch string"])
PAIR_SCHEMA = T.StructType([T.StructField(n, _PAIR_TYPES.get(n, T.StringType())) for n in PAIR_COLUMNS])


def watermarked_sides(header_landed: DataFrame, detail_landed: DataFrame,
                      lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> tuple[DataFrame, DataFrame]:
    headers = filters.paid_headers(changelog.usable(changelog.decode_header_changes(header_landed),
                                                    changelog.HEADER_COLUMNS))
    details = filters.paid_details(changelog.usable(changelog.decode_detail_changes(detail_landed),
                                                    changelog.DETAIL_COLUMNS))
    h, d = joins.join_sides(headers, details)
    delay = f"{lateness_seconds} seconds"
    return h.withWatermark("header_ts", delay), d.withWatermark("detail_ts", delay)


def pairs_stream(header_landed: DataFrame, detail_landed: DataFrame) -> DataFrame:
    """Joined pairs with their arrival: the later broker time of the two records."""
    h, d = watermarked_sides(header_landed, detail_landed)
    pairs = joins.join_renamed(h, d).withColumn("arrival", F.greatest("header_arrived_at", "detail_arrived_at"))
    return pairs.select(*PAIR_COLUMNS)


def lines_published(spark: SparkSession, lines_folder: str) -> DataFrame:
    """All published lines, with ``published_at`` and the day and batch of publishing."""
    make_folder(spark, lines_folder)
    return spark.read.schema(PUBLISHED_ROW).parquet(lines_folder)


def publish_lines(pairs: DataFrame, name: str, lookup_store: Callable[[], DataFrame], lines_folder: str, topic,
                  key: str = "order_id", ttl_seconds: int = SUPPRESSION_SECONDS) -> None:
    """Publish the lines of a batch of pairs, which all have the same ``published_at``.

    A sub-order published less than ``ttl_seconds`` before is left out; being
    left out does not prolong that. The others take their lookups from the
    store as it is now. ``name`` is the batch's own: run again, it sends the
    lines that it stored, and no others.
    """
    spark = pairs.sparkSession
    first = pairs.select("published_at", F.date_format("published_at", "yyyy-MM-dd").alias("day"),
                         (F.col("published_at") - F.make_interval(secs=F.lit(ttl_seconds))).alias("since")).first()
    if first is None:
        return
    folder = f"{lines_folder}/day={first.day}/batch={name}"
    if not path_exists(spark, folder):
        recent = lines_published(spark, lines_folder).filter(
            (F.col("day") >= F.lit(first.since).cast("date")) & (F.col("published_at") > F.lit(first.since)))
        new = first_pairs(pairs).join(recent.select("sub_order_id").distinct(), "sub_order_id", "left_anti")
        lines = lookups.enrich(materialize(new.withColumn("deal_price", project.deal_price())), lookup_store())
        written = lines.withColumn("json_create_time", wall_clock_text()).select(
            *project.PAID_ORDER_LINE_COLUMNS, "published_at")
        commit_folder(spark, written.write.parquet, folder, lines_folder)
    stored = lines_published(spark, lines_folder).filter((F.col("day") == first.day) & (F.col("batch") == name))
    topic.send(json_messages(stored, project.PAID_ORDER_LINE_COLUMNS, key), name)


def start_pairing(header_landed: DataFrame, detail_landed: DataFrame, pairs_folder: str, checkpoint: str,
                  partitions: int | None = None, **trigger) -> StreamingQuery:
    """Append joined pairs to ``pairs_folder`` (exactly once, through the file sink's log).

    ``partitions`` sets the join's state partitions on the first start.
    """
    writer = (pairs_stream(header_landed, detail_landed).writeStream.format("parquet")
              .outputMode("append").option("path", pairs_folder))
    with state_partitions(header_landed.sparkSession, partitions):
        return started(writer, checkpoint, **trigger)


def read_pairs(spark: SparkSession, pairs_folder: str, files_per_trigger: int | None = None) -> DataFrame:
    return landed_files(spark, pairs_folder, files_per_trigger, schema=PAIR_SCHEMA)


def start_lines(pairs: DataFrame, lookup_store: Callable[[], DataFrame], lines_folder: str, topic, checkpoint: str,
                key: str = "order_id", ttl_seconds: int = SUPPRESSION_SECONDS, **trigger) -> StreamingQuery:
    """Publish the lines of a pairs stream to ``topic``, with ``key`` as the messages' key.

    ``lookup_store`` returns the key-value store as it is when it is called,
    once for each batch.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_lines(batch, batch_name(checkpoint, batch_id), lookup_store, lines_folder, topic, key, ttl_seconds)

    # The time of a batch is part of its checkpoint, so a batch that is run again has the same.
    timed = pairs.withColumn("published_at", F.current_timestamp())
    return started(timed.writeStream.foreachBatch(publish), checkpoint, **trigger)


def start_change_quarantine(header_landed: DataFrame, detail_landed: DataFrame, folder: str, checkpoint: str,
                            **trigger) -> StreamingQuery:
    """Append unusable change messages, with a reason, to a quarantine folder."""
    rejects = (changelog.rejected(changelog.decode_header_changes(header_landed), "header")
               .unionByName(changelog.rejected(changelog.decode_detail_changes(detail_landed), "detail")))
    return started(rejects.writeStream.format("parquet").option("path", folder), checkpoint, **trigger)
