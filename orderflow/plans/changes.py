"""Batch jobs over the change logs: decoding, quarantine, filters, snapshots, event time.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame. Copies of a landed message share its offset and are
collapsed after the narrow projection, so the shuffle carries parsed columns
rather than raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.exprs import utc_hour_key
from orderflow.operators import eventtime, filters, snapshot
from orderflow.session import materialize, run_folder
from orderflow.sources import changelog, dimensions, landed, sinks
from orderflow.tables import DETAIL_CHANGES, HEADER_CHANGES, KV_SNAPSHOT, PAID_LINE_FEED, read_table


def decoded_headers(spark: SparkSession, base: str) -> DataFrame:
    return changelog.decode_header_changes(read_table(spark, base, HEADER_CHANGES))


def decoded_details(spark: SparkSession, base: str) -> DataFrame:
    return changelog.decode_detail_changes(read_table(spark, base, DETAIL_CHANGES))


def quarantine(rejects: DataFrame, job: str) -> str:
    """Write each rejected message once, below a fresh run folder of the job."""
    return sinks.write_quarantine(rejects.dropDuplicates(["source", "log_offset"]), run_folder(rejects.sparkSession, job))


def header_change_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed header changes, one per usable message; the others go to a quarantine table."""
    decoded = decoded_headers(spark, base)
    quarantine(changelog.rejected(decoded, "header"), "header_change_parse")
    return landed.distinct_messages(changelog.usable(decoded, changelog.HEADER_COLUMNS))


def detail_change_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed order-line changes, one per usable message; the others go to a quarantine table."""
    decoded = decoded_details(spark, base)
    quarantine(changelog.rejected(decoded, "detail"), "detail_change_parse")
    return landed.distinct_messages(changelog.usable(decoded, changelog.DETAIL_COLUMNS))


def change_log_rejects_frame(spark: SparkSession, base: str) -> DataFrame:
    rejects = (changelog.rejected(decoded_headers(spark, base), "header")
               .unionByName(changelog.rejected(decoded_details(spark, base), "detail")))
    return rejects.dropDuplicates(["source", "log_offset"])


def change_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Unusable change messages with a reason, written to a quarantine table."""
    folder = sinks.write_quarantine(change_log_rejects_frame(spark, base),
                                    run_folder(spark, "change_log_rejects"))
    return spark.read.parquet(folder)


def paid_header_rows(spark: SparkSession, base: str, by_order: bool = False) -> DataFrame:
    """Header changes meaning "just paid", one per offset.

    With ``by_order`` the rows are hash-partitioned on ``order_id`` first, so
    collapsing copies and the join on ``order_id`` share one shuffle.
    """
    rows = filters.paid_headers(changelog.usable(decoded_headers(spark, base), changelog.HEADER_COLUMNS))
    if by_order:
        return landed.distinct_messages(rows.repartition("order_id"), "order_id")
    return landed.distinct_messages(rows)


def paid_detail_rows(spark: SparkSession, base: str, by_order: bool = False) -> DataFrame:
    """Order-line changes meaning "just paid", one per offset."""
    rows = filters.paid_details(changelog.usable(decoded_details(spark, base), changelog.DETAIL_COLUMNS))
    if by_order:
        return landed.distinct_messages(rows.repartition("order_id"), "order_id")
    return landed.distinct_messages(rows)


def paid_order_filter(spark: SparkSession, base: str) -> DataFrame:
    return paid_header_rows(spark, base)


def paid_detail_filter(spark: SparkSession, base: str) -> DataFrame:
    return paid_detail_rows(spark, base)


def order_header_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log into a stored header table; returns the orders that it then holds."""
    table = snapshot.header_table(spark, f"{run_folder(spark, 'order_header_snapshot')}/headers")
    table.merge(snapshot.changed_rows(changelog.usable(decoded_headers(spark, base), changelog.HEADER_COLUMNS)), "all")
    return table.read().drop("log_offset")


def order_detail_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Merge the log into a stored line table; returns the lines that it then holds."""
    table = snapshot.line_table(spark, f"{run_folder(spark, 'order_detail_snapshot')}/lines")
    table.merge(snapshot.changed_rows(changelog.usable(decoded_details(spark, base), changelog.DETAIL_COLUMNS)), "all")
    return table.read().drop("log_offset")


def landed_copy_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each landed message once, with the number of stored copies."""
    return landed.landed_copy_counts({name: read_table(spark, base, name)
                                      for name in (HEADER_CHANGES, DETAIL_CHANGES, PAID_LINE_FEED)})


def dimension_split(spark: SparkSession, base: str) -> DataFrame:
    return dimensions.split_dimensions(read_table(spark, base, KV_SNAPSHOT))


def paid_event_records(spark: SparkSession, base: str) -> DataFrame:
    return eventtime.event_records(paid_header_rows(spark, base), paid_detail_rows(spark, base))


def change_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Paid change records with their event time and the log's progress before them.

    The decoded records are materialized once, since the blocked running
    maximum reads them twice.
    """
    return eventtime.with_progress(materialize(paid_event_records(spark, base))).select(
        "source", "log_offset", "order_id", "event_ts", "max_event_before")


def late_change_report(spark: SparkSession, base: str) -> DataFrame:
    """Paid change records that a stream with 30 minutes of lateness drops."""
    return eventtime.late_records(eventtime.with_progress(materialize(paid_event_records(spark, base))))


def sliding_window_assign(spark: SparkSession, base: str) -> DataFrame:
    """Paid change records in each 5 s window, sliding by 2 s, that holds them."""
    return eventtime.assign_windows(paid_event_records(spark, base)).select(
        "source", "log_offset", "order_id", "event_ts", "window_start", "window_end")


def order_payment_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per hour of payment: orders paid, how many were paid on insert, and seconds from insert to payment.

    One aggregate per order finds its first insert and its first "just paid"
    change (an INSERT before an UPDATE of the same second), then one per hour
    of that payment. Orders without a usable INSERT count as paid, but have no
    latency.
    """
    changes = changelog.usable(decoded_headers(spark, base), changelog.HEADER_COLUMNS)
    per_order = changes.groupBy("order_id").agg(
        F.min(F.when(F.col("tp") == "INSERT", F.col("modify_ts"))).alias("created_ts"),
        F.min(F.when(filters.is_paid_header(), F.struct("modify_ts", "tp"))).alias("paid"))
    paid = per_order.filter(F.col("paid").isNotNull()).select("created_ts", F.col("paid.modify_ts").alias("paid_ts"), "paid.tp")
    latency = F.unix_seconds("paid_ts") - F.unix_seconds("created_ts")
    return paid.groupBy(utc_hour_key("paid_ts").alias("pay_hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("tp") == "INSERT").alias("paid_on_insert"),
        F.avg(latency).alias("avg_latency_seconds"),
        F.max(latency).alias("max_latency_seconds"))


# Reference SQL (DuckDB) over the same tables, stating what the jobs return. ----------

# A landed message as a JSON object, or NULL when it is not one.
_AS_OBJECT = ("CASE WHEN json_valid(value) THEN CASE WHEN json_type(value::JSON) = 'OBJECT' "
              "THEN value::JSON END END")
_STRICT_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                "THEN try_strptime({c} || ' +0000', '%Y-%m-%d %H:%M:%S %z') END")
_ENVELOPE_BROKEN = ("j IS NULL OR coalesce(json_type(j->'$.data'), 'NULL') NOT IN ('OBJECT', 'NULL') "
                    "OR coalesce(json_type(j->'$.updata'), 'NULL') NOT IN ('OBJECT', 'NULL')")
_UPDATA = ("CASE WHEN json_type(j->'$.updata') = 'OBJECT' "
           "THEN json_transform(j->'$.updata', '\"MAP(VARCHAR, VARCHAR)\"') END")

HEADER_DECODED_SQL = f"""
SELECT log_offset, arrived_at, value, tp, es, order_id, consumer_id, pay_time, modify_time,
       buyer_province, buyer_city, order_type, channel_id, shop_id, updata, modify_ts,
       CASE WHEN value IS NULL OR value = '' THEN 'empty message'
            WHEN {_ENVELOPE_BROKEN} THEN 'malformed JSON'
            WHEN tp IS NULL THEN 'tp missing'
            WHEN json_type(j->'$.data') IS DISTINCT FROM 'OBJECT' THEN 'data missing'
            WHEN coalesce(order_id, '') = '' THEN 'order_id missing or empty'
            WHEN modify_ts IS NULL THEN 'modify_time not yyyy-MM-dd HH:mm:ss' END AS reason
FROM (
  SELECT *, j->>'$.tp' AS tp, j->>'$.es' AS es,
         j->'$.data'->>'order_id' AS order_id, j->'$.data'->>'consumer_id' AS consumer_id,
         j->'$.data'->>'pay_time' AS pay_time, j->'$.data'->>'modify_time' AS modify_time,
         j->'$.data'->>'buyer_province' AS buyer_province, j->'$.data'->>'buyer_city' AS buyer_city,
         j->'$.data'->>'order_type' AS order_type, j->'$.data'->>'channel_id' AS channel_id,
         j->'$.data'->>'shop_id' AS shop_id, {_UPDATA} AS updata,
         {_STRICT_TIME.format(c="(j->'$.data'->>'modify_time')")} AS modify_ts
  FROM (SELECT log_offset, arrived_at, value, {_AS_OBJECT} AS j FROM header_changes)
)
"""

DETAIL_DECODED_SQL = f"""
SELECT log_offset, arrived_at, value, tp, es, order_id, sub_order_id, sub_order_status, original_sub_order_id,
       modify_time, item_id, barcode,
       CASE WHEN int_ok THEN buy_count_text::BIGINT END AS buy_count,
       CASE WHEN price_ok THEN total_price_text::DECIMAL(18,2) END AS total_price,
       CASE WHEN minus_ok THEN minus_value_text::DECIMAL(18,2) END AS minus_value,
       bus_type, store_code, shop_type, updata, modify_ts,
       CASE WHEN value IS NULL OR value = '' THEN 'empty message'
            WHEN {_ENVELOPE_BROKEN} THEN 'malformed JSON'
            WHEN tp IS NULL THEN 'tp missing'
            WHEN json_type(j->'$.data') IS DISTINCT FROM 'OBJECT' THEN 'data missing'
            WHEN coalesce(order_id, '') = '' THEN 'order_id missing or empty'
            WHEN coalesce(sub_order_id, '') = '' THEN 'sub_order_id missing or empty'
            WHEN modify_ts IS NULL THEN 'modify_time not yyyy-MM-dd HH:mm:ss'
            WHEN NOT int_ok THEN 'buy_count not an integer'
            WHEN NOT price_ok THEN 'total_price not a decimal number'
            WHEN minus_value_text IS NOT NULL AND NOT minus_ok THEN 'minus_value not a decimal number' END AS reason
FROM (
  SELECT *,
         coalesce(regexp_full_match(buy_count_text, '[0-9]+')
                  AND try_cast(buy_count_text AS BIGINT) IS NOT NULL, false) AS int_ok,
         coalesce(regexp_full_match(total_price_text, '-?[0-9]+(\\.[0-9]+)?')
                  AND try_cast(total_price_text AS DECIMAL(18,2)) IS NOT NULL, false) AS price_ok,
         coalesce(regexp_full_match(minus_value_text, '-?[0-9]+(\\.[0-9]+)?')
                  AND try_cast(minus_value_text AS DECIMAL(18,2)) IS NOT NULL, false) AS minus_ok
  FROM (
    SELECT *, j->>'$.tp' AS tp, j->>'$.es' AS es,
           j->'$.data'->>'order_id' AS order_id, j->'$.data'->>'sub_order_id' AS sub_order_id,
           j->'$.data'->>'sub_order_status' AS sub_order_status,
           j->'$.data'->>'original_sub_order_id' AS original_sub_order_id,
           j->'$.data'->>'modify_time' AS modify_time, j->'$.data'->>'item_id' AS item_id,
           j->'$.data'->>'barcode' AS barcode, j->'$.data'->>'buy_count' AS buy_count_text,
           j->'$.data'->>'total_price' AS total_price_text, j->'$.data'->>'minus_value' AS minus_value_text,
           j->'$.data'->>'bus_type' AS bus_type, j->'$.data'->>'store_code' AS store_code,
           j->'$.data'->>'shop_type' AS shop_type, {_UPDATA} AS updata,
           {_STRICT_TIME.format(c="(j->'$.data'->>'modify_time')")} AS modify_ts
    FROM (SELECT log_offset, arrived_at, value, {_AS_OBJECT} AS j FROM detail_changes)
  )
)
"""

_HEADER_COLS = ("log_offset, arrived_at, tp, es, order_id, consumer_id, pay_time, modify_time, buyer_province, "
                "buyer_city, order_type, channel_id, shop_id, updata, modify_ts")
_DETAIL_COLS = ("log_offset, arrived_at, tp, es, order_id, sub_order_id, sub_order_status, original_sub_order_id, "
                "modify_time, item_id, barcode, buy_count, total_price, minus_value, bus_type, store_code, "
                "shop_type, updata, modify_ts")

HEADER_CHANGE_PARSE_SQL = f"""
SELECT DISTINCT ON (log_offset) {_HEADER_COLS} FROM ({HEADER_DECODED_SQL}) WHERE reason IS NULL
"""

DETAIL_CHANGE_PARSE_SQL = f"""
SELECT DISTINCT ON (log_offset) {_DETAIL_COLS} FROM ({DETAIL_DECODED_SQL}) WHERE reason IS NULL
"""

CHANGE_LOG_REJECTS_SQL = f"""
SELECT DISTINCT ON (source, log_offset) source, log_offset, value, reason FROM (
  SELECT 'header' AS source, log_offset, value, reason FROM ({HEADER_DECODED_SQL}) WHERE reason IS NOT NULL
  UNION ALL
  SELECT 'detail' AS source, log_offset, value, reason FROM ({DETAIL_DECODED_SQL}) WHERE reason IS NOT NULL
)
"""

PAID_ORDER_FILTER_SQL = f"""
SELECT log_offset, arrived_at, tp, es, order_id, consumer_id, pay_time, buyer_province, buyer_city, order_type,
       channel_id, shop_id, modify_ts
FROM ({HEADER_CHANGE_PARSE_SQL})
WHERE (tp = 'UPDATE' AND coalesce(updata['pay_time'] = '', false))
   OR (tp = 'INSERT' AND coalesce(pay_time <> '', false))
"""

PAID_DETAIL_FILTER_SQL = f"""
SELECT log_offset, arrived_at, tp, es, order_id, sub_order_id, item_id, barcode, buy_count, total_price,
       minus_value, bus_type, store_code, shop_type, modify_ts
FROM ({DETAIL_CHANGE_PARSE_SQL})
WHERE tp = 'UPDATE' AND coalesce(list_contains(map_keys(updata), 'sub_order_status'), false)
  AND coalesce(sub_order_status = '4', false) AND coalesce(original_sub_order_id = '', false)
"""

ORDER_HEADER_SNAPSHOT_SQL = f"""
SELECT order_id, consumer_id, pay_time, buyer_province, buyer_city, order_type, channel_id, shop_id,
       es_n AS es, modify_ts
FROM (
  SELECT *, try_cast(es AS BIGINT) AS es_n,
         row_number() OVER (PARTITION BY order_id ORDER BY try_cast(es AS BIGINT) DESC NULLS LAST,
                            log_offset DESC) AS rn
  FROM ({HEADER_CHANGE_PARSE_SQL})
) latest
WHERE rn = 1 AND tp <> 'DELETE'
"""

ORDER_DETAIL_SNAPSHOT_SQL = f"""
SELECT sub_order_id, order_id, sub_order_status, original_sub_order_id, item_id, barcode, buy_count,
       total_price, minus_value, bus_type, store_code, shop_type, es_n AS es, modify_ts
FROM (
  SELECT *, try_cast(es AS BIGINT) AS es_n,
         row_number() OVER (PARTITION BY sub_order_id ORDER BY try_cast(es AS BIGINT) DESC NULLS LAST,
                            log_offset DESC) AS rn
  FROM ({DETAIL_CHANGE_PARSE_SQL})
) latest
WHERE rn = 1 AND tp <> 'DELETE'
"""

LANDED_COPY_DEDUP_SQL = """
SELECT source, log_offset, any_value(arrived_at) AS arrived_at, any_value(value) AS value, count(*) AS copies
FROM (
  SELECT 'header_changes' AS source, log_offset, arrived_at, value FROM header_changes
  UNION ALL SELECT 'detail_changes', log_offset, arrived_at, value FROM detail_changes
  UNION ALL SELECT 'paid_line_feed', log_offset, arrived_at, value FROM paid_line_feed
)
GROUP BY source, log_offset
"""

DIMENSION_SPLIT_SQL = """
SELECT d.dimension, substr(k.key, length(d.prefix) + 1) AS id, k.value
FROM kv_snapshot k
JOIN (VALUES ('discount', 't_detail_expand_order'), ('buyer', 't_product_detail_new'),
             ('department', 'bas_dapt_buyer_relation'), ('category', 't_item_new'),
             ('brand', 't_item_bc')) AS d(dimension, prefix)
  ON starts_with(k.key, d.prefix)
"""

PAID_EVENT_RECORDS_SQL = f"""
SELECT 'header' AS source, log_offset, order_id, modify_ts AS event_ts FROM ({PAID_ORDER_FILTER_SQL})
UNION ALL
SELECT 'detail' AS source, log_offset, order_id, modify_ts AS event_ts FROM ({PAID_DETAIL_FILTER_SQL})
"""

CHANGE_EVENT_TIME_SQL = f"""
SELECT source, log_offset, order_id, event_ts,
       max(event_ts) OVER (PARTITION BY source ORDER BY log_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_event_before
FROM ({PAID_EVENT_RECORDS_SQL})
"""

LATE_CHANGE_REPORT_SQL = f"""
SELECT source, log_offset, event_ts, max_event_before,
       CAST(epoch(max_event_before) - epoch(event_ts) AS BIGINT) AS lag_seconds
FROM ({CHANGE_EVENT_TIME_SQL})
WHERE event_ts < max_event_before - INTERVAL 30 MINUTES
"""

SLIDING_WINDOW_ASSIGN_SQL = f"""
SELECT source, log_offset, order_id, event_ts, to_timestamp(s) AS window_start, to_timestamp(s + 5) AS window_end
FROM (
  SELECT r.*, s FROM ({PAID_EVENT_RECORDS_SQL}) r,
       generate_series(CAST(floor(epoch(event_ts) / 2) * 2 - 4 AS BIGINT),
                       CAST(floor(epoch(event_ts) / 2) * 2 AS BIGINT), 2) AS g(s)
)
WHERE s <= epoch(event_ts) AND epoch(event_ts) < s + 5
"""

ORDER_PAYMENT_LATENCY_SQL = f"""
WITH per_order AS (
  SELECT order_id,
         min(modify_ts) FILTER (WHERE tp = 'INSERT') AS created_ts,
         min(modify_ts) FILTER (WHERE (tp = 'UPDATE' AND coalesce(updata['pay_time'] = '', false))
                                   OR (tp = 'INSERT' AND coalesce(pay_time <> '', false))) AS paid_ts,
         min(modify_ts) FILTER (WHERE tp = 'INSERT' AND coalesce(pay_time <> '', false)) AS paid_insert_ts
  FROM ({HEADER_CHANGE_PARSE_SQL}) GROUP BY order_id
)
SELECT strftime(paid_ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS pay_hour, count(*) AS orders,
       count(*) FILTER (WHERE paid_ts = paid_insert_ts) AS paid_on_insert,
       avg(epoch(paid_ts) - epoch(created_ts)) AS avg_latency_seconds,
       CAST(max(epoch(paid_ts) - epoch(created_ts)) AS BIGINT) AS max_latency_seconds
FROM per_order WHERE paid_ts IS NOT NULL
GROUP BY 1
"""
