"""The paid-order splice as batch jobs, and the reports built on its lines.

Paid headers and paid lines are joined on ``order_id`` in 5 s / 2 s sliding
event-time windows; the first pair of each sub-order is kept, priced after
discounts and enriched from five lookups. Both sides are hash-partitioned on
``order_id`` once: collapsing landed copies and the join reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.exprs import TOTAL_MONEY, strict_utc_time
from orderflow.operators import dedup, hourly, joins, lookups, project
from orderflow.operators.filters import is_counted_sale
from orderflow.plans.changes import (
    DIMENSION_SPLIT_SQL,
    PAID_DETAIL_FILTER_SQL,
    PAID_ORDER_FILTER_SQL,
    change_log_rejects_frame,
    paid_detail_rows,
    paid_header_rows,
)
from orderflow.session import materialize, run_folder
from orderflow.sources import sinks
from orderflow.tables import KV_SNAPSHOT, read_table

# Output partitions of the paid-order topic.
PAID_ORDER_TOPIC = "pay_order"


def joined_pairs(spark: SparkSession, base: str) -> DataFrame:
    headers = paid_header_rows(spark, base, by_order=True)
    details = paid_detail_rows(spark, base, by_order=True)
    return joins.window_join(headers, details)


def sliding_window_join(spark: SparkSession, base: str) -> DataFrame:
    """Paid header and paid line pairs of one order sharing a sliding window."""
    return joined_pairs(spark, base).select(
        "header_log_offset", "detail_log_offset", "order_id", "sub_order_id", "header_ts", "detail_ts",
        "shared_windows")


def sliding_window_pair_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each joined pair once per shared window."""
    return joins.pair_window_rows(joined_pairs(spark, base)).select(
        "header_log_offset", "detail_log_offset", "sub_order_id", "window_start")


def join_gap_profile(spark: SparkSession, base: str) -> DataFrame:
    """Candidate pairs and window matches per whole-second gap from 0 to 9."""
    return joins.gap_profile(paid_header_rows(spark, base, by_order=True),
                             paid_detail_rows(spark, base, by_order=True))


def order_line_project(spark: SparkSession, base: str) -> DataFrame:
    """The 19-field order line of every joined pair."""
    return project.order_lines(joined_pairs(spark, base))


def first_line_per_sub_order(spark: SparkSession, base: str) -> DataFrame:
    """The first pair of each sub-order and how many pairs it had."""
    return dedup.first_pairs(joined_pairs(spark, base)).select(
        "sub_order_id", "header_log_offset", "detail_log_offset", "pairs")


def sub_order_dedup_ttl(spark: SparkSession, base: str) -> DataFrame:
    """Emitted pairs when a sub-order's marker lasts 72 hours of arrival time.

    The narrow pairs are materialized once: the first emissions, the late
    pairs and the fold over them all read them.
    """
    pairs = joined_pairs(spark, base).select(
        "sub_order_id", "header_log_offset", "detail_log_offset", "header_ts", "detail_ts",
        "header_arrived_at", "detail_arrived_at")
    return dedup.ttl_emissions(materialize(pairs))


def first_lines(spark: SparkSession, base: str) -> DataFrame:
    """The order line of each sub-order's first pair, before the lookups."""
    return project.order_lines(dedup.first_pairs(joined_pairs(spark, base)))


def discount_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each first line's extra discount and its deal price after it."""
    kv = read_table(spark, base, KV_SNAPSHOT)
    return lookups.apply_discount(first_lines(spark, base), kv).select("sub_order_id", "discount", "deal_price")


def _paid_keys(spark: SparkSession, base: str, key: str) -> DataFrame:
    return paid_detail_rows(spark, base).select(key).filter(F.col(key).isNotNull()).distinct()


def buyer_lookup(spark: SparkSession, base: str) -> DataFrame:
    kv = read_table(spark, base, KV_SNAPSHOT)
    return lookups.buyer_of_barcode(_paid_keys(spark, base, "barcode"), kv)


def department_lookup(spark: SparkSession, base: str) -> DataFrame:
    kv = read_table(spark, base, KV_SNAPSHOT)
    buyers = buyer_lookup(spark, base).select("buyer").distinct()
    return lookups.department_of_buyer(buyers, kv).select("buyer", "dept_id", "dept_name", "buyer_group_name")


def category_lookup(spark: SparkSession, base: str) -> DataFrame:
    kv = read_table(spark, base, KV_SNAPSHOT)
    return lookups.category_of_item(_paid_keys(spark, base, "item_id"), kv)


def brand_lookup(spark: SparkSession, base: str) -> DataFrame:
    kv = read_table(spark, base, KV_SNAPSHOT)
    return lookups.brand_of_item(_paid_keys(spark, base, "item_id"), kv)


def enriched_lines(spark: SparkSession, base: str, keep_flags: bool = False) -> DataFrame:
    """First lines after all lookups; the lines are materialized once since the lookups read them twice."""
    kv = read_table(spark, base, KV_SNAPSHOT)
    return lookups.enrich(materialize(first_lines(spark, base)), kv, keep_flags)


def paid_order_lines_frame(spark: SparkSession, base: str) -> DataFrame:
    """The enriched paid-order lines, one per sub-order, without writing anything."""
    return enriched_lines(spark, base).select(*project.PAID_ORDER_LINE_COLUMNS)


def paid_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """The splice job: quarantine, lines table, published messages.

    Writes the rejects, the lines and their JSON messages under a fresh run
    folder and returns the written lines.
    """
    out = run_folder(spark, "paid_order_lines")
    sinks.write_quarantine(change_log_rejects_frame(spark, base), f"{out}/rejects")
    paid_order_lines_frame(spark, base).write.mode("errorifexists").parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    messages = sinks.json_messages(lines, project.PAID_ORDER_LINE_COLUMNS, "order_id")
    sinks.FolderTopic(spark, out, PAID_ORDER_TOPIC).send(messages, "all")
    return lines


def paid_line_json_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish every paid-order line and return the messages that the topic then holds."""
    topic = sinks.FolderTopic(spark, run_folder(spark, "paid_line_json_publish"), PAID_ORDER_TOPIC)
    topic.send(sinks.json_messages(paid_order_lines_frame(spark, base), project.PAID_ORDER_LINE_COLUMNS, "order_id"), "all")
    return topic.read().select(F.get_json_object("value", "$.sub_order_id").alias("sub_order_id"), "value")


def partition_of(key: str, partitions: int = sinks.TOPIC_PARTITIONS):
    """The output partition of a key: the one that ``repartition(partitions, key)`` publishes it to."""
    return F.pmod(F.hash(F.col(key)), F.lit(partitions)).cast("int")


def keyed_partition_assign(spark: SparkSession, base: str) -> DataFrame:
    return paid_order_lines_frame(spark, base).select(
        "sub_order_id", "order_id", partition_of("order_id").alias("partition_id"))


def unmatched_paid_lines(spark: SparkSession, base: str) -> DataFrame:
    """Paid lines that never paired with a paid header."""
    details = materialize(paid_detail_rows(spark, base, by_order=True).select(
        "log_offset", "order_id", "sub_order_id", "modify_ts"))
    headers = materialize(paid_header_rows(spark, base, by_order=True).select("log_offset", "order_id", "modify_ts"))
    paired = joins.window_join(headers, details).select("sub_order_id").distinct()
    per_sub = details.groupBy("sub_order_id").agg(
        F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias("detail_records"))
    header_orders = headers.select(F.col("order_id").alias("h_order_id")).distinct()
    return (per_sub.join(paired, "sub_order_id", "left_anti")
            .join(header_orders, F.col("order_id") == F.col("h_order_id"), "left")
            .select("sub_order_id", "order_id", "detail_records",
                    F.col("h_order_id").isNotNull().alias("has_paid_header")))


def _with_hour(lines: DataFrame) -> DataFrame:
    valid = strict_utc_time("pay_time").isNotNull()
    return lines.filter(valid).withColumn(
        "pay_hour", F.translate(F.substring("pay_time", 1, 13), "- ", ""))


def _breakdown(lines: DataFrame, keys: list[str]) -> DataFrame:
    return _with_hour(lines).groupBy("pay_hour", *keys).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").cast(TOTAL_MONEY).alias("total_sale"),
        F.sum("deal_price").cast(TOTAL_MONEY).alias("deal_sale"),
        F.sum("buy_count").alias("units"))


def hourly_sales_by_category(spark: SparkSession, base: str) -> DataFrame:
    return _breakdown(paid_order_lines_frame(spark, base), ["cid1"])


def department_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    return _breakdown(paid_order_lines_frame(spark, base), ["dept_id", "dept_name"])


def brand_distinct_buyers_approx(spark: SparkSession, base: str) -> DataFrame:
    return paid_order_lines_frame(spark, base).groupBy("brand_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("consumer_id", 14)).cast("double").alias("approx_buyers"),
        F.count(F.lit(1)).alias("lines"))


def changelog_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Hourly sales from the splice job's own lines instead of the feed."""
    lines = _with_hour(paid_order_lines_frame(spark, base)).filter(is_counted_sale())
    return hourly.hourly_sales(lines).select(*hourly.HOUR_SALE_COLUMNS)


def lookup_miss_counts(spark: SparkSession, base: str) -> DataFrame:
    return lookups.miss_counts(enriched_lines(spark, base, keep_flags=True))



def shop_hourly_sales(spark: SparkSession, base: str) -> DataFrame:
    """Paid-order lines per pay hour and shop: orders, lines, revenue and units."""
    return _breakdown(paid_order_lines_frame(spark, base), ["shop_id"])


def hourly_top_items(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The ``top`` items of each pay hour by gross revenue (ties by item id), with their share.

    Lines are aggregated per (hour, item) first, so the ranking window sees
    one row per item and hour however many lines a best seller has.
    """
    items = _with_hour(paid_order_lines_frame(spark, base)).groupBy("pay_hour", "item_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("buy_count").alias("units"),
        F.sum("total_price").cast(TOTAL_MONEY).alias("total_sale"))
    hour = Window.partitionBy("pay_hour")
    ranked = items.withColumn("rank", F.row_number().over(hour.orderBy(F.desc("total_sale"), "item_id"))) \
        .withColumn("hour_sale", F.sum("total_sale").over(hour))
    share = F.when(F.col("hour_sale") != 0, F.col("total_sale") / F.col("hour_sale")).cast("double")
    return ranked.filter(F.col("rank") <= top).select(
        "pay_hour", F.col("rank").cast("int").alias("rank"), "item_id", "lines", "units", "total_sale",
        share.alias("sale_share"))


# Reference SQL (DuckDB) over the same tables, stating what the jobs return. ----------
# The join enumerates each record's windows and matches them, independently of the
# closed form used by the job.

_WINDOWS = """generate_series(CAST(floor(epoch(modify_ts) / 2) * 2 - 4 AS BIGINT),
                       CAST(floor(epoch(modify_ts) / 2) * 2 AS BIGINT), 2) AS g(s)"""

PAIR_WINDOWS_SQL = f"""
WITH hw AS (
  SELECT h.log_offset, h.order_id, h.modify_ts, s FROM ({PAID_ORDER_FILTER_SQL}) h, {_WINDOWS}
  WHERE s <= epoch(modify_ts) AND epoch(modify_ts) < s + 5
), dw AS (
  SELECT d.log_offset, d.order_id, d.sub_order_id, d.modify_ts, s FROM ({PAID_DETAIL_FILTER_SQL}) d, {_WINDOWS}
  WHERE s <= epoch(modify_ts) AND epoch(modify_ts) < s + 5
)
SELECT hw.log_offset AS header_log_offset, dw.log_offset AS detail_log_offset, hw.order_id, dw.sub_order_id,
       hw.modify_ts AS header_ts, dw.modify_ts AS detail_ts, hw.s AS window_start_s
FROM hw JOIN dw ON hw.order_id = dw.order_id AND hw.s = dw.s
"""

SLIDING_WINDOW_JOIN_SQL = f"""
SELECT header_log_offset, detail_log_offset, order_id, sub_order_id, header_ts, detail_ts,
       CAST(count(*) AS INTEGER) AS shared_windows
FROM ({PAIR_WINDOWS_SQL}) GROUP BY ALL
"""

SLIDING_WINDOW_PAIR_ROWS_SQL = f"""
SELECT header_log_offset, detail_log_offset, sub_order_id, to_timestamp(window_start_s) AS window_start
FROM ({PAIR_WINDOWS_SQL})
"""

JOIN_GAP_PROFILE_SQL = f"""
SELECT CAST(abs(epoch(h.modify_ts) - epoch(d.modify_ts)) AS BIGINT) AS gap_seconds, count(*) AS candidates,
       count(p.header_log_offset) AS matched
FROM ({PAID_ORDER_FILTER_SQL}) h JOIN ({PAID_DETAIL_FILTER_SQL}) d ON h.order_id = d.order_id
LEFT JOIN ({SLIDING_WINDOW_JOIN_SQL}) p
  ON p.header_log_offset = h.log_offset AND p.detail_log_offset = d.log_offset
WHERE abs(epoch(h.modify_ts) - epoch(d.modify_ts)) <= 9
GROUP BY 1
"""

PAIR_LINES_SQL = f"""
SELECT p.header_log_offset, p.detail_log_offset, p.header_ts, p.detail_ts,
       h.order_id, h.consumer_id, h.pay_time, h.buyer_province, h.buyer_city, h.order_type, h.es,
       h.channel_id, h.shop_id, d.sub_order_id, d.item_id, d.barcode, d.buy_count, d.total_price,
       CAST(d.total_price - coalesce(d.minus_value, 0) AS DECIMAL(18,2)) AS deal_price,
       d.bus_type, d.store_code, d.shop_type,
       strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS json_create_time
FROM ({SLIDING_WINDOW_JOIN_SQL}) p
JOIN ({PAID_ORDER_FILTER_SQL}) h ON h.log_offset = p.header_log_offset
JOIN ({PAID_DETAIL_FILTER_SQL}) d ON d.log_offset = p.detail_log_offset
"""

ORDER_LINE_PROJECT_SQL = PAIR_LINES_SQL

FIRST_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT *, count(*) OVER (PARTITION BY sub_order_id) AS pairs,
         row_number() OVER (PARTITION BY sub_order_id ORDER BY greatest(header_ts, detail_ts), detail_ts,
                            detail_log_offset, header_ts, header_log_offset) AS rn
  FROM ({PAIR_LINES_SQL})
) WHERE rn = 1
"""

FIRST_LINE_PER_SUB_ORDER_SQL = f"""
SELECT sub_order_id, header_log_offset, detail_log_offset, pairs FROM ({FIRST_PAIRS_SQL})
"""


def _dimension_sql(name: str) -> str:
    return f"SELECT id, value FROM ({DIMENSION_SPLIT_SQL}) WHERE dimension = '{name}'"


_DISCOUNT = """CASE WHEN regexp_full_match(dv.value, '-?[0-9]+(\\.[0-9]+)?')
                  AND try_cast(dv.value AS DECIMAL(18,2)) IS NOT NULL
                 THEN dv.value::DECIMAL(18,2) ELSE 0::DECIMAL(18,2) END"""

_ENRICHED_LINES_SQL = f"""
SELECT f.*, {_DISCOUNT} AS discount,
       CAST(f.deal_price - {_DISCOUNT} AS DECIMAL(18,2)) AS final_deal_price,
       coalesce(nullif(bv.value, ''), '-1') AS buyer,
       coalesce(nullif(str_split(tv.value, '_')[1], ''), '-1') AS dept_id,
       coalesce(nullif(str_split(tv.value, '_')[2], ''), '-1') AS dept_name,
       coalesce(nullif(str_split(tv.value, '_')[3], ''), '-1') AS buyer_group_name,
       coalesce(nullif(cv.value, ''), '-1') AS cid1,
       coalesce(nullif(rv.value, ''), '-1') AS brand_id,
       coalesce(dv.value <> '', false) AS found_discount, coalesce(bv.value <> '', false) AS found_buyer,
       coalesce(tv.value <> '', false) AS found_department, coalesce(cv.value <> '', false) AS found_category,
       coalesce(rv.value <> '', false) AS found_brand
FROM ({FIRST_PAIRS_SQL}) f
LEFT JOIN ({_dimension_sql('discount')}) dv ON dv.id = f.sub_order_id
LEFT JOIN ({_dimension_sql('buyer')}) bv ON bv.id = f.barcode
LEFT JOIN ({_dimension_sql('department')}) tv ON tv.id = coalesce(nullif(bv.value, ''), '-1')
LEFT JOIN ({_dimension_sql('category')}) cv ON cv.id = f.item_id
LEFT JOIN ({_dimension_sql('brand')}) rv ON rv.id = f.item_id
"""

PAID_ORDER_LINES_SQL = f"""
SELECT order_id, consumer_id, pay_time, buyer_province, buyer_city, order_type, es, channel_id, shop_id,
       sub_order_id, item_id, barcode, buy_count, total_price, final_deal_price AS deal_price, bus_type,
       store_code, shop_type, json_create_time, buyer, dept_id, dept_name, buyer_group_name, cid1, brand_id
FROM ({_ENRICHED_LINES_SQL})
"""

DISCOUNT_LOOKUP_SQL = f"""
SELECT sub_order_id, discount, final_deal_price AS deal_price FROM ({_ENRICHED_LINES_SQL})
"""

_PAID_KEYS = "SELECT DISTINCT {k} FROM ({src}) WHERE {k} IS NOT NULL"

BUYER_LOOKUP_SQL = f"""
SELECT k.barcode, coalesce(nullif(v.value, ''), '-1') AS buyer
FROM ({_PAID_KEYS.format(k='barcode', src=PAID_DETAIL_FILTER_SQL)}) k
LEFT JOIN ({_dimension_sql('buyer')}) v ON v.id = k.barcode
"""

DEPARTMENT_LOOKUP_SQL = f"""
SELECT b.buyer,
       coalesce(nullif(str_split(v.value, '_')[1], ''), '-1') AS dept_id,
       coalesce(nullif(str_split(v.value, '_')[2], ''), '-1') AS dept_name,
       coalesce(nullif(str_split(v.value, '_')[3], ''), '-1') AS buyer_group_name
FROM (SELECT DISTINCT buyer FROM ({BUYER_LOOKUP_SQL})) b
LEFT JOIN ({_dimension_sql('department')}) v ON v.id = b.buyer
"""

CATEGORY_LOOKUP_SQL = f"""
SELECT k.item_id, coalesce(nullif(v.value, ''), '-1') AS cid1
FROM ({_PAID_KEYS.format(k='item_id', src=PAID_DETAIL_FILTER_SQL)}) k
LEFT JOIN ({_dimension_sql('category')}) v ON v.id = k.item_id
"""

BRAND_LOOKUP_SQL = f"""
SELECT k.item_id, coalesce(nullif(v.value, ''), '-1') AS brand_id
FROM ({_PAID_KEYS.format(k='item_id', src=PAID_DETAIL_FILTER_SQL)}) k
LEFT JOIN ({_dimension_sql('brand')}) v ON v.id = k.item_id
"""

UNMATCHED_PAID_LINES_SQL = f"""
SELECT d.sub_order_id, min(d.order_id) AS order_id, count(*) AS detail_records,
       bool_or(d.order_id IN (SELECT order_id FROM ({PAID_ORDER_FILTER_SQL}))) AS has_paid_header
FROM ({PAID_DETAIL_FILTER_SQL}) d
WHERE d.sub_order_id NOT IN (SELECT sub_order_id FROM ({SLIDING_WINDOW_JOIN_SQL}))
GROUP BY d.sub_order_id
"""

_TIMED_LINES = f"""
SELECT *, replace(replace(substr(pay_time, 1, 13), '-', ''), ' ', '') AS pay_hour FROM ({PAID_ORDER_LINES_SQL})
WHERE regexp_full_match(pay_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(pay_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

_BREAKDOWN = """count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sale, CAST(sum(deal_price) AS DECIMAL(28,2)) AS deal_sale,
       sum(buy_count)::BIGINT AS units"""

HOURLY_SALES_BY_CATEGORY_SQL = f"""
SELECT pay_hour, cid1, {_BREAKDOWN} FROM ({_TIMED_LINES}) GROUP BY pay_hour, cid1
"""

DEPARTMENT_HOURLY_SALES_SQL = f"""
SELECT pay_hour, dept_id, dept_name, {_BREAKDOWN} FROM ({_TIMED_LINES}) GROUP BY pay_hour, dept_id, dept_name
"""

CHANGELOG_HOURLY_SALES_SQL = f"""
SELECT pay_hour, count(DISTINCT order_id) AS total_order_num,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sale, sum(buy_count)::BIGINT AS item_buy_num,
       strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS create_time
FROM ({_TIMED_LINES}) WHERE bus_type IN ('0', '1') AND cid1 <> '293'
GROUP BY pay_hour
"""

LOOKUP_MISS_COUNTS_SQL = f"""
SELECT dimension, count(*) AS lines, count(*) FILTER (WHERE NOT found) AS defaulted
FROM (
  SELECT unnest(['discount', 'buyer', 'department', 'category', 'brand']) AS dimension,
         unnest([found_discount, found_buyer, found_department, found_category, found_brand]) AS found
  FROM ({_ENRICHED_LINES_SQL})
)
GROUP BY dimension
"""

SHOP_HOURLY_SALES_SQL = f"""
SELECT pay_hour, shop_id, {_BREAKDOWN} FROM ({_TIMED_LINES}) GROUP BY pay_hour, shop_id
"""

HOURLY_TOP_ITEMS_SQL = f"""
WITH items AS (
  SELECT pay_hour, item_id, count(*) AS lines, sum(buy_count)::BIGINT AS units,
         CAST(sum(total_price) AS DECIMAL(28,2)) AS total_sale
  FROM ({_TIMED_LINES}) GROUP BY pay_hour, item_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pay_hour ORDER BY total_sale DESC, item_id) AS INTEGER) AS rank,
         sum(total_sale) OVER (PARTITION BY pay_hour) AS hour_sale
  FROM items
)
SELECT pay_hour, rank, item_id, lines, units, total_sale,
       CASE WHEN hour_sale <> 0 THEN CAST(total_sale AS DOUBLE) / CAST(hour_sale AS DOUBLE) END AS sale_share
FROM ranked WHERE rank <= 3
"""
