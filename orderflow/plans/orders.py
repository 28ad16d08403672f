"""Batch jobs that follow orders across both change logs and another job's paid-line feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.exprs import MONEY, TOTAL_MONEY, is_decimal_text, strict_utc_time, utc_day, utc_hour_key
from orderflow.operators import filters, project
from orderflow.plans.changes import (
    DETAIL_CHANGE_PARSE_SQL,
    HEADER_CHANGE_PARSE_SQL,
    ORDER_DETAIL_SNAPSHOT_SQL,
    PAID_DETAIL_FILTER_SQL,
    decoded_details,
    decoded_headers,
    order_detail_snapshot,
)
from orderflow.plans.hourly import PAID_LINE_PARSE_SQL
from orderflow.plans.splice import PAID_ORDER_LINES_SQL, paid_order_lines_frame
from orderflow.session import stage
from orderflow.sources import changelog, feed
from orderflow.tables import ORDER_LINE_FEED, read_table

# Columns of a paid-order line that two jobs must agree on; the write time is each job's own.
COMPARED_FIELDS = tuple(c for c in project.PAID_ORDER_LINE_COLUMNS if c not in ("sub_order_id", "json_create_time"))
PRICES = ("total_price", "deal_price")


def order_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """When each order was created, paid, shipped and cancelled; stages never reached are NULL.

    Lines split from another line are left out. Earliest times and distinct
    lines don't depend on repeats, so copies of messages need no collapsing.
    """
    headers = changelog.usable(decoded_headers(spark, base), changelog.HEADER_COLUMNS).groupBy("order_id").agg(
        F.min(F.when(F.col("tp") == "INSERT", F.col("modify_ts"))).alias("created_ts"),
        F.min(F.when(filters.is_paid_header(), F.col("modify_ts"))).alias("paid_ts"),
        F.min(F.when(F.col("tp") == "DELETE", F.col("modify_ts"))).alias("cancelled_ts"))
    own_lines = changelog.usable(decoded_details(spark, base), changelog.DETAIL_COLUMNS).filter(
        F.coalesce(F.col("original_sub_order_id"), F.lit("")) == "")
    shipped = F.when(F.col("sub_order_status") == "5", F.col("modify_ts"))
    lines = (own_lines.groupBy("order_id", "sub_order_id").agg(F.min(shipped).alias("shipped_ts"))
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("lines"), F.count("shipped_ts").alias("shipped_lines"),
                 F.min("shipped_ts").alias("first_shipped_ts"), F.max("shipped_ts").alias("last_shipped_ts")))
    return headers.join(lines, "order_id", "full").select(
        "order_id", "created_ts", "paid_ts", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("shipped_lines", F.lit(0)).alias("shipped_lines"), "first_shipped_ts",
        F.when(F.col("lines") == F.col("shipped_lines"), F.col("last_shipped_ts")).alias("fully_shipped_ts"),
        "cancelled_ts")


def cancelled_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per hour, the orders deleted before payment and the paid lines that still name them."""
    position = (F.col("es").try_cast("bigint").alias("es"), F.col("log_offset"))
    first = changelog.usable(decoded_headers(spark, base), changelog.HEADER_COLUMNS).groupBy("order_id").agg(
        F.min(F.when(F.col("tp") == "DELETE", F.struct(*position))).alias("deleted"),
        F.min_by(F.when(F.col("tp") == "DELETE", F.col("modify_ts")),
                 F.when(F.col("tp") == "DELETE", F.struct(*position))).alias("deleted_ts"),
        F.min(F.when(filters.is_paid_header(), F.struct(*position))).alias("paid"))
    cancelled = first.filter(F.col("deleted").isNotNull() & (F.col("paid").isNull() | (F.col("paid") > F.col("deleted")))
                             ).select("order_id", utc_hour_key("deleted_ts").alias("cancel_hour"))
    spliced = filters.paid_details(changelog.usable(decoded_details(spark, base), changelog.DETAIL_COLUMNS))
    fed = feed.paid_lines(feed.decode_paid_lines(read_table(spark, base, ORDER_LINE_FEED)))
    lines = spliced.select("order_id", "sub_order_id").union(fed.select("order_id", "sub_order_id")).filter(
        F.col("sub_order_id") != "")
    per_order = cancelled.join(lines, "order_id", "left").groupBy("cancel_hour", "order_id").agg(
        F.count_distinct("sub_order_id").alias("paid_lines"))
    return per_order.groupBy("cancel_hour").agg(
        F.count(F.lit(1)).alias("cancelled_orders"), F.count_if(F.col("paid_lines") > 0).alias("orders_with_paid_lines"),
        F.sum("paid_lines").alias("paid_lines"))


def _comparable(field: str, value: Column) -> Column:
    """A field as text that is equal for equal values: prices with two decimals, counts as integers."""
    if field in PRICES:
        return F.when(is_decimal_text(value), value.try_cast(MONEY).cast("string")).otherwise(value)
    return value.try_cast("bigint").cast("string") if field == "buy_count" else value


def feed_vs_splice_lines(spark: SparkSession, base: str) -> DataFrame:
    """Where another job's paid-line feed and the splice disagree: missing lines and differing fields.

    Of a line sent several times, the last message counts.
    """
    fed = feed.usable_texts(read_table(spark, base, ORDER_LINE_FEED), project.PAID_ORDER_LINE_COLUMNS).filter(
        F.col("line.sub_order_id") != "")
    fed = fed.groupBy(F.col("line.sub_order_id").alias("fed_id")).agg(F.max_by("line", "log_offset").alias("fed"))
    spliced = paid_order_lines_frame(spark, base).select(
        F.col("sub_order_id").alias("spliced_id"),
        F.struct(*[F.col(c).cast("string").alias(c) for c in COMPARED_FIELDS]).alias("spliced"))

    def difference(field: str, ours: Column, theirs: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), ours.alias("feed_value"), theirs.alias("splice_value"))

    fields = F.array(*[difference(c, _comparable(c, F.col(f"fed.{c}")), _comparable(c, F.col(f"spliced.{c}")))
                       for c in COMPARED_FIELDS])
    one_sided = F.array(difference("sub_order_id", F.col("fed_id"), F.col("spliced_id")))
    found = F.when(F.col("fed_id").isNull() | F.col("spliced_id").isNull(), one_sided).otherwise(
        F.filter(fields, lambda d: ~d["feed_value"].eqNullSafe(d["splice_value"])))
    return (fed.join(spliced, F.col("fed_id") == F.col("spliced_id"), "full")
            .select(F.coalesce("fed_id", "spliced_id").alias("sub_order_id"), F.explode(found).alias("d"))
            .select("sub_order_id", "d.field", "d.feed_value", "d.splice_value"))


def item_returns(spark: SparkSession, base: str) -> DataFrame:
    """Per item, what was sold and how much of it came back.

    Return lines are added up per line that they return before they meet the
    sold lines, so each sold line counts once however often it came back.
    """
    returned = (order_detail_snapshot(spark, base).groupBy(F.col("original_sub_order_id").alias("sub_order_id"))
                .agg(F.sum("buy_count").alias("back_units"), F.sum("total_price").alias("back_sale"),
                     F.lit(True).alias("came_back")))
    none = F.lit(0)
    return paid_order_lines_frame(spark, base).join(returned, "sub_order_id", "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("sold_lines"), F.sum("buy_count").alias("sold_units"),
        F.sum("total_price").cast(TOTAL_MONEY).alias("sold_sale"), F.count("came_back").alias("returned_lines"),
        F.coalesce(F.sum("back_units"), none).cast("long").alias("returned_units"),
        F.coalesce(F.sum("back_sale"), none).cast(TOTAL_MONEY).alias("returned_sale"))


def consumer_retention(spark: SparkSession, base: str) -> DataFrame:
    """For the consumers who first paid on a day: how many paid again on each later day, and how much.

    Lines are first added up per consumer, day and order; a consumer's first day comes from these.
    """
    paid = paid_order_lines_frame(spark, base).withColumn("day", utc_day(strict_utc_time("pay_time"))).filter(
        (F.col("consumer_id") != "") & F.col("day").isNotNull())
    orders = stage(paid.groupBy("consumer_id", "day", "order_id").agg(F.sum("total_price").alias("sale")),
                   "consumer_retention")
    first = orders.groupBy("consumer_id").agg(F.min("day").alias("first_day"))
    days = orders.join(first, "consumer_id").groupBy(
        "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count_distinct("consumer_id").alias("consumers"), F.count_distinct("order_id").alias("orders"),
        F.sum("sale").cast(TOTAL_MONEY).alias("total_sale"))
    began = days.filter("days_later = 0").select("first_day", F.col("consumers").alias("began"))
    return days.join(began, "first_day").select(
        "first_day", "days_later", "consumers", "orders", "total_sale", (F.col("consumers") / F.col("began")).alias("share"))


def items_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """For every two items paid for in one order: in how many orders, and how much more often than by chance.

    Repeated lines are dropped before items are paired, so an order gives each pair once.
    """
    held = stage(paid_order_lines_frame(spark, base).filter(F.col("item_id") != "").select("order_id", "item_id").distinct(),
                 "items_bought_together")
    uses = held.groupBy("item_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = held.agg(F.count_distinct("order_id").alias("n")).first()["n"]
    pairs = (held.withColumnRenamed("item_id", "item_a").join(held.withColumnRenamed("item_id", "item_b"), "order_id")
             .filter("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(uses.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}")
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("item_a", "item_b", "orders_a", "orders_b", "orders_both",
                        (F.col("orders_both").cast("double") * orders / by_chance).alias("lift"))


# Reference SQL (DuckDB) over the same tables, stating what the jobs return. ----------

_IS_PAID = ("(tp = 'UPDATE' AND coalesce(updata['pay_time'] = '', false)) "
            "OR (tp = 'INSERT' AND coalesce(pay_time <> '', false))")
_FED_LINES = PAID_LINE_PARSE_SQL.replace("paid_line_feed", "order_line_feed")

ORDER_LIFECYCLE_SQL = f"""
WITH h AS (SELECT * FROM ({HEADER_CHANGE_PARSE_SQL})),
d AS (SELECT * FROM ({DETAIL_CHANGE_PARSE_SQL}) WHERE coalesce(original_sub_order_id, '') = ''),
shipped AS (SELECT order_id, sub_order_id, min(modify_ts) AS ts FROM d WHERE sub_order_status = '5' GROUP BY ALL)
SELECT o.order_id,
       (SELECT min(modify_ts) FROM h WHERE h.order_id = o.order_id AND tp = 'INSERT') AS created_ts,
       (SELECT min(modify_ts) FROM h WHERE h.order_id = o.order_id AND ({_IS_PAID})) AS paid_ts,
       (SELECT count(DISTINCT sub_order_id) FROM d WHERE d.order_id = o.order_id) AS lines,
       (SELECT count(*) FROM shipped s WHERE s.order_id = o.order_id) AS shipped_lines,
       (SELECT min(ts) FROM shipped s WHERE s.order_id = o.order_id) AS first_shipped_ts,
       CASE WHEN (SELECT count(DISTINCT sub_order_id) FROM d WHERE d.order_id = o.order_id)
                 = (SELECT count(*) FROM shipped s WHERE s.order_id = o.order_id)
            THEN (SELECT max(ts) FROM shipped s WHERE s.order_id = o.order_id) END AS fully_shipped_ts,
       (SELECT min(modify_ts) FROM h WHERE h.order_id = o.order_id AND tp = 'DELETE') AS cancelled_ts
FROM (SELECT order_id FROM h UNION SELECT order_id FROM d) o
"""

CANCELLED_ORDERS_SQL = f"""
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY try_cast(es AS BIGINT) NULLS FIRST, log_offset) AS n
  FROM ({HEADER_CHANGE_PARSE_SQL})
), deleted AS (
  SELECT order_id, min(n) AS n, arg_min(modify_ts, n) AS ts FROM h WHERE tp = 'DELETE' GROUP BY order_id
), cancelled AS (
  SELECT order_id, strftime(ts AT TIME ZONE 'UTC', '%Y%m%d%H') AS cancel_hour FROM deleted x
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.order_id = x.order_id AND h.n < x.n AND ({_IS_PAID}))
), lines AS (
  SELECT order_id, sub_order_id FROM ({PAID_DETAIL_FILTER_SQL}) WHERE sub_order_id <> ''
  UNION SELECT order_id, sub_order_id FROM ({_FED_LINES}) WHERE sub_order_id <> ''
)
SELECT cancel_hour, count(DISTINCT c.order_id) AS cancelled_orders, count(DISTINCT l.order_id) AS orders_with_paid_lines,
       count(l.order_id) AS paid_lines
FROM cancelled c LEFT JOIN lines l ON l.order_id = c.order_id GROUP BY cancel_hour
"""


def _text_sql(field: str, value: str) -> str:
    if field in PRICES:
        return (f"CASE WHEN regexp_full_match({value}, '-?[0-9]+(\\.[0-9]+)?') "
                f"THEN coalesce(try_cast({value} AS DECIMAL(18,2))::VARCHAR, {value}) ELSE {value} END")
    return f"try_cast({value} AS BIGINT)::VARCHAR" if field == "buy_count" else value


_COMPARISONS = "\nUNION ALL ".join(
    f"SELECT id, '{c}', {_text_sql(c, f'''(j->>'$.{c}')''')}, {_text_sql(c, f's.{c}::VARCHAR')} FROM fed JOIN s ON s.sub_order_id = id"
    for c in COMPARED_FIELDS)

FEED_VS_SPLICE_LINES_SQL = f"""
WITH fed AS (
  SELECT l.sub_order_id AS id, arg_max(f.value, l.log_offset)::JSON AS j
  FROM ({_FED_LINES}) l JOIN (SELECT DISTINCT log_offset, value FROM order_line_feed) f ON f.log_offset = l.log_offset
  WHERE l.sub_order_id <> '' GROUP BY 1
), s AS MATERIALIZED (SELECT * FROM ({PAID_ORDER_LINES_SQL}))
SELECT coalesce(id, s.sub_order_id) AS sub_order_id, 'sub_order_id' AS field, id AS feed_value, s.sub_order_id AS splice_value
FROM fed FULL JOIN s ON s.sub_order_id = id WHERE id IS NULL OR s.sub_order_id IS NULL
UNION ALL
SELECT * FROM ({_COMPARISONS}) AS c(sub_order_id, field, feed_value, splice_value)
WHERE feed_value IS DISTINCT FROM splice_value
"""

ITEM_RETURNS_SQL = f"""
SELECT s.item_id, count(*) AS sold_lines, sum(s.buy_count)::BIGINT AS sold_units,
       sum(s.total_price)::DECIMAL(28,2) AS sold_sale, count(r.id) AS returned_lines,
       coalesce(sum(r.units), 0)::BIGINT AS returned_units, coalesce(sum(r.sale), 0)::DECIMAL(28,2) AS returned_sale
FROM ({PAID_ORDER_LINES_SQL}) s
LEFT JOIN (SELECT original_sub_order_id AS id, sum(buy_count) AS units, sum(total_price) AS sale
           FROM ({ORDER_DETAIL_SNAPSHOT_SQL}) GROUP BY 1) r ON r.id = s.sub_order_id
GROUP BY s.item_id
"""

CONSUMER_RETENTION_SQL = f"""
WITH paid AS (
  SELECT consumer_id, order_id, total_price, try_strptime(pay_time, '%Y-%m-%d %H:%M:%S')::DATE AS day
  FROM ({PAID_ORDER_LINES_SQL})
  WHERE consumer_id <> '' AND regexp_full_match(pay_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(pay_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), dated AS (SELECT *, min(day) OVER (PARTITION BY consumer_id) AS first_day FROM paid),
days AS (
  SELECT first_day, CAST(day - first_day AS INT) AS days_later, count(DISTINCT consumer_id) AS consumers,
         count(DISTINCT order_id) AS orders, sum(total_price)::DECIMAL(28,2) AS total_sale
  FROM dated GROUP BY ALL
)
SELECT d.*, d.consumers / b.consumers AS share
FROM days d JOIN days b ON b.first_day = d.first_day AND b.days_later = 0
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT order_id, item_id FROM ({PAID_ORDER_LINES_SQL}) WHERE item_id <> ''),
uses AS (SELECT item_id, count(*) AS orders FROM held GROUP BY item_id),
pairs AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_both
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, a.orders AS orders_a, b.orders AS orders_b, orders_both,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN uses a ON a.item_id = item_a JOIN uses b ON b.item_id = item_b
"""
