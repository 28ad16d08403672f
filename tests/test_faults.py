"""Messages, writers and late lines that must not be mistaken for one another. All input is made up."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from orderflow.operators.metrics import distinct_members
from orderflow.plans import changes, splice
from orderflow.sources import changelog, feed

DETAIL = {"tp": "INSERT", "es": 1, "data": {
    "order_id": "o", "sub_order_id": "o_1", "modify_time": "2026-03-02 10:00:00", "buy_count": "5", "total_price": "12.50"}}
LINE = {"order_id": "o", "sub_order_id": "o_1", "pay_time": "2026-03-02 10:00:00", "total_price": "1.00",
        "buy_count": "1", "bus_type": "1", "cid1": "5"}


def detail(**data):
    return json.dumps(DETAIL | {"data": DETAIL["data"] | data})


def messages(spark, values):
    return spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                                 "log_offset long, log_partition int, value string").withColumn("arrived_at", F.current_timestamp())


def test_strict_messages(spark):
    good = json.dumps(DETAIL)
    bad = [good + " x", good + good, good + "," + good, good.replace('"', "'"), json.dumps(DETAIL | {"tp": 5}),
           json.dumps(DETAIL | {"tp": {"a": 1}}), detail(buy_count="5\n"), detail(total_price="12.50\n"), f"[{good}]", "7"]
    reasons = [r.reason for r in changelog.decode_detail_changes(messages(spark, [good, *bad])).orderBy("log_offset").collect()]
    assert reasons[0] is None and all(reasons[1:])
    line = json.dumps(LINE)
    reasons = [r.reason for r in feed.decode_paid_lines(messages(
        spark, [line, line + " x", line + line, line.replace('"', "'")])).orderBy("log_offset").collect()]
    assert reasons[0] is None and all(reasons[1:])


@pytest.mark.parametrize("plan, job, table, good", [
    (changes, "detail_change_parse", "detail_changes", DETAIL)])
def test_parse_jobs_quarantine_what_they_leave_out(spark, tmp_path, monkeypatch, plan, job, table, good):
    monkeypatch.setattr(plan, "run_folder", lambda spark, name: str(tmp_path / name))
    rows = messages(spark, [json.dumps(good), "{", None])
    rows.union(rows).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert [r.log_offset for r in getattr(plan, job)(spark, str(tmp_path)).collect()] == [0]
    rejects = spark.read.parquet(str(tmp_path / job)).collect()
    assert sorted(r.log_offset for r in rejects) == [1, 2] and all(r.reason for r in rejects)


def test_reported_partition_is_the_published_one(spark):
    keys = spark.range(500).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("order_id"))
    placed = keys.repartition(32, "order_id").select(F.spark_partition_id().alias("at"), splice.partition_of("order_id", 32).alias("said"))
    assert placed.filter("at <> said").count() == 0


def test_bare_numbers_are_read_as_they_are_written(spark):
    texts = ['{"data": {"order_id": 7, "sub_order_id": "a: 1.50, \\"b\\": 2.50, \\\\", "modify_time": "2026-03-02 10:00:00", '
             '"buy_count": 5, "total_price": %s, "minus_value" : 1e1 , "bus_type": 1.50}, "tp": "INSERT", "es": 1e3}' % price
             for price in ('12345678.50', '"12345678.50"', '-0.10', '1.', '01.5', '1.5.2')]
    rows = changelog.decode_detail_changes(messages(spark, [t.replace("1e1", "3.20") for t in texts])).orderBy("log_offset").collect()
    assert [str(r.total_price) for r in rows[:3]] == ["12345678.50", "12345678.50", "-0.10"]
    assert all((r.reason, r.bus_type, r.es, r.order_id, r.sub_order_id) == (None, "1.50", "1e3", "7", 'a: 1.50, "b": 2.50, \\')
               for r in rows[:3])
    assert [r.reason for r in rows[3:]] == ["malformed JSON"] * 3
    line = json.dumps(LINE).replace('"1.00"', "98765432.10")
    (row,) = feed.decode_paid_lines(messages(spark, [line])).collect()
    assert row.reason is None and str(row.total_price) == "98765432.10"


@pytest.mark.parametrize("size", [1, 3, 20])
def test_small_sets_are_estimated_within_5_percent(spark, size):
    calls = spark.range(2000 * size).select(
        F.lit("pfadd").alias("op"), (F.col("id") % 2000).cast("string").alias("key"), F.col("id").cast("string").alias("member"))
    worst = distinct_members(calls).agg(F.max(F.abs(F.col("approx_members") - size))).first()[0]
    assert worst <= 0.05 * size
