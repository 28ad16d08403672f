"""Jobs without a reference statement: round trips, brute force and error bounds at sf0.01."""

import json
from collections import defaultdict
from datetime import timedelta

from compare import data_dir
from orderflow.plans import metrics, splice


def test_published_json_round_trips(spark):
    base = data_dir("sf0.01")
    lines = {r.sub_order_id: r.asDict() for r in splice.paid_order_lines_frame(spark, base).collect()}
    messages = splice.paid_line_json_publish(spark, base).collect()
    assert len(messages) == len(lines)
    for m in messages:
        obj = json.loads(m.value)
        line = lines[m.sub_order_id]
        assert obj["sub_order_id"] == m.sub_order_id
        for k, v in line.items():
            if k == "json_create_time":
                continue
            if v is None:
                assert k not in obj
            elif k in ("total_price", "deal_price"):
                assert obj[k] == f"{v:.2f}"
            else:
                assert obj[k] == str(v)


def test_partition_depends_only_on_the_order(spark):
    base = data_dir("sf0.01")
    rows = splice.keyed_partition_assign(spark, base).collect()
    by_order = defaultdict(set)
    for r in rows:
        assert 0 <= r.partition_id < 32
        by_order[r.order_id].add(r.partition_id)
    assert all(len(p) == 1 for p in by_order.values())
    again = {r.sub_order_id: r.partition_id for r in splice.keyed_partition_assign(spark, base).collect()}
    assert again == {r.sub_order_id: r.partition_id for r in rows}


def test_ttl_emissions_match_brute_force(spark):
    base = data_dir("sf0.01")
    pairs = splice.joined_pairs(spark, base).collect()
    ttl = timedelta(hours=72)
    by_sub = defaultdict(list)
    for p in pairs:
        arrival = max(p.header_arrived_at, p.detail_arrived_at)
        key = (arrival, max(p.header_ts, p.detail_ts), p.detail_ts, p.detail_log_offset, p.header_ts,
               p.header_log_offset)
        by_sub[p.sub_order_id].append(key)
    want = set()
    for sub, keys in by_sub.items():
        last, n = None, 0
        for k in sorted(keys):
            if last is None or k[0] >= last + ttl:
                n += 1
                last = k[0]
                want.add((sub, n, k[5], k[3], k[0]))
    got = {(r.sub_order_id, r.emission, r.header_log_offset, r.detail_log_offset, r.arrival)
           for r in splice.sub_order_dedup_ttl(spark, base).collect()}
    assert got == want


def test_distinct_estimates_within_five_percent(spark):
    base = data_dir("sf0.01")
    lines = splice.paid_order_lines_frame(spark, base).collect()
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in lines:
        counts[r.brand_id] += 1
        if r.consumer_id is not None:
            exact[r.brand_id].add(r.consumer_id)
    est = {r.brand_id: r for r in splice.brand_distinct_buyers_approx(spark, base).collect()}
    assert set(est) == set(counts)
    for brand, r in est.items():
        assert r.lines == counts[brand]
        n = len(exact[brand])
        assert abs(r.approx_buyers - n) <= 0.05 * n
    members = defaultdict(set)
    for r in metrics.writes(spark, base).filter("op = 'pfadd'").collect():
        members[r.key]
        if r.member is not None:
            members[r.key].add(r.member)
    approx = {r.key: r.approx_members for r in metrics.approx_distinct(spark, base).collect()}
    assert set(approx) == set(members)
    assert all(abs(approx[k] - len(v)) <= 0.05 * len(v) for k, v in members.items())


def test_splice_job_writes_lines_topic_and_quarantine(spark):
    import glob
    import json

    from orderflow.session import checkpoint_dir

    base = data_dir("sf0.01")
    lines = splice.paid_order_lines(spark, base)
    runs = sorted(glob.glob(f"{checkpoint_dir(spark)}/orderflow/paid_order_lines/*"))
    out = runs[-1]
    messages = [json.loads(r.value) for r in spark.read.parquet(f"{out}/pay_order").collect()]
    assert sorted(m["sub_order_id"] for m in messages) == sorted(r.sub_order_id for r in lines.collect())
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() > 0 and set(rejects.columns) == {"source", "log_offset", "value", "reason"}
