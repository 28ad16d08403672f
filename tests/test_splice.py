"""The window join, pair choice, TTL suppression and lookups on hand-built inputs."""

import datetime as dt
from orderflow.operators import  lookups


def test_lookup_defaults_and_department_parts(spark):
    kv = spark.createDataFrame([
        ("t_product_detail_new" + "b1", "buyer1"), ("t_product_detail_new" + "b2", ""),
        ("bas_dapt_buyer_relation" + "buyer1", "1_food_snacks_x"),
        ("bas_dapt_buyer_relation" + "-1", "1_food"),
        ("t_item_new" + "i1", "91"), ("t_item_bc" + "i1", ""),
    ], "key string, value string")
    lines = spark.createDataFrame([("s1", "b1", "i1"), ("s2", "b2", "i2"), ("s3", "b9", "i1")],
                                  "sub_order_id string, barcode string, item_id string")
    out = {r.sub_order_id: r for r in lookups.category_of_item(lookups.brand_of_item(
        lookups.department_of_buyer(lookups.buyer_of_barcode(lines, kv), kv), kv), kv).collect()}
    assert (out["s1"].buyer, out["s1"].dept_id, out["s1"].dept_name, out["s1"].buyer_group_name) == \
        ("buyer1", "1", "food", "snacks")
    assert (out["s2"].buyer, out["s2"].dept_id, out["s2"].dept_name, out["s2"].buyer_group_name) == \
        ("-1", "1", "food", "-1")
    assert (out["s1"].cid1, out["s1"].brand_id, out["s2"].cid1) == ("91", "-1", "-1")
