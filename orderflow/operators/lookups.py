"""Enriching order lines from the lookup dimensions.

Each lookup is a left join against one dimension of the key-value snapshot,
so it never adds or removes lines. A miss and an empty value both give the
default. The catalog dimensions are reference data; the joins are left for
AQE to turn into broadcast joins from measured sizes, and to split skewed
keys (one item can sit on a tenth of all lines) when they stay shuffled.
The catalog lookups run on the distinct (barcode, item) keys, so a best
seller is looked up once. The discount dimension grows with the facts and is
joined on the sub-order id, on which the lines are already partitioned after
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.exprs import MONEY, default_if_blank, is_decimal_text
from orderflow.sources.dimensions import dimension

DIMENSIONS = ("discount", "buyer", "department", "category", "brand")


def _found(value: str) -> Column:
    return F.coalesce(F.col(value) != "", F.lit(False))


def discount_amount(value: str | Column) -> Column:
    """A stored discount as money; missing, empty or non-numeric gives 0."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(is_decimal_text(v), v.try_cast(MONEY)).otherwise(F.lit(0).cast(MONEY))


def department_parts(value: str | Column) -> list[Column]:
    """``deptId_deptName_groupName`` as three columns; a missing or empty part is '-1'."""
    v = F.col(value) if isinstance(value, str) else value
    parts = F.split(v, "_", -1)
    names = ("dept_id", "dept_name", "buyer_group_name")
    return [default_if_blank(F.try_element_at(parts, F.lit(i + 1))).alias(n) for i, n in enumerate(names)]


def apply_discount(lines: DataFrame, kv: DataFrame, keep_flag: bool = False) -> DataFrame:
    dim = dimension(kv, "discount", "sub_order_id", "_discount")
    out = (lines.join(dim, "sub_order_id", "left")
           .withColumn("discount", discount_amount("_discount"))
           .withColumn("deal_price", (F.col("deal_price") - F.col("discount")).cast(MONEY)))
    if keep_flag:
        out = out.withColumn("found_discount", _found("_discount"))
    return out.drop("_discount")


def buyer_of_barcode(lines: DataFrame, kv: DataFrame, keep_flag: bool = False) -> DataFrame:
    dim = dimension(kv, "buyer", "barcode", "_buyer")
    out = lines.join(dim, "barcode", "left").withColumn("buyer", default_if_blank("_buyer"))
    if keep_flag:
        out = out.withColumn("found_buyer", _found("_buyer"))
    return out.drop("_buyer")


def department_of_buyer(lines: DataFrame, kv: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Chained on the defaulted buyer, so a department row keyed '-1' matches."""
    dim = dimension(kv, "department", "buyer", "_dept")
    out = lines.join(dim, "buyer", "left").select("*", *department_parts("_dept"))
    if keep_flag:
        out = out.withColumn("found_department", _found("_dept"))
    return out.drop("_dept")


def category_of_item(lines: DataFrame, kv: DataFrame, keep_flag: bool = False) -> DataFrame:
    dim = dimension(kv, "category", "item_id", "_cid1")
    out = lines.join(dim, "item_id", "left").withColumn("cid1", default_if_blank("_cid1"))
    if keep_flag:
        out = out.withColumn("found_category", _found("_cid1"))
    return out.drop("_cid1")


def brand_of_item(lines: DataFrame, kv: DataFrame, keep_flag: bool = False) -> DataFrame:
    dim = dimension(kv, "brand", "item_id", "_brand")
    out = lines.join(dim, "item_id", "left").withColumn("brand_id", default_if_blank("_brand"))
    if keep_flag:
        out = out.withColumn("found_brand", _found("_brand"))
    return out.drop("_brand")


ITEM_ATTRIBUTES = ("buyer", "dept_id", "dept_name", "buyer_group_name", "cid1", "brand_id")


def item_attributes(keys: DataFrame, kv: DataFrame, keep_flags: bool = False) -> DataFrame:
    """Buyer, department, category and brand of distinct ``(barcode, item_id)`` keys."""
    out = buyer_of_barcode(keys, kv, keep_flags)
    out = department_of_buyer(out, kv, keep_flags)
    out = category_of_item(out, kv, keep_flags)
    return brand_of_item(out, kv, keep_flags)


def enrich(lines: DataFrame, kv: DataFrame, keep_flags: bool = False) -> DataFrame:
    """All five lookups, in the splice job's order (department after buyer).

    The discount is joined on the sub-order id. The other four depend only on
    ``(barcode, item_id)``. In a batch they are looked up for the distinct
    keys, which a partial aggregate reduces to catalog size, and joined back
    once with a null-safe key, so the lines are shuffled once for the four
    lookups instead of once per lookup when the catalog is too large to
    broadcast; ``lines`` is read twice, so it should be materialized when it
    is costly to produce. A stream applies them as chained stream-static joins.
    """
    out = apply_discount(lines, kv, keep_flags)
    if lines.isStreaming:
        return item_attributes(out, kv, keep_flags)
    keys = lines.select("barcode", "item_id").distinct()
    attrs = item_attributes(keys, kv, keep_flags)
    flags = [f"found_{n}" for n in ("buyer", "department", "category", "brand")] if keep_flags else []
    attrs = attrs.select(F.col("barcode").alias("_barcode"), F.col("item_id").alias("_item_id"),
                         *ITEM_ATTRIBUTES, *flags)
    cond = F.col("barcode").eqNullSafe(F.col("_barcode")) & F.col("item_id").eqNullSafe(F.col("_item_id"))
    return out.join(attrs, cond, "left").drop("_barcode", "_item_id")


def miss_counts(enriched: DataFrame) -> DataFrame:
    """Per dimension: lines, and lines whose lookup fell back to the default.

    ``enriched`` must carry the ``found_<dimension>`` flags of :func:`enrich`.
    """
    aggs = []
    for name in DIMENSIONS:
        aggs += [F.count(F.lit(1)).alias(f"{name}_lines"), F.count_if(~F.col(f"found_{name}")).alias(f"{name}_miss")]
    totals = enriched.agg(*aggs)
    stack = ", ".join(f"'{n}', {n}_lines, {n}_miss" for n in DIMENSIONS)
    return totals.select(F.expr(f"stack({len(DIMENSIONS)}, {stack}) as (dimension, lines, defaulted)"))
