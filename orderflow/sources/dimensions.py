"""The key-value snapshot as lookup dimensions.

Every key of the snapshot is a prefix followed directly by an id. Each
dimension is the rows of one prefix, keyed by the rest of the key. The
``startswith`` filter is pushed to the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension name -> key prefix in the snapshot.
DIMENSION_PREFIXES = {
    "discount": "t_detail_expand_order",
    "buyer": "t_product_detail_new",
    "department": "bas_dapt_buyer_relation",
    "category": "t_item_new",
    "brand": "t_item_bc",
}


def dimension(kv: DataFrame, name: str, id_col: str = "id", value_col: str = "value") -> DataFrame:
    """One dimension as ``(id_col, value_col)``, unique on the id.

    The snapshot key is unique and the prefixes do not overlap as whole keys
    of one dimension, so the id is unique within the dimension.
    """
    prefix = DIMENSION_PREFIXES[name]
    return kv.filter(F.col("key").startswith(prefix)).select(
        F.substring(F.col("key"), len(prefix) + 1, 1 << 30).alias(id_col),
        F.col("value").alias(value_col),
    )


def split_dimensions(kv: DataFrame) -> DataFrame:
    """``(dimension, id, value)`` for every snapshot key with a known prefix."""
    parts = [dimension(kv, name).select(F.lit(name).alias("dimension"), "id", "value")
             for name in DIMENSION_PREFIXES]
    return reduce(DataFrame.unionByName, parts)
