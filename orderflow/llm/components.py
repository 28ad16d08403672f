"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, component``.

    ``links`` has two columns of one orderable type. Every round hooks the
    larger neighbours of each node to its smallest neighbour, then the smaller
    ones (large-star and small-star), until every component is a star around
    its smallest node. The rounds grow with the logarithm of the graph's size,
    and a node with many links is only ever aggregated and joined.
    """
    a, b = links.columns
    edges = stage(links.filter(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct(), "components")
    mark = None
    while True:
        both = edges.union(edges.select("near", "node"))
        least = both.groupBy("node").agg(F.min("near").alias("near")).select(
            "node", F.least("node", "near").alias("root"))
        edges = (both.filter("near > node").join(least, "node")
                 .select(F.col("near").alias("node"), F.col("root").alias("near")).distinct())
        least = edges.groupBy("node").agg(F.min("near").alias("root"))
        edges = stage(edges.join(least, "node").filter("near <> root").select(F.col("near").alias("node"), F.col("root").alias("near"))
                      .union(least.select("node", F.col("root").alias("near"))).distinct(), "components")
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == last:
            roots = edges.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            return edges.select("node", F.col("near").alias("component")).union(roots)
