"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine ``c`` are ``sqrt(2 - 2c)`` apart, which is epsilon.
Turned to their principal directions, vectors are sorted by the cells of an
epsilon grid on the leading ones and cut into blocks of neighbours in that
order. Blocks whose bounding boxes are more than epsilon apart hold no link and
are skipped. Two blocks that remain are halved again and again, with the same
test for every pair of halves, until small intervals are compared directly.

Equal vectors are compared once. Directions are fitted on a bounded sample;
any rotation keeps distances, so this decides speed, not results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.components import connected_components
from orderflow.llm.vectors import matrix, sample_matrix, unit, usable_vectors
from orderflow.session import stage

# Principal directions with a grid, and with bounding boxes.
GRID_DIRECTIONS = 4
BOX_DIRECTIONS = 16
BLOCK_VECTORS = 4096
# Intervals compared directly.
LEAF_VECTORS = 256
# Distances this much over epsilon still count as near, so that rounding loses nothing.
SLACK = 1e-9


def _blocks(directions: np.ndarray, epsilon: float):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                rows = unit(matrix(part.column("vector")))
                turned = rows @ directions
                low, high = turned.min(axis=0), turned.max(axis=0)
                ids = part.column("id").to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([int(ids[0])]), "low": pa.array([low.tolist()]), "high": pa.array([high.tolist()]),
                    "first": pa.array([int(np.floor(low[0] / epsilon))]), "last": pa.array([int(np.floor(high[0] / epsilon))]),
                    "ids": pa.array([ids.tobytes()], pa.binary()),
                    "copies": pa.array([part.column("copies").to_numpy().tobytes()], pa.binary()),
                    "rows": pa.array([rows.tobytes()], pa.binary())})
    return blocks


def interval_links(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, cosine: float,
                   epsilon: float, at: int = 0, to: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of rows of ``a`` and ``b`` with at least that cosine, skipping intervals too far apart."""
    apart = np.maximum(0, np.maximum(turned_a.min(axis=0) - turned_b.max(axis=0),
                                     turned_b.min(axis=0) - turned_a.max(axis=0)))
    if apart @ apart > (epsilon + SLACK) ** 2:
        return
    if len(a) <= LEAF_VECTORS and len(b) <= LEAF_VECTORS:
        i, j = np.nonzero(a @ b.T >= cosine)
        yield i + at, j + to
        return
    halves_a = [slice(0, len(a))] if len(a) <= LEAF_VECTORS else [slice(0, len(a) // 2), slice(len(a) // 2, len(a))]
    halves_b = [slice(0, len(b))] if len(b) <= LEAF_VECTORS else [slice(0, len(b) // 2), slice(len(b) // 2, len(b))]
    for x in halves_a:
        for y in halves_b:
            yield from interval_links(a[x], b[y], turned_a[x], turned_b[y], cosine, epsilon, at + x.start, to + y.start)


def smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each place reaches over links ``a[k] - b[k]``."""
    label = ids.copy()
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == label).all():
            return label
        label = new


def _join_blocks(directions: np.ndarray, cosine: float, epsilon: float):
    """Per linked vector of two blocks, the number of its links between them and the smallest id it reaches."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids_a, ids_b = (np.frombuffer(pair[k], dtype=np.int64) for k in ("ids", "ids2"))
                ids = np.concatenate([ids_a, ids_b])
                copies = np.frombuffer(pair["copies"] + pair["copies2"], dtype=np.int64)
                a, b = (np.frombuffer(pair[k]).reshape(len(i), -1) for k, i in (("rows", ids_a), ("rows2", ids_b)))
                found = list(interval_links(a, b, a @ directions, b @ directions, cosine, epsilon))
                i = np.concatenate([np.zeros(0, int), *(x for x, _ in found)])
                j = np.concatenate([np.zeros(0, int), *(y for _, y in found)])
                if pair["block"] == pair["block2"]:
                    i, j = i[i != j], j[i != j]  # both directions of a link are there
                    links = np.bincount(i, weights=copies[j], minlength=len(ids))
                else:
                    j = j + len(ids_a)
                    links = (np.bincount(i, weights=copies[j], minlength=len(ids))
                             + np.bincount(j, weights=copies[i], minlength=len(ids)))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_pydict({
                    "id": ids[linked], "near": smallest_reachable(ids, i, j)[linked],
                    "links": links[linked].astype(np.int64)})
    return join


def vector_links(df: DataFrame, cosine: float, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row ``id, n_links, component``: its number of linked vectors and the smallest id it reaches.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing; a null id has a null component. Repeated rows are one
    vector and are returned as often as they occur; different vectors under
    one id count as one node.
    """
    epsilon = float(np.sqrt(2 - 2 * cosine))
    vectors = usable_vectors(df, id_col, vector_col)
    distinct = stage(vectors.groupBy("vector").agg(F.count_distinct("id").alias("copies"), F.min("id").alias("id")),
                     "vector_links")
    sample = unit(sample_matrix(distinct))
    directions = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :BOX_DIRECTIONS].copy()

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = np.floor(unit(matrix(batch.column("vector"))) @ directions[:, :GRID_DIRECTIONS] / epsilon)
                yield batch.append_column("cell", pa.array(grid.astype(int).tolist(), pa.list_(pa.int64())))

    parts = distinct.count() // BLOCK_VECTORS + 1
    blocks = stage(distinct.select("id", "copies", "vector").mapInArrow(cells, "id long, copies long, vector array<double>, cell array<long>")
                   .repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id").coalesce(parts)
                   .mapInArrow(_blocks(directions, epsilon),
                               "block long, low array<double>, high array<double>, first long, last long, "
                               "ids binary, copies binary, rows binary"), "vector_links")
    box = blocks.select("block", "low", "high", F.explode(F.sequence("first", "last")).alias("cell"))
    around = blocks.select(F.col("block").alias("block2"), F.col("low").alias("low2"), F.col("high").alias("high2"),
                           F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    apart = F.aggregate(F.zip_with(
        F.zip_with("low", "high2", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        F.zip_with("low2", "high", lambda x, y: F.greatest(x - y, F.lit(0.0))), lambda x, y: F.greatest(x, y)),
        F.lit(0.0), lambda total, x: total + x * x)
    pairs = (box.join(around, "cell").filter((F.col("block") <= F.col("block2")) & (apart <= (epsilon + SLACK) ** 2))
             .select("block", "block2").distinct())
    held = blocks.select("block", "ids", "copies", "rows")
    both = pairs.join(held, "block").join(held.toDF("block2", "ids2", "copies2", "rows2"), "block2")
    found = stage(both.mapInArrow(_join_blocks(directions, cosine, epsilon), "id long, near long, links long"),
                  "vector_links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "near")).withColumnRenamed("node", "id")
    groups = (distinct.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component")))
    members = vectors.join(groups, "vector").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return (df.select(F.col(f"`{id_col}`").alias("id")).join(members, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").cast("long").alias("component")))
