"""Approximate nearest neighbours by collision counting on single projections.

The vectors of a block are projected on single directions, each kept as one
sorted array. A query looks at a window around its own projection in every
array. All windows widen together, from radius to radius (virtual rehashing:
no array is built anew), and each vector counts the windows it falls in: those
whose two ends its place in the array lies between.
Vectors with enough collisions for the radius are verified by their inner
product. A query is done when its k-th best so far lies within the radius.
The k-th best of a small sample of all rows bounds the radius from above, so
windows start close to the width that they need.

Largest inner product becomes smallest distance by one more dimension that
brings every vector to the same length. All rows are indexed, in blocks of
bounded size; each block of queries meets every block of rows once, and the
best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.groups import sorted_groups
from orderflow.llm.vectors import matrix, usable_vectors
from orderflow.session import stage

BLOCK_VECTORS = 4096
QUERY_BLOCK = 4096
# Vectors that each query is compared with first, to learn how far it has to look.
SAMPLE_VECTORS = 8192
# Directions to project on, at most one per dimension.
AXES = 48
# Radii tried up to the bound, each this much wider.
STEPS = 2
WIDER = 1.12
# Window half-width in radii, per root of the dimension count.
HALF_WIDTH = 1.0
# How many deviations below its expected collisions a vector at the radius may stay.
DEVIATIONS = 1.5
# Products this close to the k-th best, relative to the largest possible, are computed again before they are ranked.
ROUNDING = 1e-9


def directions(dimensions: int) -> np.ndarray:
    draw = np.random.default_rng(3)
    return np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0][:, :AXES]


class CollisionIndex:
    """One block of vectors, all of length ``length`` after adding a dimension."""

    def __init__(self, rows: np.ndarray, length: float):
        missing = np.sqrt(np.maximum(length ** 2 - (rows ** 2).sum(axis=1), 0))
        self.rows, self.length = rows, length
        self.axes = directions(rows.shape[1] + 1)
        projected = (np.column_stack([rows, missing]) @ self.axes).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.places = np.empty(order.shape, dtype=np.uint16)
        np.put_along_axis(self.places, order, np.arange(len(rows), dtype=np.uint16)[None, :], axis=1)
        self.width = HALF_WIDTH / np.sqrt(rows.shape[1] + 1)
        # A component of a random unit vector is nearly normal with deviation 1 / sqrt(dimensions).
        sure = self.probability(HALF_WIDTH)
        arrays = len(self.sorted)
        self.enough = arrays * sure - DEVIATIONS * np.sqrt(arrays * sure * (1 - sure))

    @staticmethod
    def probability(deviations: float) -> float:
        from math import erf

        return erf(deviations / np.sqrt(2))

    def windows(self, queries: np.ndarray, norms: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the window of every query begins in each array, and how many places it has."""
        centres = np.column_stack([queries / norms[:, None] * self.length, np.zeros(len(queries))]) @ self.axes
        reach = radii * self.width
        low, high = (np.stack([s.searchsorted(c + side * reach, where) for s, c in zip(self.sorted, centres.T)], axis=1)
                     for side, where in ((-1, "left"), (1, "right")))
        return low.astype(np.uint16), (high - low).astype(np.uint16)

    def search(self, queries: np.ndarray, k: int, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, places and inner products of about the best ``k`` of this block within its bound."""
        norms = np.linalg.norm(queries, axis=1)
        radii = [bounds / WIDER ** step for step in range(STEPS - 1, -1, -1)]
        windows = [self.windows(queries, norms, r) for r in radii]
        for i, (query, norm) in enumerate(zip(queries, norms)):
            found, product = np.zeros(0, dtype=np.int64), np.zeros(0)
            for radius, (low, size) in zip(radii, windows):
                # Places before the window wrap around to large numbers.
                met = (self.places - low[i][:, None]) < size[i][:, None]
                enough = met.view(np.uint8).sum(axis=0, dtype=np.uint8) >= self.enough
                enough[found] = False
                new = np.flatnonzero(enough)
                found, product = np.append(found, new), np.append(product, self.rows[new] @ query)
                if k <= len(found) and within(np.partition(product, -k)[-k], norm, self.length) <= radius[i]:
                    break
            if k < len(found):
                worst = np.partition(product, -k)[-k]
                found = found[product >= worst - ROUNDING * norm * self.length]
            # A matrix product rounds equal rows differently by their place; what is ranked is added up row by row.
            yield found, (self.rows[found] * query).sum(axis=1)


def within(product: float, norm: float, length: float) -> float:
    """The distance at which a lengthened vector has this inner product with a query of length ``norm``."""
    return np.sqrt(np.maximum(2 * length ** 2 - 2 * product / norm * length, 0))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in sorted_groups(batches, ["block"]):
        yield pa.RecordBatch.from_pydict({
            "block": table.column("block")[:1].combine_chunks(),
            "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
            "rows": pa.array([matrix(table.column("vector")).tobytes()], pa.binary())})


def packed(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors each, one per row, and their number."""
    blocks = vectors.count() // size + 1
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return (placed.repartition("block").sortWithinPartitions("block", "id")
            .mapInArrow(_pack, "block long, ids binary, rows binary")), blocks


def nearest(df: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for every query, but for the query's own id.

    Returns ``query_id, rank, id, score``, ties to the smaller id. Null ids and
    vectors that are null, empty, zero or hold null or non-finite components
    take no part. Repeated rows count once.
    """
    vectors = stage(usable_vectors(df, id_col, vector_col).distinct(), "nearest")
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0] or 1.0
    rows, blocks = packed(vectors, BLOCK_VECTORS)
    asked = packed(usable_vectors(queries, id_col, vector_col).distinct(), QUERY_BLOCK)[0].select(
        F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    sample = vectors.sparkSession.sparkContext.broadcast(matrix(drawn.column("vector")))

    def bounds(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """How far each query has to look: not beyond its k-th best in the sample, itself left out."""
        for packs in batches:
            found = []
            for ids, rows in zip(*(p.to_pylist() for p in packs)):
                queries = np.frombuffer(rows).reshape(len(ids) // 8, -1)
                bound = np.full(len(queries), 2 * longest)
                if len(sample.value) > k:
                    for i in range(0, len(queries), 256):
                        part = queries[i:i + 256]
                        bound[i:i + 256] = within(np.partition(part @ sample.value.T, -k - 1, axis=1)[:, -k - 1],
                                                  np.linalg.norm(part, axis=1), longest)
                found.append(bound.tobytes())
            yield pa.array(found, pa.binary())

    bounded = stage(asked.withColumn("bounds", F.arrow_udf(bounds, "binary")("query_ids", "query_rows")), "nearest")
    pairs = bounded.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        built: tuple = (None, None)
        for batch in batches:
            for pair in batch.to_pylist():
                ids, asking = (np.frombuffer(pair[c], dtype=np.int64) for c in ("ids", "query_ids"))
                if built[0] != pair["block"]:
                    built = pair["block"], CollisionIndex(np.frombuffer(pair["rows"]).reshape(len(ids), -1), longest)
                found, vectors = [], np.frombuffer(pair["query_rows"]).reshape(len(asking), -1)
                for query, (places, scores) in zip(asking.tolist(), built[1].search(
                        vectors, k + 1, np.frombuffer(pair["bounds"]))):
                    other = ids[places] != query
                    places, scores = places[other], scores[other]
                    best = np.lexsort((ids[places], -scores))[:k]
                    found.append((np.full(len(best), query), ids[places[best]], scores[best]))
                query_id, near, score = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_pydict({"query_id": query_id, "id": near, "score": score})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.join(rows, "block").mapInArrow(search, "query_id long, id long, score double")
            .groupBy("query_id", "id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
