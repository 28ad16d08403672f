"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors that directions are fitted on, at most (about, as they are drawn by hash).
SAMPLE_VECTORS = 20_000


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows whose vector has a direction.

    Null ids, and vectors that are null, empty, zero or hold null or
    non-finite components, are left out.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls, all of one length, as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    # Scaling first keeps very large and very small components from overflowing.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def drawn_by(id_col: str, most: int, rows: int) -> Column:
    """Whether an id is in a sample of about ``most`` of ``rows`` rows, drawn by a hash of the id."""
    # Fine enough for any table: of a trillion rows, the hash still tells 8,000 from 8,001.
    return F.pmod(F.xxhash64(id_col), F.lit(1 << 62)) < int((1 << 62) * min(1.0, most / max(rows, 1)))


def sample_matrix(vectors: DataFrame, most: int = SAMPLE_VECTORS) -> np.ndarray:
    """About ``most`` vectors at most, drawn by a hash of their id."""
    drawn = vectors.filter(drawn_by("id", most, vectors.count()))
    return matrix(drawn.select("vector").toArrow().column("vector"))
