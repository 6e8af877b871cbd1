"""Vectors as whole numbers, so that sums and distances are exact and do not depend on the order of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this could overflow a 64-bit sum of squares.
LARGEST = 1 << 26
#: Whole numbers up to here are exact in double precision, so matrix products may use it.
EXACT = float(1 << 53)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def numbered_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of all rows with finite vectors of at least one component."""
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    return rows.where(is_finite(F.col("vector")) & (F.size("vector") > 0))


def whole(column: pa.Array, size: int, factor: int) -> np.ndarray:
    """``floor(factor * x)`` of every component, a row for each vector of ``size`` components."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * factor)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // factor} for exact distances")
    return values.astype(np.int64).reshape(-1, size)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number points (rows) to centres (columns)."""
    if not len(points):
        return np.zeros((0, len(centres)), np.int64)
    largest = max(np.abs(points).max(), np.abs(centres).max())
    kind = np.float64 if 4.0 * points.shape[1] * float(largest) ** 2 < EXACT else np.int64
    a, b = points.astype(kind), centres.astype(kind)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
