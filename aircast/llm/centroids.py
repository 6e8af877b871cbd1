"""Centroid clustering over zone maps along a space-filling curve.

Vectors are laid out once along a Hilbert curve through their main directions
and cut into blocks of neighbours.  A block keeps the box around its vectors,
their sum and their number.  In each round the box tells which centroids can be
the nearest of any vector inside; only those are compared, and a block with one
such centroid is added as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import written
from aircast.llm.vectors import numbered_vectors, squared_distances, whole

#: Vectors are turned into whole numbers of this many steps a unit.
STEPS = 1024
#: Vectors of a block: smaller blocks have tighter boxes, larger ones cost less each.
ROWS_PER_BLOCK = 256
#: The curve runs through a grid over this many main directions, with ``2 ** CURVE_BITS`` cells along each.
CURVE_SIZE, CURVE_BITS = 10, 6

BLOCK = "ids array<long>, points binary, low binary, high binary, total binary"
Batches = Iterator[pa.RecordBatch]


def curve_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells (rows of coordinates below ``2 ** bits``) along the Hilbert curve through the grid.

    Neighbours on the curve are neighbours in the grid.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):  # undo the turns of the larger cubes, the largest first
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> level) & 1)
    return place


def main_directions(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mean of all vectors, their main directions as columns, and the spread along each.

    They only decide how vectors are laid out, never which centroid is nearest.
    """
    points = rows.select(array_to_vector("vector").alias("v"))
    facts = points.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("v")).alias("s")).first().s
    if facts["count"] < 2 or not facts["variance"].toArray().any():
        return np.zeros(size), np.eye(size), np.ones(size)
    model = PCA(k=size, inputCol="v", outputCol="p").fit(points)
    spread = np.sqrt(np.maximum(model.explainedVariance.toArray() * facts["variance"].toArray().sum(), 0))
    return facts["mean"].toArray(), model.pc.toArray(), spread


def _along_curve(size: int, mean: np.ndarray, turn: np.ndarray, spread: np.ndarray):
    first, cells = min(CURVE_SIZE, size), 1 << CURVE_BITS

    def run(batches: Batches) -> Batches:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            at = (vectors - mean) @ turn[:, :first] / np.maximum(spread[0], 1e-300)
            grid = np.clip((at + 3) * cells / 6, 0, cells - 1).astype(np.int64)  # three spreads to each side
            yield pa.record_batch([*batch.columns, pa.array(curve_position(grid, CURVE_BITS))],
                                  names=["id", "vector", "place"])
    return run


def _blocks(size: int, steps: int, turn: np.ndarray):
    """Cut vectors in curve order into blocks with a box in the turned space."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            points = whole(batch.column("vector"), size, steps)
            for at in range(0, len(points), ROWS_PER_BLOCK):
                own = points[at:at + ROWS_PER_BLOCK]
                turned = own @ turn
                parts = [own.astype(np.int32), turned.min(0), turned.max(0), own.sum(0)]
                yield pa.record_batch(
                    [pa.array([batch.column("id")[at:at + ROWS_PER_BLOCK].to_pylist()], pa.list_(pa.int64())),
                     *(pa.array([p.tobytes()], pa.binary()) for p in parts)],
                    names=["ids", "points", "low", "high", "total"])
    return run


def possible(low: np.ndarray, high: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Numbers of the centres that may be nearest to some point of a box.

    A centre is out if, even at the corner that suits it best, the centre
    nearest to the middle of the box is closer.
    """
    gaps = ((centres - (low + high) / 2) ** 2).sum(1)
    best = centres[gaps.argmin()]
    apart = centres - best
    lead = (centres ** 2).sum(1) - (best ** 2).sum() - 2 * np.where(apart > 0, high * apart, low * apart).sum(1)
    rounding = 1e-9 * (1 + (centres ** 2).sum(1) + (best ** 2).sum() + (np.maximum(-low, high) ** 2).sum())
    return np.flatnonzero(lead <= rounding)


def _near(row: dict, size: int, centres: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's points and the numbers of the centres to compare them with."""
    low, high = np.frombuffer(row["low"]), np.frombuffer(row["high"])
    return np.frombuffer(row["points"], np.int32).reshape(-1, size).astype(np.int64), possible(low, high, turned)


def _sums(size: int, centres: np.ndarray, turn: np.ndarray):
    """Component sums and number of the vectors nearest to each centre, one set for each task."""
    turned = centres @ turn

    def run(batches: Batches) -> Batches:
        total, count = np.zeros((len(centres), size), np.int64), np.zeros(len(centres), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                points, near = _near(row, size, centres, turned)
                if len(near) == 1:
                    total[near[0]] += np.frombuffer(row["total"], np.int64)
                    count[near[0]] += len(points)
                    continue
                nearest = near[squared_distances(points, centres[near]).argmin(1)]
                for c in np.unique(nearest):
                    total[c] += points[nearest == c].sum(0)
                count += np.bincount(nearest, minlength=len(centres))
        c, p = np.divmod(np.arange(total.size), size)
        yield pa.record_batch([pa.array(c), pa.array(p), pa.array(total.ravel()), pa.array(np.repeat(count, size))],
                              names=["cluster", "position", "total", "n"])
    return run


def _assign(size: int, centres: np.ndarray, turn: np.ndarray):
    turned = centres @ turn

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                points, near = _near(row, size, centres, turned)
                gaps = squared_distances(points, centres[near])
                yield pa.record_batch([pa.array(row["ids"], pa.int64()), pa.array(near[gaps.argmin(1)].astype(np.int32)),
                                       pa.array(gaps.min(1))], names=["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, steps: int = STEPS,
                    seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    Components become whole numbers, ``floor(steps * x)``, so the result is
    exact and the same on every run.  The first centroids are the vectors with
    the smallest SHA-256 of ``seed:id``.  Each round assigns all vectors to
    the nearest centroid (ties: the smaller number) and moves each centroid to the
    rounded-down mean of its vectors; one without vectors stays.

    Returns the id, ``cluster``, the squared ``distance`` to its centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256``, a digest of the centroid's components.

    Vectors that are null, have another number of components than ``size``, or
    hold a null or non-finite one take no part.  Repeated rows each count.  Rows
    without an id are clustered but never start a centroid.  With fewer
    vectors than ``clusters`` there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    rows = numbered_vectors(vectors, id_column, vector_column).where(F.size("vector") == size)
    start = (rows.where(F.col("id").isNotNull())
             .select(F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256).alias("order"), "vector")
             .orderBy("order", "vector").limit(clusters).collect())
    result = f"{id_column} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not start:
        return spark.createDataFrame([], result)
    centres = whole(pa.array([r.vector for r in start]), size, steps)
    mean, turn, spread = main_directions(rows, size)
    blocks = written(
        rows.mapInArrow(_along_curve(size, mean, turn, spread), "id long, vector array<double>, place long")
        # Equal vectors share a place; the id spreads them over several tasks.
        .repartitionByRange("place", F.xxhash64("id")).sortWithinPartitions("place")
        .mapInArrow(_blocks(size, steps, turn), BLOCK), "vector-zones")
    for _ in range(rounds):
        sums = (blocks.mapInArrow(_sums(size, centres, turn), "cluster long, position long, total long, n long")
                .groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        moved = centres.copy()
        for r in sums.where("n > 0").collect():  # one row for each component of each centroid
            moved[r.cluster, r.position] = r.total // r.n
        if (moved == centres).all():
            break  # further rounds change nothing
        centres = moved
    assigned = written(blocks.mapInArrow(_assign(size, centres, turn), "id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.s for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    facts = [(c, s, sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
             for c, s in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")  # a row for each cluster
            .select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
