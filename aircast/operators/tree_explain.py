"""Feature scores of boosted trees: exact Shapley values and permutation importance.

With some features unknown, a tree's value follows a row at splits on known features
and averages both sides of the others, weighted by the training rows that reached them.
Each leaf then adds its value times one factor for each feature on its path, and the
average over all orders of features is an integral of a polynomial, which a few points
give exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.operators.boosting import Trees, load_boosted
from aircast.operators.explain import feature_name, permuted_pairs


#: Rows whose paths through all trees are followed at once.
FOLLOWED = 2_048


@functools.cache
def _sets(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points and weights that integrate polynomials up to degree ``n - 1`` from 0 to 1, and all sets of n features."""
    at, weight = np.polynomial.legendre.leggauss(n // 2 + 1)
    return (at + 1) / 2, weight / 2, (np.arange(1 << n) >> np.arange(n)[:, None] & 1).astype(bool)


def shares_followed(share: np.ndarray, value: float) -> np.ndarray:
    """What a leaf adds to the Shapley value of each feature on its path, for every set of features that a row follows.

    ``share`` is the part of the training rows that the splits on each feature send to the leaf.  Bit i of a column's
    number says whether the row follows the splits on feature i.
    """
    n = len(share)
    at, weight, follows = _sets(n)
    factors = np.stack([share[:, None] * (1 - at), at + share[:, None] * (1 - at)])  # other way or followed, feature, point
    whole = np.ones((len(at), 1))
    for i in range(n):
        whole = np.concatenate([whole * factors[0, i][:, None], whole * factors[1, i][:, None]], 1)
    others = ((weight / factors).reshape(2 * n, -1) @ whole).reshape(2, n, -1)
    return value * (follows - share[:, None]) * np.where(follows, others[1], others[0])


def shapley_values(trees: Trees, x: np.ndarray) -> np.ndarray:
    """The Shapley value of each feature (column) for each row; a row's sum is its prediction less the unknowing one.

    Rows that follow the same features to a leaf get the same from it, so each leaf is worked out once for
    every such set and looked up for each row.
    """
    columns, out = np.ascontiguousarray(x.T), np.zeros(x.shape[::-1])
    for root in trees.roots:
        waiting = [(int(root), {}, np.zeros(len(x), np.int64))]
        while waiting:
            node, known, code = waiting.pop()
            left, value = int(trees.left[node]), float(trees.value[node])
            if left == node:
                if known and value:
                    out[list(known)] += shares_followed(np.array(list(known.values())), value).take(code, axis=1)
                continue
            f, part = int(trees.feature[node]), trees.cover[left] / trees.cover[node]
            bit = 1 << (list(known).index(f) if f in known else len(known))
            code = code if f in known else code | bit
            above = (columns[f] > trees.threshold[node]) * bit
            share = known.get(f, 1.0)
            waiting.append((left, {**known, f: share * part}, code & ~above))
            waiting.append((left + 1, {**known, f: share * (1 - part)}, code & (above | ~bit)))
    return out.T


def changed_predictions(trees: Trees, x: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's prediction, and by how much it changes when one feature takes its value from ``other``, for each feature.

    Only splits on a row's own path can send it elsewhere, so it is followed anew from the first split on a
    feature that the other value turns.
    """
    score, moved = np.zeros(len(x)), np.zeros(x.shape)
    for first in range(0, len(x), FOLLOWED):
        own, changed = x[first:first + FOLLOWED], other[first:first + FOLLOWED]
        row, node = np.repeat(np.arange(len(own)), len(trees.roots)), np.tile(trees.roots, len(own))
        turns, ends = [], []
        while (trees.left[node] != node).any():
            feature, cut = trees.feature[node], trees.threshold[node]
            above = own[row, feature] > cut
            turned = np.flatnonzero((changed[row, feature] > cut) != above)
            for earlier in turns:
                turned = turned[earlier[turned] != feature[turned]]
            turns.append(np.full(len(node), -1, np.int32))
            turns[-1][turned] = feature[turned]
            below = trees.left[node] + above
            ends.append((turned, feature[turned], _followed(trees, own, changed, row[turned], feature[turned],
                                                            trees.left[node[turned]] + ~above[turned])))
            node = below
        value = trees.value[node]
        score[first:first + FOLLOWED] = value.reshape(len(own), -1).sum(1)
        for turned, feature, end in ends:
            moved[first:first + FOLLOWED] += np.bincount(row[turned] * x.shape[1] + feature, trees.value[end] - value[turned],
                                                         own.size).reshape(own.shape)
    return score, moved


def _followed(trees: Trees, x: np.ndarray, other: np.ndarray, row: np.ndarray, changed: np.ndarray,
              node: np.ndarray) -> np.ndarray:
    """The leaf below ``node`` that each of ``row`` reaches with its feature ``changed`` taken from ``other``."""
    while True:
        feature = trees.feature[node]
        value = np.where(feature == changed, other[row, feature], x[row, feature])
        below = trees.left[node] + (value > trees.threshold[node])
        if (below == node).all():
            return node
        node = below


def unknowing(trees: Trees) -> float:
    """The prediction with all features unknown: leaf values averaged by training rows."""
    total = 0.0
    for root, end in zip(trees.roots, [*trees.roots[1:], len(trees.feature)]):
        leaves = np.arange(root, end)[trees.left[root:end] == np.arange(root, end)]
        total += float(trees.value[leaves] @ trees.cover[leaves] / trees.cover[root])
    return total


def _arrays(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _of_target(batches: Iterator[pa.RecordBatch], target: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = batch.filter(pa.array(np.array(batch.column("target").to_pylist()) == target)) if batch.num_rows else batch
        if own.num_rows:
            yield own


def boosted_shapley(rows: DataFrame, models: DataFrame, names: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mean absolute Shapley value of each feature over rows and horizons: ``target, feature, importance``."""
    loaded = load_boosted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for m, target, _, trees in loaded:
                for own in _of_target([batch], target):
                    size = np.abs(shapley_values(trees, _arrays(own, "features"))).sum(0)
                    yield pa.record_batch([pa.array([target] * len(size)), pa.array([m] * len(size), pa.int32()),
                                           pa.array(range(len(size)), pa.int32()), pa.array(size),
                                           pa.array([own.num_rows] * len(size))],
                                          names=["target", "model", "position", "total", "n"])
    sums = (rows.select("target", "features").repartition(rows.sparkSession.sparkContext.defaultParallelism)
            .mapInArrow(run, "target string, model int, position int, total double, n long"))
    return (sums.groupBy("target", "position").agg((F.sum("total") / F.sum("n")).alias("importance"))
            .select("target", feature_name(F.col("target"), names, F.col("position")).alias("feature"), "importance"))


def boosted_permutation(rows: DataFrame, models: DataFrame, names: Mapping[str, Sequence[str]], repeats: int = 10,
                        seed: int = 2, buckets: int = 16) -> DataFrame:
    """Mean fall in R², over repeats and horizons, when a feature's values are permuted among the rows."""
    loaded = load_boosted(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, target, h, trees in loaded:
                for own in _of_target([batch], target):
                    x, other, y = (_arrays(own, c) for c in ("features", "xp", "targets"))
                    score, moved = changed_predictions(trees, x, other)
                    error = (y[:, h - 1] - score)[:, None]
                    rise = ((error - moved) ** 2 - error ** 2).sum(0)
                    n = len(rise)
                    yield pa.record_batch(
                        [pa.array([target] * n), pa.array([h] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(rise)],
                        names=["target", "horizon", "position", "rise"])
    pairs = permuted_pairs(rows, ["targets"], repeats, seed, buckets)
    rises = (pairs.mapInArrow(run, "target string, horizon int, position int, rise double")
             .groupBy("target", "horizon", "position").agg(F.sum("rise").alias("rise")))
    spread = (rows.select("target", F.posexplode("targets").alias("h", "y")).groupBy("target", "h")
              .agg((F.var_pop("y") * F.count("y")).alias("squares")).withColumn("horizon", F.col("h") + 1))
    fall = F.try_divide(F.col("rise"), F.col("squares")) / repeats
    return (rises.join(spread, ["target", "horizon"]).groupBy("target", "position").agg(F.avg(fall).alias("importance"))
            .select("target", feature_name(F.col("target"), names, F.col("position")).alias("feature"), "importance"))
