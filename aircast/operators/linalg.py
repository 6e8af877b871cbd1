"""Distributed least squares by tall-and-skinny QR (TSQR).

Each task reduces its rows of ``[1, X, Y]`` to the small triangular factor
R of a QR decomposition, per group; factors are then stacked and reduced
again, first within ``fan_in`` buckets and then per group (Benson, Gleich
and Demmel, "Direct QR factorizations for tall-and-skinny matrices in
MapReduce architectures", 2013).  Only ``(1 + p + h)²`` numbers per task
and group cross the network, whatever the row count, and the solve works
on R, whose singular values are those of the centred design, so the
conditioning is not squared as with normal equations.

Least squares with an intercept and minimum-norm weights (intercept not in
the norm) is then solved from R alone: the block of R below the intercept
row is the R factor of the centred design.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def r_factor(block: np.ndarray) -> np.ndarray:
    """The square triangular factor of a block of rows."""
    r = np.linalg.qr(block, mode="r")
    d = block.shape[1]
    if r.shape[0] < d:
        r = np.vstack([r, np.zeros((d - r.shape[0], d))])
    return r


def _group_schema(df: DataFrame, group_cols: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in group_cols]


def partial_factors(df: DataFrame, group_cols: Sequence[str], x: str, y: str,
                    weight: str | None = None) -> DataFrame:
    """One row per task and group: ``n``, dimension ``d`` and R of ``[1, X, Y]``.

    ``weight`` (optional, non-negative) scales each row by its square root,
    giving weighted least squares.
    """
    group_cols = list(group_cols)
    schema = T.StructType(_group_schema(df, group_cols) + [
        T.StructField("part", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("p", T.IntegerType()), T.StructField("h", T.IntegerType()),
        T.StructField("r", T.ArrayType(T.DoubleType()))])
    cols = group_cols + [x, y] + ([weight] if weight else [])

    def run(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        acc: dict[tuple, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for key, g in pdf.groupby(group_cols, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                xs = np.stack(g[x].to_numpy()).astype(float)
                ys = np.stack(g[y].to_numpy()).astype(float)
                block = np.hstack([np.ones((len(g), 1)), xs, ys])
                if weight:
                    block *= np.sqrt(g[weight].to_numpy(dtype=float))[:, None]
                prev = acc.get(key)
                if prev is not None:
                    block = np.vstack([prev[1], block])
                    n = prev[0] + len(g)
                else:
                    n = len(g)
                acc[key] = [n, r_factor(block), xs.shape[1], ys.shape[1]]
        rows = [list(key) + [part, n, p, h, r.ravel().tolist()]
                for key, (n, r, p, h) in acc.items()]
        yield pd.DataFrame(rows, columns=schema.fieldNames())

    return df.select(*cols).mapInPandas(run, schema)


def combine_factors(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Stack and re-factor the R blocks of each group, in ``order`` so results are reproducible."""
    schema = df.schema

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        d = 1 + int(pdf["p"].iloc[0]) + int(pdf["h"].iloc[0])
        stacked = np.vstack([np.asarray(r, dtype=float).reshape(d, d) for r in pdf["r"]])
        r = r_factor(stacked)
        out = pdf.iloc[:1].copy()
        out["n"] = int(pdf["n"].sum())
        out["r"] = [r.ravel().tolist()]
        return out

    return df.groupBy(*keys).applyInPandas(run, schema)


def combined_factors(df: DataFrame, group_cols: Sequence[str], x: str, y: str,
                     weight: str | None = None, fan_in: int = 32) -> DataFrame:
    """Per group: total ``n`` and the R factor of all its rows.

    Blocks are combined within ``fan_in`` buckets of task ids, then per
    group; each level stacks its blocks in a fixed order, so a recomputed
    factor is bit-for-bit the same.
    """
    group_cols = list(group_cols)
    parts = partial_factors(df, group_cols, x, y, weight)
    level1 = combine_factors(parts.withColumn("bucket", F.col("part") % fan_in), group_cols + ["bucket"], "part")
    return combine_factors(level1.withColumn("part", F.col("bucket")), group_cols, "part").drop("part", "bucket")


def solve_min_norm(r: np.ndarray, n: int, p: int, rcond: float | None = None):
    """Intercepts (h,) and weights (h, p) from R of ``[1, X, Y]`` with ``p`` features.

    Weights minimise the residual and, among minimisers, their own norm;
    singular values below ``rcond`` times the largest count as zero
    (default: machine epsilon times ``max(n, p)``, as LAPACK's ``gelsd``).
    """
    r00 = r[0, 0]
    r0x, r0y = r[0, 1:1 + p], r[0, 1 + p:]
    rxx, rxy = r[1:1 + p, 1:1 + p], r[1:1 + p, 1 + p:]
    if rcond is None:
        rcond = np.finfo(float).eps * max(n, p)
    w = np.linalg.lstsq(rxx, rxy, rcond=rcond)[0] if p else np.zeros((0, rxy.shape[1]))
    b = (r0y - r0x @ w) / r00 if r00 != 0 else np.zeros(rxy.shape[1])
    return b, w.T


def least_squares(df: DataFrame, group_cols: Sequence[str], x: str = "features",
                  y: str = "targets", weight: str | None = None,
                  rcond: float | None = None) -> DataFrame:
    """Fit ``y_h = b_h + w_h·x`` per group and output column ``h``.

    Returns one row per group and output index ``horizon`` (1-based):
    ``n``, ``intercept`` and ``weights`` (array in feature order).  The
    solve runs per group on executors; nothing is collected.
    """
    return solve_factors(combined_factors(df, group_cols, x, y, weight), group_cols, rcond)


def solve_factors(factors: DataFrame, group_cols: Sequence[str], rcond: float | None = None) -> DataFrame:
    """Least squares from the combined factor of each group."""
    group_cols = list(group_cols)
    schema = T.StructType(_group_schema(factors, group_cols) + [
        T.StructField("horizon", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        row = pdf.iloc[0]
        p, h = int(row["p"]), int(row["h"])
        d = 1 + p + h
        r = np.asarray(row["r"], dtype=float).reshape(d, d)
        b, w = solve_min_norm(r, int(row["n"]), p, rcond)
        out = [[*[row[c] for c in group_cols], k + 1, int(row["n"]), float(b[k]), w[k].tolist()]
               for k in range(h)]
        return pd.DataFrame(out, columns=[*group_cols, "horizon", "n", "intercept", "weights"])

    return factors.groupBy(*group_cols).applyInPandas(run, schema)


def dot(features, weights):
    """``features · weights`` for two array columns, as a JVM expression."""
    return F.aggregate(F.zip_with(features, weights, lambda a, b: a * b), F.lit(0.0),
                       lambda acc, v: acc + v)
