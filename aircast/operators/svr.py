"""Linear epsilon-insensitive regression (linear SVR) fitted on Spark.

Objective per target and horizon:
``0.5 |w|² + C Σ max(0, |y - w·x - b| - ε)``.

The loss equals ``½|r - ε| + ½|r + ε| - ε``, and each absolute value is
majorised by ``u² / (2|u₀|) + |u₀| / 2`` at the current residual, so every
majorize-minimize step is a weighted ridge least-squares problem with a
shifted target (Hunter and Lange, "A tutorial on MM algorithms", 2004).
Each step is one distributed QR pass (see :mod:`aircast.operators.linalg`);
only the small R factors and the weights cross to the driver, and the
objective never increases from one step to the next.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.operators.linalg import combined_factors, dot


def _ridge_from_r(r: np.ndarray, p: int, penalty: float = 1.0):
    """Intercept and weights minimising ``½||rows||² + ½ penalty |w|²`` from R of [1, X, y]."""
    d = r.shape[0]
    pen = np.zeros((p, d))
    pen[:, 1:1 + p] = np.sqrt(penalty) * np.eye(p)
    r2 = np.linalg.qr(np.vstack([r, pen]), mode="r")
    a, rhs = r2[:1 + p, :1 + p], r2[:1 + p, 1 + p]
    theta = np.linalg.lstsq(a, rhs, rcond=None)[0]
    return float(theta[0]), theta[1:]


def _long(rows: DataFrame) -> DataFrame:
    return rows.select("target", F.posexplode("targets").alias("h0", "y"), "features").select(
        "target", (F.col("h0") + 1).alias("horizon"), "y", "features")


def fit_linear_svr(rows: DataFrame, start: DataFrame, c: float = 1.0, epsilon: float = 0.1,
                   max_iter: int = 500, tol: float = 1e-5, floor: float = 1e-6):
    """Fit one model per (target, horizon) starting from ``start`` weights.

    ``rows`` are train rows (target, features, targets); ``start`` has
    (target, horizon, intercept, weights), e.g. the least-squares fit.
    Returns (weights DataFrame, objective history per group).  Raises an error
    if the objective still falls by more than ``tol`` after ``max_iter`` steps.
    """
    spark = rows.sparkSession
    long = _long(rows).persist()
    current = {(r["target"], r["horizon"]): (r["intercept"], np.asarray(r["weights"]))
               for r in start.collect()}
    history: dict[tuple, list[float]] = {k: [] for k in current}
    schema = "target string, horizon int, intercept double, weights array<double>"
    for _ in range(max_iter):
        w_df = spark.createDataFrame(
            [(t, h, float(b), w.tolist()) for (t, h), (b, w) in current.items()], schema)
        scored = long.join(F.broadcast(w_df), ["target", "horizon"]).withColumn(
            "r", F.col("y") - F.col("intercept") - dot(F.col("features"), F.col("weights")))
        loss = (scored.groupBy("target", "horizon")
                .agg(F.sum(F.greatest(F.abs("r") - epsilon, F.lit(0.0))).alias("l")).collect())
        for row in loss:
            k = (row["target"], row["horizon"])
            w = current[k][1]
            history[k].append(0.5 * float(w @ w) + c * row["l"])
        done = all(len(v) > 1 and v[-2] - v[-1] <= tol * max(abs(v[-2]), 1.0) for v in history.values())
        if done:
            break
        u1 = F.greatest(F.abs(F.col("r") - epsilon), F.lit(floor))
        u2 = F.greatest(F.abs(F.col("r") + epsilon), F.lit(floor))
        alpha, beta = F.lit(c / 4) / u1, F.lit(c / 4) / u2
        shift = F.lit(epsilon) * (alpha - beta) / (alpha + beta)
        staged = scored.select("target", "horizon", "features",
                               F.array(F.col("y") - shift).alias("yv"),
                               (2 * (alpha + beta)).alias("c"))
        factors = combined_factors(staged, ["target", "horizon"], "features", "yv", weight="c").collect()
        for row in factors:
            p = int(row["p"])
            d = 1 + p + int(row["h"])
            b, w = _ridge_from_r(np.asarray(row["r"]).reshape(d, d), p)
            current[(row["target"], row["horizon"])] = (b, w)
    else:
        raise RuntimeError(f"the regression has not converged to {tol} after {max_iter} steps")
    long.unpersist()
    weights = spark.createDataFrame(
        [(t, h, float(b), w.tolist()) for (t, h), (b, w) in current.items()], schema)
    return weights, history
