"""Forecast models over scaled feature matrices.

Forecasts are direct: each horizon has its own model on the same features.
Models train on scaled features and targets; predictions are unscaled with
the series' own target statistics before they are scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.operators.evaluate import error_metrics
from aircast.operators.features import target_scalers
from aircast.operators.linalg import dot, least_squares


def fit_linear(matrix: DataFrame, keys: Sequence[str] = ("target",), split: str = "train") -> DataFrame:
    """Least squares with intercept per key and horizon; minimum-norm weights.

    ``keys=("target",)`` pools all series; ``("area_code", "target")``
    fits one model per series.
    """
    rows = matrix.where(F.col("split") == split) if split else matrix
    return least_squares(rows, list(keys), "features", "targets")


def linear_predictions(matrix: DataFrame, weights: DataFrame, keys: Sequence[str] = ("target",),
                       pooled: bool = True) -> DataFrame:
    """Scaled predictions: one row per matrix row and horizon.

    A pooled model has one weight row per target and horizon (a bound fixed
    by the specification, not by the data), so it is broadcast; per-series
    weights are joined on their keys.
    """
    w = weights.select(*keys, "horizon", "intercept", "weights")
    w = F.broadcast(w) if pooled else w
    return (matrix.join(w, list(keys))
            .withColumn("pred_scaled", F.col("intercept") + dot(F.col("features"), F.col("weights")))
            .withColumn("actual_scaled", F.element_at("targets", F.col("horizon")))
            .drop("intercept", "weights"))


def unscale(pred: DataFrame, stats: DataFrame, series_keys: Sequence[str] = ("area_code",),
            cols: Sequence[str] = ("pred_scaled", "actual_scaled")) -> DataFrame:
    """Map scaled horizon values back to measurement units with the series' target statistics."""
    sc = target_scalers(stats, series_keys)
    joined = pred.join(sc, [*series_keys, "target"])
    m = F.element_at("y_mean", F.col("horizon"))
    s = F.element_at("y_scale", F.col("horizon"))
    out = {c.replace("_scaled", ""): F.col(c) * s + m for c in cols}
    return joined.withColumns(out).drop("y_mean", "y_scale")


def test_metrics(pred: DataFrame, series_keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """n, RMSE and sMAPE per series, target and horizon on unscaled test predictions."""
    return (error_metrics(pred, [*series_keys, "target", "horizon"], "actual", "pred")
            .select(*series_keys, "target", F.col("horizon").cast("int"), "n", "rmse", "smape"))
