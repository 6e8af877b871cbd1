"""Metrics, scaling, least squares and linear SVR on data made up by the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast.operators.evaluate import error_metrics, overall_rmse
from aircast.operators.linalg import least_squares
from aircast.operators.scaling import minmax_scale, standard_scale
from aircast.operators.svr import fit_linear_svr


def test_error_metrics_examples(spark):
    df = spark.createDataFrame([("A", 1, 10.0, 30.0), ("A", 1, 0.0, 0.0)],
                               "k string, horizon int, actual double, predicted double")
    m = error_metrics(df, ["k", "horizon"]).first()
    assert m["rmse"] == pytest.approx(14.142136, rel=1e-6) and m["smape"] == pytest.approx(0.5)
    df2 = spark.createDataFrame([("A", 1, 0.0, 3.0), ("A", 2, 0.0, 4.0)],
                                "k string, horizon int, actual double, predicted double")
    o = overall_rmse(df2, ["k"]).first()
    assert o["macro_rmse"] == pytest.approx(3.5) and o["pooled_rmse"] == pytest.approx(3.535534, rel=1e-6)


def test_standard_and_minmax_scale(spark):
    rows = [("A", "train", 1.0, 5.0), ("A", "train", 2.0, 5.0), ("A", "train", 3.0, 5.0),
            ("A", "test", 100.0, 7.0)]
    df = spark.createDataFrame(rows, "k string, split string, x double, c double")
    scaled, _ = standard_scale(df, "k", ["x", "c"], F.col("split") == "train")
    got = {r["x"]: r["c"] for r in scaled.where("split = 'train'").collect()}
    assert sorted(got) == pytest.approx([-1.224745, 0.0, 1.224745], rel=1e-6)
    assert set(got.values()) == {0.0}
    test_row = scaled.where("split = 'test'").first()
    assert test_row["x"] == pytest.approx((100 - 2) / np.sqrt(2 / 3))
    mm = minmax_scale(df.withColumn("c", F.lit(None).cast("double")), "k", ["x", "c"]).collect()
    assert sorted(r["x"] for r in mm) == pytest.approx([0.0, 1 / 99, 2 / 99, 1.0])
    assert all(r["c"] is None for r in mm)


def _design(rng, n, p, rank_deficient=False):
    x = rng.normal(size=(n, p))
    if rank_deficient:
        x[:, -1] = x[:, 0] + 2 * x[:, 1]
    w = rng.normal(size=(p, 2))
    y = x @ w + 0.5 + 0.1 * rng.normal(size=(n, 2))
    return x, y


@pytest.mark.parametrize("deficient", [False, True])
def test_least_squares_matches_min_norm_lstsq(spark, deficient):
    rng = np.random.default_rng(1)
    rows = []
    expected = {}
    for g in ("a", "b"):
        x, y = _design(rng, 200, 5, deficient)
        rows += [(g, xi.tolist(), yi.tolist()) for xi, yi in zip(x, y)]
        xc = x - x.mean(axis=0)
        w = np.linalg.lstsq(xc, y - y.mean(axis=0), rcond=None)[0]
        b = y.mean(axis=0) - x.mean(axis=0) @ w
        expected[g] = (b, w)
    df = spark.createDataFrame(rows, "g string, features array<double>, targets array<double>").repartition(7)
    fits = least_squares(df, ["g"]).collect()
    assert len(fits) == 4
    for r in fits:
        b, w = expected[r["g"]]
        h = r["horizon"] - 1
        assert r["intercept"] == pytest.approx(b[h], abs=1e-8)
        assert np.allclose(r["weights"], w[:, h], atol=1e-8)
        assert r["n"] == 200


def _svr_objective(x, y, w, b, c=1.0, eps=0.1):
    r = y - x @ w - b
    return 0.5 * w @ w + c * np.maximum(np.abs(r) - eps, 0).sum()


def _brute_force_svr(x, y, c=1.0, eps=0.1, iters=40000):
    """Gradient descent on a finely smoothed objective; slow but independent."""
    n, p = x.shape
    w, b = np.zeros(p), 0.0
    delta, lr = 1e-4, 1e-3
    for _ in range(iters):
        r = y - x @ w - b
        u = np.abs(r) - eps
        g = np.where(u > delta, 1.0, np.where(u > 0, u / delta, 0.0)) * np.sign(r)
        w -= lr * (w - c * x.T @ g)
        b -= lr * (-c * g.sum())
    return w, b


def test_linear_svr_reaches_the_minimum(spark):
    rng = np.random.default_rng(4)
    n, p = 80, 3
    x = rng.normal(size=(n, p))
    y = x @ np.array([0.8, -0.5, 0.3]) + 0.2 + 0.3 * rng.normal(size=n)
    rows = spark.createDataFrame([("T", xi.tolist(), [float(yi)]) for xi, yi in zip(x, y)],
                                 "target string, features array<double>, targets array<double>")
    start = least_squares(rows, ["target"])
    weights, history = fit_linear_svr(rows, start)
    fit = weights.first()
    ours = _svr_objective(x, y, np.array(fit["weights"]), fit["intercept"])
    wb, bb = _brute_force_svr(x, y)
    best = _svr_objective(x, y, wb, bb)
    assert ours <= best * 1.01
    obj = history[("T", 1)]
    assert all(b <= a + 1e-9 for a, b in zip(obj, obj[1:]))
