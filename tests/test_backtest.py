"""Retraining, forecast intervals, medians and stray stations against NumPy and pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from aircast.operators.quantiles import exact_medians
from aircast.plans.backtest import covered, month_starts, rolling_retrain
from aircast.plans.stations import stray_days


def test_each_month_equals_a_plain_refit(spark):
    rng = np.random.default_rng(2)
    rows, day = [], dt.date(2023, 1, 1)
    for area, first in (("A", 0), ("B", 40), ("C", 75)):  # C starts after the first fit
        for i in range(first, 150):
            x = rng.normal(size=3) * (1 + first) + first
            x = [*x.tolist(), float(x[0] + x[1]), 5.0]  # a combination and a constant
            rows.append((area, "O3", day + dt.timedelta(i), x, [float(x[0] - x[2] + rng.normal()), float(x[1])]))
    months = month_starts(dt.date(2023, 3, 1), 3)
    found = rolling_retrain(spark.createDataFrame(rows, "area_code string, target string, date date, x array<double>, "
                                                        "y array<double>"), months).toPandas()
    df = pd.DataFrame(rows, columns=["area", "target", "date", "x", "y"])

    def refit(month):
        known = df[df.date <= month - dt.timedelta(4)]
        scale = {}
        for area, g in known.groupby("area"):
            v = np.hstack([np.stack(g.x), np.stack(g.y)])
            scale[area] = v.mean(0), np.where(v.std(0) < 1e-9, 1, v.std(0))
        z = np.stack([(np.r_[x, y] - scale[a][0]) / scale[a][1] for a, x, y in zip(known.area, known.x, known.y)])
        x, y = z[:, :5], z[:, 5:]
        w = np.linalg.lstsq(x - x.mean(0), y - y.mean(0), rcond=1e-12)[0]
        return scale, w, y.mean(0) - x.mean(0) @ w

    def errors(model, month, area):
        scale, w, b = model
        own = df[(df.area == area) & (pd.to_datetime(df.date).dt.month == month.month)]
        if area not in scale or not len(own):
            return None
        m, s = scale[area]
        pred = (((np.stack(own.x) - m[:5]) / s[:5]) @ w + b) * s[5:] + m[5:]
        return np.sqrt(((pred - np.stack(own.y)) ** 2).mean(0))
    expected = {}
    for month in months:
        for area in "ABC":
            own, frozen = (errors(refit(m), month, area) for m in (month, months[0]))
            for h in (0, 1) if own is not None else ():
                expected[area, month, h + 1] = own[h], np.nan if frozen is None else frozen[h]
    got = {(r.area_code, r.month, r.horizon): (r.rmse, r.rmse_frozen) for r in found.itertuples()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert np.allclose(np.array(got[key], float), value, rtol=1e-5, atol=1e-7, equal_nan=True)


def test_intervals_come_from_validation_errors_alone(spark):
    rows = [("A", "O3", 1, "validation", 10.0, 10.0 + e) for e in (1.0, 2.0, 3.0, 4.0)]
    rows += [("A", "O3", 1, "test", 0.0, a) for a in (1.29, 1.31, 3.69, 3.71)]
    r = covered(spark.createDataFrame(rows, "area_code string, target string, horizon int, split string, pred double, actual double")).first()
    assert (r.low, r.high) == pytest.approx((1.3, 3.7)) and (r.n, r.coverage) == (4, 0.5)


def test_exact_medians(spark):
    rng = np.random.default_rng(5)
    values = {"odd": rng.normal(size=101), "even": rng.normal(size=50), "ties": np.repeat([1.0, 1.5, 7.0], [5, 5, 1]),
              "apart": np.array([-3.0, 9.0]), "one": np.array([2.5])}
    rows = [(k, float(v)) for k, own in values.items() for v in own] + [("odd", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    for width in (1 / 64, 100.0):
        assert {r.k: r.median for r in exact_medians(df, ["k"], "v", width).collect()} == \
            pytest.approx({k: np.median(v) for k, v in values.items()})


def test_stray_days_equal_pandas_and_ignore_a_constant(spark):
    rng = np.random.default_rng(6)
    rows = [("A", f"s{s}", "NO2", dt.date(2024, 1, 1) + dt.timedelta(i), float(20 + s + rng.normal() + 30 * (s == 2 and i == 7)))
            for i in range(40) for s in range(4) if (i + s) % 5]
    rows += [("A", "s0", "O3", dt.date(2024, 1, 1), 5.0), ("A", "s1", "NO2", dt.date(2024, 3, 1), 99.0), ("A", "s1", "NO2", dt.date(2024, 1, 9), None)]
    schema = "area_code string, station_code string, formula string, date date, mean double"
    df = pd.DataFrame(rows, columns=["a", "s", "f", "date", "mean"]).dropna()
    df["area"] = df.groupby(["f", "date"])["mean"].transform("mean")
    df = df[df.groupby(["f", "date"])["mean"].transform("size") > 1]
    dev = df["mean"] - df["area"]
    score = dev / (1.4826 * (dev - dev.median()).abs().median())
    expected = {(s, d): v for s, d, v in zip(df.s, df.date, score) if abs(v) > 3}
    assert ("s2", dt.date(2024, 1, 8)) in expected
    for shift in (0.0, 1000.0):
        moved = [(*r[:4], None if r[4] is None else r[4] + shift) for r in rows]
        found = {(r.station_code, r.date): r.score for r in stray_days(spark.createDataFrame(moved, schema)).collect()}
        assert found == pytest.approx(expected, rel=1e-6)
