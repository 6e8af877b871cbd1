"""Jobs on the smallest test tables, checked by laws and brute force."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast.operators import explain
from aircast.plans import archive, serving, training
from aircast.spec import spec_for


@pytest.fixture(scope="module")
def run(spark, small):
    return training.LinearRun(spark, small)


def test_panel_write_is_repeatable(spark, small, workdir):
    a = archive.build_archive_panel(spark, small, workdir)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert a.groupBy("area_code", "date").count().where("count > 1").count() == 0
    b = archive.build_archive_panel(spark, small, workdir)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)


def test_matrix_shape_and_train_only_scaling(run):
    m = run.matrix
    widths = {r["target"]: r["w"] for r in m.select("target", F.size("features").alias("w")).distinct().collect()}
    assert widths == {"O3": 87, "NO2": 103}
    counts = {(r["target"], r["split"]): r["count"] for r in m.groupBy("target", "split").count().collect()}
    n_areas = m.select("area_code").distinct().count()
    assert counts[("O3", "test")] == 365 * n_areas and counts[("NO2", "validation")] == 365 * n_areas
    train = m.where("split = 'train' AND target = 'O3'").select("area_code", "features").collect()
    by_area = {}
    for r in train:
        by_area.setdefault(r["area_code"], []).append(r["features"])
    for rows in by_area.values():
        x = np.array(rows)
        assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
        sd = x.std(axis=0)
        assert np.all(np.isclose(sd, 1) | np.isclose(sd, 0))


def test_inverse_scale_recovers_targets(spark, small):
    inv = training.inverse_scaled(spark, small)
    panel = archive.archive_panel(spark, small).select("area_code", "date", "no2", "o3")
    rows = {(r["area_code"], r["date"]): r for r in panel.collect()}
    dates = {}
    for (area, d) in rows:
        dates.setdefault(area, []).append(d)
    pos = {a: {d: i for i, d in enumerate(sorted(ds))} for a, ds in dates.items()}
    order = {a: sorted(ds) for a, ds in dates.items()}
    for r in inv.where("horizon = 2").limit(300).collect():
        i = pos[r["area_code"]][r["date"]]
        later = rows[(r["area_code"], order[r["area_code"]][i + 2])]
        assert r["value"] == pytest.approx(later[r["target"].lower()], rel=1e-9, abs=1e-9)


def test_pooled_fit_matches_numpy(run):
    for target in ("O3", "NO2"):
        rows = run.matrix.where(f"split = 'train' AND target = '{target}'").select("features", "targets").collect()
        x = np.array([r["features"] for r in rows])
        y = np.array([r["targets"] for r in rows])
        xc, yc = x - x.mean(axis=0), y - y.mean(axis=0)
        w = np.linalg.lstsq(xc, yc, rcond=None)[0]
        fits = run.weights.where(F.col("target") == target).orderBy("horizon").collect()
        for h, f in enumerate(fits):
            pred_ours = x @ np.array(f["weights"]) + f["intercept"]
            pred_np = xc @ w[:, h] + y[:, h].mean()
            assert np.allclose(pred_ours, pred_np, atol=1e-6)


def test_serving_features_equal_training_features(spark, small):
    panel = archive.archive_panel(spark, small).persist()
    ts = training.training_set(spark, small, reuse=False)
    candidates = (ts.rows.where("split = 'test' AND target = 'NO2'")
                  .select("area_code", "date", "x").orderBy("date").limit(40).collect())
    full = {(r["area_code"], r["date"]) for r in panel.select("area_code", "date").collect()}
    checked = 0
    for row in candidates:
        area, day = row["area_code"], row["date"]
        span = [day - dt.timedelta(days=k) for k in range(0, 373)]
        if not all((area, d) in full for d in span):
            continue
        recent = panel.where((F.col("area_code") == area)
                             & F.col("date").between(day - dt.timedelta(days=7), day))
        lookup = serving.year_ago_lookup(recent, panel)
        got = serving.serving_rows(recent, lookup, day, targets=("NO2",)).first()
        assert got is not None
        assert np.allclose(got["x"], row["x"], rtol=1e-12, atol=1e-12)
        checked += 1
        if checked == 3:
            break
    assert checked > 0


def test_permutation_importance_near_its_expectation(run):
    names = run.feature_names
    perm = {r["feature"]: r for r in explain.permutation_importance(
        run.matrix.where("split = 'train' AND target = 'O3'"), run.weights.where("target = 'O3'"),
        {"O3": names["O3"]}).collect()}
    rows = run.matrix.where("split = 'train' AND target = 'O3'").select("features", "targets").collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["targets"] for r in rows])
    fits = run.weights.where("target = 'O3'").orderBy("horizon").collect()
    w = np.array([f["weights"] for f in fits])
    b = np.array([f["intercept"] for f in fits])
    e = y - (x @ w.T + b)
    sst = ((y - y.mean(axis=0)) ** 2).sum(axis=0)
    for j in (0, 1, 20, 60):
        # Exact expectation over uniform permutations: each row's partner is uniform.
        a = e + np.outer(x[:, j], w[:, j])
        xj = x[:, j]
        exp_sse = (a ** 2).sum(axis=0) - 2 * w[:, j] * xj.mean() * a.sum(axis=0) \
            + len(xj) * w[:, j] ** 2 * (xj ** 2).mean()
        estimand = np.mean((exp_sse - (e ** 2).sum(axis=0)) / sst)
        got = perm[names["O3"][j]]["importance"]
        assert abs(got - estimand) <= max(0.10 * abs(estimand), 0.005) * 3


def test_shapley_values_sum_to_prediction_gap(run):
    rows = run.matrix.where("split = 'train' AND target = 'O3'").select("features").collect()
    x = np.array([r["features"] for r in rows])
    fit = run.weights.where("target = 'O3' AND horizon = 1").first()
    w = np.array(fit["weights"])
    phi = w * (x - x.mean(axis=0))
    pred = x @ w + fit["intercept"]
    assert np.allclose(phi.sum(axis=1), pred - pred.mean(), atol=1e-9)
    shap = {r["feature"]: r["importance"] for r in explain.shapley_importance(
        run.matrix.where("split = 'train' AND target = 'O3'"), run.weights.where("target = 'O3'"),
        {"O3": spec_for("O3").feature_names()}).collect()}
    fits = run.weights.where("target = 'O3'").orderBy("horizon").collect()
    wall = np.array([f["weights"] for f in fits])
    want = np.mean([np.abs(wall[h] * (x - x.mean(axis=0))).mean(axis=0) for h in range(3)], axis=0)
    got = np.array([shap[n] for n in spec_for("O3").feature_names()])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12)


def test_daily_refresh_is_idempotent(spark, small, workdir):
    first = sorted(map(tuple, serving.daily_refresh(spark, small, out_dir=workdir).collect()), key=str)
    again = sorted(map(tuple, serving.daily_refresh(spark, small, out_dir=workdir).collect()), key=str)
    assert first == again


def test_forecast_skill_matches_brute_force(spark, small):
    skill = {(r["area_code"], r["target"], r["horizon"]): r
             for r in training.forecast_skill(spark, small).collect()}
    assert skill
    run = training.LinearRun(spark, small)
    pred = run.predictions("test").collect()
    panel = {(r["area_code"], r["date"]): r for r in archive.archive_panel(spark, small).collect()}
    groups = {}
    for p in pred:
        today = panel[(p["area_code"], p["date"])][p["target"].lower()]
        groups.setdefault((p["area_code"], p["target"], p["horizon"]), []).append(
            (p["pred"] - p["actual"], today - p["actual"]))
    for key, errs in groups.items():
        e = np.array(errs)
        mse_m, mse_p = (e[:, 0] ** 2).mean(), (e[:, 1] ** 2).mean()
        assert skill[key]["n"] == len(errs)
        assert skill[key]["skill"] == pytest.approx(1 - mse_m / mse_p, rel=1e-9)


def test_per_area_fit_matches_numpy(spark, small):
    run = training.LinearRun(spark, small, per_series=True)
    fits = {(r["area_code"], r["target"], r["horizon"]): r for r in run.weights.collect()}
    rows = run.matrix.where("split = 'train'").select("area_code", "target", "features", "targets").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["area_code"], r["target"]), []).append(r)
    assert groups
    for (area, target), rs in groups.items():
        x = np.array([r["features"] for r in rs])
        y = np.array([r["targets"] for r in rs])
        xc = x - x.mean(axis=0)
        w = np.linalg.lstsq(xc, y - y.mean(axis=0), rcond=None)[0]
        for h in range(3):
            f = fits[(area, target, h + 1)]
            ours = x @ np.array(f["weights"]) + f["intercept"]
            want = xc @ w[:, h] + y[:, h].mean()
            assert np.allclose(ours, want, atol=1e-6)


def test_pollution_table_live_wins_and_replays(spark, small, workdir):
    stored = serving.pollution_daily_table(spark, small, workdir)
    lazy = serving.pollution_daily(spark, small)
    assert stored.exceptAll(lazy).count() == 0 and lazy.exceptAll(stored).count() == 0
    live_days = {(r["area_code"], r["formula"], r["date"]): r["value"]
                 for r in serving._live_daily(spark, small).collect()}
    rows = {(r["area_code"], r["formula"], r["date"]): r for r in stored.collect()}
    for key, value in live_days.items():
        assert rows[key]["source"] == "live" and rows[key]["value"] == value
    assert stored.groupBy("area_code", "formula", "date").count().where("count > 1").count() == 0


def test_year_ago_lookup_uses_calendar_offsets(spark, small):
    archive_rows = archive.archive_panel(spark, small)
    current = archive_rows.where("date BETWEEN DATE '2023-09-01' AND DATE '2023-09-08'")
    got = serving.year_ago_lookup(current, archive_rows).collect()
    values = {(r["area_code"], r["date"]): r for r in archive_rows.collect()}
    assert got
    for row in got:
        for p in ("o3", "no2"):
            for name, k in serving.LOOKUP_OFFSETS:
                src = values.get((row["area_code"], row["date"] - dt.timedelta(days=k)))
                want = None if src is None else src[p]
                assert row[f"{p}_{name}"] == want


def test_weather_union_keeps_every_row(spark, small):
    from aircast.plans import live
    union = live.weather_union(spark, small)
    n_archive = archive.weather_by_area(spark, small).count()
    n_feed = live.feed_units(spark, small, "truncate").count()
    counts = {r["source"]: r["count"] for r in union.groupBy("source").count().collect()}
    assert counts == {"archive": n_archive, "feed": n_feed}
    assert union.where("source = 'feed' AND weekday IS NOT NULL").count() == 0


def test_daily_refresh_issues_three_days_per_series(spark, data_root, workdir):
    as_of = dt.date(2024, 9, 15)
    rows = serving.daily_refresh(spark, os.path.join(data_root, "sf0.01"), as_of, workdir).collect()
    assert rows
    per_series = {}
    for r in rows:
        assert r["date_predicted"] == as_of
        per_series.setdefault((r["pollutant"], r["area_code"]), set()).add((r["date"] - as_of).days)
        assert r["prediction_value"] is not None
    assert all(h == {1, 2, 3} for h in per_series.values())
