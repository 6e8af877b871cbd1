"""Window operators and panel aggregates on small series built by the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from aircast.operators import aggregates as agg
from aircast.operators import windows as win


def series(spark, values, start=dt.date(2024, 1, 1), key="A"):
    rows = [(key, start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, date date, x double")


def col_of(df, name):
    return [r[name] for r in df.orderBy("k", "date").collect()]


def test_moving_average_needs_all_rows(spark):
    df = series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    got = col_of(win.moving_average(df, "k", "date", ["x"], 3), "x_sma_3")
    assert got == [None, None, 2.0, None, None, None, 6.0]


def test_forward_fill_keeps_leading_nulls(spark):
    df = series(spark, [None, 1.0, None, 3.0])
    assert col_of(win.forward_fill(df, "k", "date", ["x"]), "x") == [None, 1.0, 1.0, 3.0]


def test_lags_and_leads_count_rows_and_stay_in_series(spark):
    a = series(spark, [1.0, 2.0, 3.0], key="A")
    b = series(spark, [10.0, 20.0], key="B")
    df = a.unionByName(b)
    lags = win.lag_features(df, "k", "date", ["x"], 2).orderBy("k", "date").collect()
    assert [r["x_lag_1"] for r in lags] == [None, 1.0, 2.0, None, 10.0]
    assert [r["x_lag_2"] for r in lags] == [None, None, 1.0, None, None]
    leads = win.lead_targets(df, "k", "date", ["x"], 1).orderBy("k", "date").collect()
    assert [r["x_plus_1_day"] for r in leads] == [2.0, 3.0, None, 20.0, None]


def test_ema_seeded_with_first_value(spark):
    df = series(spark, [None, 4.0, 8.0, 0.0])
    got = col_of(win.exp_moving_average(df, "k", "date", ["x"], 7), "x_ema_7")
    assert got == [None, 4.0, 5.0, 3.75]


def test_ema_long_series_matches_recursion(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=400).tolist()
    got = col_of(win.exp_moving_average(series(spark, values), "k", "date", ["x"], 7), "x_ema_7")
    e, want = values[0], []
    for v in values:
        e = 0.25 * v + 0.75 * e if want else v
        want.append(e)
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


@pytest.mark.parametrize("n,train", [(729, None), (730, 0), (731, 1)])
def test_split_sizes(spark, n, train):
    df = series(spark, [1.0] * n)
    out = win.chronological_split(df, "k", "date")
    if train is None:
        assert out.count() == 0
        assert win.too_short_to_split(df, "k").count() == 1
    else:
        counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert counts.get("train", 0) == train and counts["test"] == 365
        assert counts["validation"] == 365
        first = out.orderBy("date").first()
        assert first["row_index"] == 0


def test_weeks_end_on_sunday_with_empty_weeks(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2024, 10, 20), 1.0), ("A", dt.date(2024, 10, 21), 3.0),
         ("A", dt.date(2024, 11, 4), None)], "k string, date date, x double")
    got = {r["week_end"]: r["x"] for r in agg.weekly_mean(df, "k", "date", ["x"]).collect()}
    assert got == {dt.date(2024, 10, 20): 1.0, dt.date(2024, 10, 27): 3.0,
                   dt.date(2024, 11, 3): None, dt.date(2024, 11, 10): None}


def test_weekday_profile_has_seven_rows(spark):
    df = series(spark, [1.0, 2.0, 3.0])
    prof = agg.weekday_profile(df, "k", "date", ["x"]).orderBy("weekday").collect()
    assert [r["weekday"] for r in prof] == list(range(7))
    assert prof[0]["day_name"] == "Monday" and prof[0]["x"] == 1.0 and prof[3]["x"] is None


def test_correlation_handles_constant_and_pairs(spark):
    rows = [("A", dt.date(2024, 1, i + 1), float(i), 2.0 * i + 1, 5.0, None if i == 0 else float(-i))
            for i in range(6)]
    df = spark.createDataFrame(rows, "k string, date date, a double, b double, c double, d double")
    r = {(x["column_a"], x["column_b"]): x for x in
         agg.correlation_matrix(df, "k", ["a", "b", "c", "d"]).collect()}
    assert len(r) == 16
    assert r[("a", "b")]["r"] == pytest.approx(1.0)
    assert r[("a", "c")]["r"] is None and r[("c", "c")]["r"] is None
    assert r[("a", "d")]["n_pairs"] == 5 and r[("a", "d")]["r"] == pytest.approx(-1.0)
    assert r[("d", "a")]["r"] == r[("a", "d")]["r"]


def test_summary_and_missing_report(spark):
    df = series(spark, [1.0, None, 3.0])
    s = agg.summary_stats(df, "k", ["x"]).first()
    assert (s["n"], s["min"], s["max"]) == (2, 1.0, 3.0)
    assert s["variance"] == pytest.approx(2.0)
    m = agg.missing_report(df, "k", "date", ["x"]).first()
    assert (m["n_rows"], m["n_missing"], m["complete"]) == (3, 1, False)
    assert m["missing_dates"] == [dt.date(2024, 1, 2)]


def test_seasonal_decompose_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    period, n = 7, 30
    x = (np.sin(np.arange(n) * 2 * np.pi / period) + 0.1 * rng.normal(size=n) + np.arange(n) * 0.05)
    df = series(spark, [None, None] + x.tolist())
    got = win.seasonal_decompose(df, "k", "date", "x", period).orderBy("date").collect()
    half = period // 2
    trend = np.array([x[i - half:i + half + 1].mean() if half <= i < n - half else np.nan
                      for i in range(n)])
    d = x - trend
    s = np.array([np.nanmean(d[p::period]) for p in range(period)])
    s -= s.mean()
    seasonal = s[np.arange(n) % period]
    assert len(got) == n
    assert np.allclose([r["trend"] if r["trend"] is not None else np.nan for r in got], trend,
                       equal_nan=True)
    assert np.allclose([r["seasonal"] for r in got], seasonal)


def test_gap_fill_marks_filled_days(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0, None), ("A", dt.date(2024, 1, 3), None, 2.0)],
                               "k string, date date, x double, y double")
    got = win.gap_filled(df, "k", "date", ["x", "y"]).orderBy("date").collect()
    assert [(r["x"], r["y"], r["filled"]) for r in got] == [
        (1.0, None, False), (1.0, None, True), (1.0, 2.0, True)]


@pytest.mark.parametrize("report", [agg.weekly_mean, agg.normal_year_profile])
def test_weekly_reports_read_their_rows_once(spark, report):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    days = spark.range(500).select(F.lit("A").alias("k"), F.date_add(F.lit("2022-01-03").cast("date"), F.col("id").cast("int")).alias("date"),
                                   F.col("id").cast("double").alias("x"))
    # Made up so that weeks 11 to 20 have no rows.
    rows = days.where("id < 70 or id >= 140").mapInArrow(counted, days.schema)
    found = report(rows, "k", "date", ["x"]).collect()
    assert seen.value == 430
    if report is agg.weekly_mean:
        assert [r.x for r in sorted(found, key=lambda r: r.week_end)] == [
            *(7.0 * w + 3 for w in range(10)), *[None] * 10, *(7.0 * w + 3 for w in range(20, 71)), 498.0]
