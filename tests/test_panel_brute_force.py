"""The archive panel and its analyses against plain Python / pandas on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from aircast.plans import archive, panel
from tests.helpers import duck

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def _time(text):
    t = text.strip(" ")
    m = re.fullmatch(r"(\d{4})(\d{2})(\d{2}) (\d{2}):(\d{2})", t)
    if m:
        y, mo, d, h, mi = map(int, m.groups())
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::\d{2})?.*", t)
        if not m:
            return None
        y, mo, d, h, mi = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def python_panel(root):
    files = pq.read_table(os.path.join(root, "export_files.parquet")).to_pydict()
    hourly = defaultdict(list)  # (area, station, formula, date) -> values
    for path, content in zip(files["path"], files["content"]):
        lines = [ln.rstrip("\r") for ln in content.decode("latin-1").split("\n")]
        lines = [ln for ln in lines if ln]
        stations = [c.strip(" ") for c in lines[0].split(";")[4:]]
        area = path.split("archive/")[1].split("/")[0]
        formula = path.rsplit("/", 1)[1].split("_")[0]
        for line in lines[10:-1]:
            cells = line.split(";")
            ts = _time(cells[3]) if len(cells) > 3 else None
            if ts is None:
                continue
            for k, st in enumerate(stations):
                cell = cells[4 + k].strip(" ") if 4 + k < len(cells) else ""
                v = float(cell) if DECIMAL.fullmatch(cell) else None
                hourly[(area, st, formula, ts.date())].append(v)
    station_mean = defaultdict(list)
    for (area, st, formula, day), vals in hourly.items():
        present = [v for v in vals if v is not None]
        station_mean[(area, formula, day)].append(sum(present) / len(present) if present else None)
    pollution = defaultdict(dict)
    for (area, formula, day), means in station_mean.items():
        present = [m for m in means if m is not None]
        if formula in ("NO2", "O3"):
            pollution[(area, day)][formula.lower()] = sum(present) / len(present) if present else None
    weather = duck(root, archive.WEATHER_ARCHIVE_CLEAN_SQL)
    areas = pq.read_table(os.path.join(root, "areas.parquet")).to_pandas()
    weather = weather.merge(areas[["area_code", "weather_stn"]], left_on="stn", right_on="weather_stn")
    wx = {(r.area_code, pd.Timestamp(r.date).date()): r for r in weather.itertuples()}
    out = {}
    for key in set(pollution) | set(wx):
        p = pollution.get(key, {})
        w = wx.get(key)
        out[key] = {"no2": p.get("no2"), "o3": p.get("o3"),
                    **{c: (None if w is None or pd.isna(getattr(w, c)) else int(getattr(w, c)))
                       for c in ("wind_speed", "mean_temp", "global_radiation", "precipitation",
                                 "pressure", "minimum_visibility", "humidity")}}
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def panel_rows(spark, small):
    return {(r["area_code"], r["date"]): r.asDict() for r in archive.archive_panel(spark, small).collect()}


def test_archive_panel_matches_python(small, panel_rows):
    want = python_panel(small)
    assert set(panel_rows) == set(want)
    for key, row in want.items():
        got = panel_rows[key]
        for col, v in row.items():
            assert close(got[col], v) if isinstance(v, float) or v is None else got[col] == v, (key, col)
        assert got["weekday"] == key[1].strftime("%A")


def _frame(panel_rows):
    df = pd.DataFrame(list(panel_rows.values()))
    return df.sort_values(["area_code", "date"]).reset_index(drop=True)


def test_weekly_and_weekday_match_pandas(spark, small, panel_rows):
    df = _frame(panel_rows)
    df["week_end"] = df["date"].apply(lambda d: d + dt.timedelta(days=(6 - d.weekday())))
    want = df.groupby(["area_code", "week_end"])[["no2", "o3"]].mean()
    got = {(r["area_code"], r["week_end"]): r for r in panel.weekly(spark, small).collect()}
    for (area, week), row in want.iterrows():
        g = got[(area, week)]
        assert close(g["no2"], None if pd.isna(row["no2"]) else row["no2"])
    spans = df.groupby("area_code")["week_end"].agg(["min", "max"])
    assert len(got) == sum((r["max"] - r["min"]).days // 7 + 1 for _, r in spans.iterrows())
    prof = {(r["area_code"], r["weekday"]): r for r in panel.weekday(spark, small).collect()}
    df["wd"] = df["date"].apply(lambda d: d.weekday())
    for (area, wd), row in df.groupby(["area_code", "wd"])[["no2", "o3"]].mean().iterrows():
        assert close(prof[(area, wd)]["o3"], None if pd.isna(row["o3"]) else row["o3"])


def test_stats_and_correlations_match_pandas(spark, small, panel_rows):
    df = _frame(panel_rows)
    cols = ["no2", "o3", "wind_speed", "mean_temp", "global_radiation", "precipitation", "pressure",
            "minimum_visibility", "humidity"]
    stats = {(r["area_code"], r["column"]): r for r in panel.stats(spark, small).collect()}
    corr = {(r["area_code"], r["column_a"], r["column_b"]): r for r in panel.correlations(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        g = g[cols].astype(float)
        for c in cols:
            s = g[c].dropna()
            got = stats[(area, c)]
            assert got["n"] == len(s)
            if len(s) >= 2:
                assert close(got["stddev"], float(s.std(ddof=1)))
        for a in cols:
            for b in cols:
                both = pd.DataFrame({"x": g[a], "y": g[b]}).dropna()
                got = corr[(area, a, b)]
                assert got["n_pairs"] == len(both)
                if len(both) >= 2 and both["x"].std() > 0 and both["y"].std() > 0:
                    want = float(np.corrcoef(both["x"], both["y"])[0, 1])
                    assert got["r"] == pytest.approx(want, abs=1e-9)
                else:
                    assert got["r"] is None


def test_row_windows_match_pandas(spark, small, panel_rows):
    df = _frame(panel_rows)
    lags = {(r["area_code"], r["date"]): r for r in panel.lags(spark, small).collect()}
    sma = {(r["area_code"], r["date"]): r for r in panel.moving_average(spark, small).collect()}
    ly = {(r["area_code"], r["date"]): r for r in panel.last_year(spark, small).collect()}
    ema = {(r["area_code"], r["date"]): r for r in panel.ema(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        g = g.reset_index(drop=True)
        no2 = g["no2"].astype(float)
        want_lag3 = no2.shift(3)
        want_sma = no2.rolling(7).mean()
        want_ly = g["o3"].astype(float).shift(368)
        filled = no2.ffill()
        want_ema = filled.ewm(span=7, adjust=False).mean()
        for i, d in enumerate(g["date"]):
            k = (area, d)
            assert close(lags[k]["no2_lag_3"], None if pd.isna(want_lag3[i]) else want_lag3[i])
            assert close(sma[k]["no2_sma_7"], None if pd.isna(want_sma[i]) else want_sma[i])
            assert close(ly[k]["o3_last_year_3_days_before"], None if pd.isna(want_ly[i]) else want_ly[i])
            e = ema[k]["no2_ema_7"]
            assert (e is None and pd.isna(want_ema[i])) or e == pytest.approx(want_ema[i], rel=1e-9)


def _week_end(d):
    return d + dt.timedelta(days=(6 - d.weekday()))


def test_profiles_and_recent_rows_match_pandas(spark, small, panel_rows):
    df = _frame(panel_rows)
    df["week_end"] = df["date"].apply(_week_end)
    # Normal year: weekly means within each period, then monthly means of the weekly means.
    got = {(r["area_code"], r["period"], r["month"]): r for r in panel.normal_year(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        latest = max(d.year for d in g["date"])
        g = g.assign(period=["latest" if d.year == latest else "earlier" for d in g["date"]])
        weekly = g.groupby(["period", "week_end"])[["no2", "o3"]].mean()
        weekly = weekly[weekly["no2"].notna() | weekly["o3"].notna()].reset_index()
        weekly["month"] = weekly["week_end"].apply(lambda d: d.month)
        for (period, month), w in weekly.groupby(["period", "month"]):
            row = got[(area, period, month)]
            assert row["n_weeks"] == len(w)
            want = w["o3"].mean()
            assert close(row["o3"], None if pd.isna(want) else float(want))
    # Trailing year: rows on or after the latest date minus twelve months.
    trailing = {(r["area_code"], r["week_end"]): r for r in panel.trailing_year_weekly(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        last = max(g["date"])
        cut = last.replace(year=last.year - 1) if not (last.month == 2 and last.day == 29) \
            else dt.date(last.year - 1, 2, 28)
        kept = g[g["date"] >= cut]
        for week, w in kept.groupby("week_end"):
            want = w["no2"].mean()
            assert close(trailing[(area, week)]["no2"], None if pd.isna(want) else float(want))
    # Latest rows and day-over-day change.
    latest = panel.latest(spark, small).collect()
    changes = {(r["area_code"], r["date"]): r for r in panel.changes(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        top = sorted(g["date"], reverse=True)[:11]
        assert sorted((r["date"] for r in latest if r["area_code"] == area), reverse=True) == top
        vals = list(g["no2"])
        for i, d in enumerate(g["date"]):
            prev = vals[i - 1] if i else None
            cur = vals[i]
            want = None if (prev is None or cur is None or pd.isna(prev) or pd.isna(cur)) \
                else int(math.trunc(cur)) - int(math.trunc(prev))
            assert changes[(area, d)]["no2_change"] == want


def test_gap_fill_missing_report_and_decomposition_match_pandas(spark, small, panel_rows):
    df = _frame(panel_rows)
    cols = ["no2", "o3", "wind_speed", "mean_temp", "global_radiation", "precipitation", "pressure",
            "minimum_visibility", "humidity"]
    missing = {(r["area_code"], r["column"]): r for r in panel.missing_values(spark, small).collect()}
    filled = {(r["area_code"], r["date"]): r for r in panel.gap_filled(spark, small).collect()}
    decomposed = {(r["area_code"], r["date"]): r for r in panel.decomposition(spark, small).collect()}
    for area, g in df.groupby("area_code"):
        for c in cols:
            gaps = sorted(d for d, v in zip(g["date"], g[c]) if v is None or pd.isna(v))
            m = missing[(area, c)]
            assert (m["n_rows"], m["n_missing"], m["missing_dates"]) == (len(g), len(gaps), gaps)
        days = pd.date_range(min(g["date"]), max(g["date"]), freq="D").date
        full = g.set_index("date").reindex(days)
        ffilled = full[cols].ffill()
        for d in days:
            row = filled[(area, d)]
            want = ffilled.loc[d, "o3"]
            assert close(row["o3"], None if pd.isna(want) else float(want))
        x = g["no2"].astype(float).ffill().dropna().to_numpy()
        got_rows = sorted((k[1], v) for k, v in decomposed.items() if k[0] == area)
        if len(x) < 730:
            assert not got_rows
            continue
        n, period, half = len(x), 365, 182
        csum = np.concatenate([[0.0], np.cumsum(x)])
        trend = np.full(n, np.nan)
        trend[half:n - half] = (csum[2 * half + 1:] - csum[:n - 2 * half]) / period
        d_ = x - trend
        s = np.array([np.nanmean(d_[p::period]) for p in range(period)])
        s -= s.mean()
        assert len(got_rows) == n
        for i, (_, row) in enumerate(got_rows):
            assert row["seasonal"] == pytest.approx(s[i % period], abs=1e-9)
            if np.isnan(trend[i]):
                assert row["trend"] is None
            else:
                assert row["trend"] == pytest.approx(trend[i], abs=1e-9)


def test_cell_coercion_counts_match_python(spark, small):
    files = pq.read_table(os.path.join(small, "export_files.parquet")).to_pydict()
    want = {}
    for path, content in zip(files["path"], files["content"]):
        lines = [ln.rstrip("\r") for ln in content.decode("latin-1").split("\n")]
        lines = [ln for ln in lines if ln]
        n_st = len(lines[0].split(";")[4:])
        counts = [0, 0, 0, 0]
        for line in lines[10:-1]:
            cells = line.split(";")
            for k in range(n_st):
                cell = cells[4 + k].strip(" ") if 4 + k < len(cells) else ""
                counts[0] += 1
                if cell == "":
                    counts[2] += 1
                elif DECIMAL.fullmatch(cell):
                    counts[1] += 1
                else:
                    counts[3] += 1
        want[path] = tuple(counts)
    got = {r["path"]: (r["n_cells"], r["n_numeric"], r["n_blank"], r["n_junk"])
           for r in archive.cell_coercion(spark, small).collect()}
    assert got == want
