"""Scalar expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aircast.functions import scalars as S


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("20110101 01:00", dt.datetime(2011, 1, 1, 1, 0)),
    ("2024-01-01T01:00:00+01:00", dt.datetime(2024, 1, 1, 1, 0)),
    (" 20240229 23:00 ", dt.datetime(2024, 2, 29, 23, 0)),
    ("2023-02-29T01:00:00+01:00", None),
    ("20230101 25:00", None),
    ("junk", None),
    (None, None),
])
def test_parse_export_time_keeps_wall_time(spark, text, expected):
    assert one(spark, text, S.parse_export_time) == expected


@pytest.mark.parametrize("text,expected", [
    (" 12 ", 12.0), ("", None), ("x", None), ("NaN", None), ("n/a", None), ("-0.4", -0.4),
    (".5", 0.5), ("1e3", None), ("  ", None),
])
def test_to_number(spark, text, expected):
    assert one(spark, text, S.to_number) == expected


@pytest.mark.parametrize("text,expected", [
    ("value:-3", -3.0), ("value:-3.5", -3.5), ('"12"', 12.0), ("null", None), ("-.5", -0.5),
])
def test_extract_number(spark, text, expected):
    assert one(spark, text, S.extract_number) == expected


@pytest.mark.parametrize("value,limit,status,band", [
    (39.4, 40.0, "Good", 1), (39.6, 40.0, "Bad", 1), (40.0, 40.0, "Bad", 2),
    (39.9, 40.0, "Bad", 1), (80.0, 40.0, "Bad", 3), (None, 40.0, None, None),
    (39.5, 40.0, "Bad", 1), (38.5, 40.0, "Good", 1), (40.5, 40.0, "Bad", 2),
])
def test_status_and_band(spark, value, limit, status, band):
    df = spark.createDataFrame([(value, limit)], "v double, l double")
    row = df.select(S.status_for(F.col("v"), F.col("l")).alias("s"),
                    S.band_for(F.col("v"), F.col("l")).alias("b")).first()
    assert (row["s"], row["b"]) == (status, band)


def test_feed_units_truncate_and_round(spark):
    df = spark.createDataFrame(
        [(1.0, 50.0, 0.0, 20.5, 1024.7, 10.0, 62.5), (1.0, 50.0, 0.0, 46.8, 1000.0, 1.0, 1.0),
         (None, None, None, None, None, None, None)],
        "temp double, humidity double, precip double, windspeed double, "
        "sealevelpressure double, visibility double, solarradiation double")
    t = df.select(*S.feed_to_archive_units("truncate")).collect()
    r = df.select(*S.feed_to_archive_units("round")).collect()
    assert (t[0]["wind_speed"], t[0]["pressure"], t[0]["global_radiation"]) == (56, 10247, 62)
    assert (r[0]["wind_speed"], r[0]["pressure"], r[0]["global_radiation"]) == (57, 10250, 62)
    assert t[1]["wind_speed"] == 129
    assert all(v is None for v in t[2].asDict().values())


def test_display_units(spark):
    df = spark.createDataFrame([(15, 25, 10155, 5, 100, 83)],
                               "mean_temp long, precipitation long, pressure long, "
                               "wind_speed long, global_radiation long, humidity long")
    row = df.select(*S.display_unit_columns()).first()
    assert row["temp_c"] == 2  # 1.5000000000000002 rounds up
    assert row["precipitation_mm"] == 2  # 2.5 rounds half to even
    assert row["pressure_hpa"] == 1016
    assert row["wind_ms"] == 0.5


def test_compact_dates_and_calendar(spark):
    df = spark.createDataFrame([(20240229,), (20230229,), (2024011,), (20241020,)], "d long")
    got = [r["x"] for r in df.select(S.parse_compact_date(F.col("d")).alias("x")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, dt.date(2024, 10, 20)]
    day = spark.createDataFrame([(dt.date(2024, 10, 20),)], "d date")
    row = day.select(S.weekday_index(F.col("d")).alias("w"), S.day_name(F.col("d")).alias("n"),
                     S.month_name(F.col("d")).alias("m"), *S.one_hot_columns(F.col("d"))).first()
    assert (row["w"], row["n"], row["m"]) == (6, "Sunday", "October")
    assert row["weekday_6"] == 1.0 and row["month_10"] == 1.0
    assert sum(row[f"weekday_{k}"] for k in range(7)) == 1.0


def test_offset_day_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 9, 0, 0),), (dt.datetime(2024, 1, 2, 9, 0, 1),),
                                (dt.datetime(2024, 1, 2, 0, 0, 0),)], "t timestamp")
    got = [r["d"] for r in df.select(S.offset_day(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 2)]
    hours = [r["d"] for r in df.select(S.hour_day(F.col("t")).alias("d")).collect()]
    assert hours == [dt.date(2024, 1, 2), dt.date(2024, 1, 2), dt.date(2024, 1, 1)]


def test_reshape_helpers(spark):
    from aircast.operators.reshape import conform_columns, drop_incomplete, trailing_days, unpivot_stations
    df = spark.createDataFrame([(dt.date(2024, 1, 8), 1.0, None), (dt.date(2024, 1, 1), None, 2.0),
                                (dt.date(2023, 12, 31), 3.0, 4.0)], "t date, NL1 double, NL2 double")
    conformed = conform_columns(df, {"date": "t", "a": "NL1", "missing": None}, {"missing": "double"})
    assert conformed.columns == ["date", "a", "missing"]
    assert conformed.schema["missing"].dataType.simpleString() == "double"
    assert trailing_days(conformed, dt.date(2024, 1, 8)).count() == 2
    long = unpivot_stations(df, ["t"], ["NL1", "NL2", "NL3"])
    assert long.count() == 6 and long.where("value IS NULL").count() == 2
    kept, report = drop_incomplete(df, ["NL1", "NL2"])
    assert kept.count() == 1 and report.first()["rows_dropped"] == 2


def test_select_periods(spark):
    from aircast.sources.exports import select_periods
    paths = ["archive/A/e/NO2_2019.csv", "archive/A/e/NO2_202401.csv", "archive/A/e/O3_202401.csv",
             "archive/A/e/NO2_202407.csv"]
    df = spark.createDataFrame([(p, bytearray(b"")) for p in paths], "path string, content binary")
    got = sorted(r["path"] for r in select_periods(df, "NO2", "201901", "202406").collect())
    assert got == ["archive/A/e/NO2_2019.csv", "archive/A/e/NO2_202401.csv"]
