"""Archive export parsing on files built by the test (made-up stations and values)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aircast.operators.aggregates import cross_station_mean, daily_station_mean
from aircast.sources import exports

META = "".join(f";;;meta{i};x\r\n" for i in range(9))


def export_file(stations, rows):
    head = "formula;unit;averaging;;" + ";".join(stations) + "\r\n"
    body = "".join(f"NO2;µg/m³;1h;{t};" + ";".join(v) + "\r\n" for t, v in rows)
    return (head + META + body + "einde bestand;;;;\r\n").encode("iso-8859-1")


def files_df(spark, files):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1), bytearray(c)) for p, c in files],
        "path string, modified_at timestamp, content binary")


def test_cells_bind_to_their_own_header(spark):
    a = export_file(["AQ1", "AQ2"], [("20240101 01:00", ["10", "40"]), ("20240101 02:00", [" 20 ", "n/a"])])
    b = export_file(["AQ2", "AQ1"], [("2024-01-01T03:00:00+01:00", ["41", "30"]),
                                     ("20240101 04:00", ["", "NaN"])])
    df = files_df(spark, [("archive/RGX/e1/NO2_202401.csv", a), ("archive/RGX/e1/NO2_202402.csv", b)])
    rows = {(r["path"][-10:], r["station_code"], r["measured_at"].hour): r["value"]
            for r in exports.archive_hourly_long(df).collect()}
    assert rows[("202401.csv", "AQ1", 1)] == 10.0 and rows[("202401.csv", "AQ2", 1)] == 40.0
    assert rows[("202401.csv", "AQ1", 2)] == 20.0 and rows[("202401.csv", "AQ2", 2)] is None
    assert rows[("202402.csv", "AQ1", 3)] == 30.0 and rows[("202402.csv", "AQ2", 3)] == 41.0
    assert rows[("202402.csv", "AQ1", 4)] is None and rows[("202402.csv", "AQ2", 4)] is None
    assert len(rows) == 8
    counts = {r["path"][-10:]: r.asDict() for r in exports.cell_coercion_counts(df).collect()}
    assert (counts["202401.csv"]["n_numeric"], counts["202401.csv"]["n_junk"]) == (3, 1)
    assert (counts["202402.csv"]["n_blank"], counts["202402.csv"]["n_junk"]) == (1, 1)
    assert all(c["n_cells"] == c["n_numeric"] + c["n_blank"] + c["n_junk"] for c in counts.values())


def test_station_drift_and_area_means(spark):
    a = export_file(["AQ1", "AQ2"], [("20240101 01:00", ["10", "40"]), ("20240101 02:00", ["20", ""]),
                                     ("20240101 03:00", ["30", ""])])
    b = export_file(["AQ1"], [("20240102 01:00", ["5"])])
    df = files_df(spark, [("archive/RGX/e1/NO2_202401.csv", a), ("archive/RGX/e1/NO2_202402.csv", b),
                          ("archive/RGX/e2/NO2_202401.csv", b)])
    drift = [(r["path"], r["missing_station"]) for r in exports.station_drift(df).collect()]
    assert drift == [("archive/RGX/e1/NO2_202402.csv", "AQ2")]
    daily = daily_station_mean(exports.archive_hourly_long(df))
    area = {r["date"]: r for r in cross_station_mean(daily).collect()}
    # Mean of station means (20 and 40), not the pooled mean of hours (25).
    assert area[dt.date(2024, 1, 1)]["value"] == 30.0
    assert area[dt.date(2024, 1, 1)]["n_stations"] == 2


def test_time_texts_distinct(spark):
    a = export_file(["AQ1"], [("20240101 01:00", ["1"]), ("20240101 01:00", ["2"]), ("bad", ["3"])])
    df = files_df(spark, [("archive/RGX/e1/NO2_202401.csv", a)])
    got = {r["time_text"]: r["measured_at"] for r in exports.export_time_texts(df).collect()}
    assert got == {"20240101 01:00": dt.datetime(2024, 1, 1, 1, 0), "bad": None}
    assert exports.archive_hourly_long(df).where(F.col("measured_at").isNull()).count() == 1


def test_daily_means_parse_each_time_once(spark):
    df = files_df(spark, [("archive/RGX/e1/NO2_202401.csv", export_file(["AQ1"], [("20240101 01:00", ["10"])]))])
    plan = daily_station_mean(exports.archive_hourly_long(df))._jdf.queryExecution().optimizedPlan().toString()
    # One for each of the two layouts, before lines fan out to stations.
    assert plan.count("try_make_timestamp_ntz") == 2
