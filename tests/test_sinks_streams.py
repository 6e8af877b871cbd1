"""Upserts, batch replacement and streaming restarts on rows built by the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from aircast.sources.readings import latest_revision, normalized_readings
from aircast.sources.sinks import incoming_replaces, latest_wins, merge_partitions
from aircast.operators.aggregates import offset_day_mean
from aircast.plans import streams
from aircast.streaming import jobs
from aircast.streaming.jobs import ReadingsTables, landed_stream, run_available


def test_latest_wins_upsert_is_idempotent(spark, workdir):
    path = os.path.join(workdir, "t")
    schema = "k string, d date, v double, stamp int, m string"
    first = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0, 1, "2024-01"),
                                   ("b", dt.date(2024, 1, 1), 2.0, 1, "2024-01")], schema)
    second = spark.createDataFrame([("a", dt.date(2024, 1, 1), 9.0, 2, "2024-01"),
                                    ("b", dt.date(2024, 1, 1), 7.0, 0, "2024-01")], schema)
    merge = latest_wins(["k", "d"], ["stamp"])
    merge_partitions(spark, path, first, "m", merge)
    once = sorted(map(tuple, merge_partitions(spark, path, second, "m", merge).select("k", "v").collect()))
    twice = sorted(map(tuple, merge_partitions(spark, path, second, "m", merge).select("k", "v").collect()))
    assert once == twice == [("a", 9.0), ("b", 2.0)]


def test_batch_replaces_issue_day(spark, workdir):
    path = os.path.join(workdir, "fc")
    schema = "pollutant string, area_code string, date date, prediction_value double, issued date"
    old = spark.createDataFrame([("NO2", "A", dt.date(2024, 1, 2), 1.0, dt.date(2024, 1, 1)),
                                 ("NO2", "A", dt.date(2024, 1, 3), 2.0, dt.date(2024, 1, 1)),
                                 ("NO2", "B", dt.date(2024, 1, 2), 3.0, dt.date(2024, 1, 1))], schema)
    new = spark.createDataFrame([("NO2", "A", dt.date(2024, 1, 2), -5.0, dt.date(2024, 1, 1))], schema)
    merge = incoming_replaces(["pollutant", "area_code", "issued"])
    merge_partitions(spark, path, old, "issued", merge)
    for _ in range(2):
        got = sorted(map(tuple, merge_partitions(spark, path, new, "issued", merge)
                         .select("area_code", "date", "prediction_value").collect()))
        assert got == [("A", dt.date(2024, 1, 2), -5.0), ("B", dt.date(2024, 1, 2), 3.0)]


def _readings(spark):
    # Made-up deliveries: a correction, a repeated row, a NaN, a late arrival, lower-case formula.
    t = dt.datetime
    rows = [
        (1, "A", "S1", "NO2", t(2024, 1, 2, 8), 10.0, "ug/m3", t(2024, 1, 2, 8, 30)),
        (2, "A", "S1", "NO2", t(2024, 1, 2, 9), 20.0, "ug/m3", t(2024, 1, 2, 9, 30)),
        (3, "A", "S2", "no2 ", t(2024, 1, 2, 9), 40.0, "ug/m3", t(2024, 1, 2, 9, 40)),
        (4, "A", "S1", "NO2", t(2024, 1, 2, 10), float("nan"), "ug/m3", t(2024, 1, 2, 10, 5)),
        (5, "A", "S1", "NO2", t(2024, 1, 2, 9), 25.0, "ug/m3", t(2024, 1, 3, 12)),
        (5, "A", "S1", "NO2", t(2024, 1, 2, 9), 25.0, "ug/m3", t(2024, 1, 3, 12)),
        (6, "A", "S1", "O3", t(2024, 1, 2, 11), 60.0, "ug/m3", t(2024, 1, 2, 11, 5)),
        (7, "A", "S1", "PM10", t(2024, 1, 2, 11), 9.0, "ug/m3", t(2024, 1, 2, 11, 5)),
    ]
    return spark.createDataFrame(rows, "reading_id long, area_code string, station_code string, "
                                       "formula string, measured_at timestamp, value double, "
                                       "unit string, received_at timestamp")


def test_stream_with_restart_equals_batch(spark, workdir):
    df = _readings(spark)
    landing = os.path.join(workdir, "landing")
    ids = [r["reading_id"] for r in df.select("reading_id").distinct().orderBy("reading_id").collect()]
    for i in ids:
        df.where(F.col("reading_id") == i).coalesce(1).write.parquet(os.path.join(landing, f"part={i:03d}"))
    out = os.path.join(workdir, "out")
    tables = ReadingsTables(out)
    schema = df.schema
    checkpoint = os.path.join(out, "_ck")
    # Two runs over the same checkpoint: the second picks up where the first stopped.
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 2)
              .option("recursiveFileLookup", "true").parquet(landing))
    run_available(stream, tables.apply, checkpoint)
    run_available(stream, tables.apply, checkpoint)
    batch_daily = offset_day_mean(latest_revision(normalized_readings(df)))
    got = sorted(map(tuple, tables.daily_means(spark).select("formula", "date", "value", "n_readings").collect()))
    want = sorted(map(tuple, batch_daily.select("formula", "date", "value", "n_readings").collect()))
    assert got == want
    latest = {(r["station_code"], r["formula"], r["measured_at"].hour): r
              for r in tables.latest(spark).collect()}
    assert latest[("S1", "NO2", 9)]["value"] == 25.0 and latest[("S1", "NO2", 9)]["n_deliveries"] == 2
    assert latest[("S1", "NO2", 10)]["value"] is None
    assert ("S1", "PM10", 11) not in latest
    # Replaying a batch changes nothing.
    tables.apply(df.where(F.col("reading_id") == 2))
    again = sorted(map(tuple, tables.daily_means(spark).select("formula", "date", "value", "n_readings").collect()))
    assert again == want


def test_weather_stream_with_restart_equals_batch(spark, small, workdir):
    from aircast.sources import weather
    from aircast.streaming.jobs import WeatherTables
    responses = spark.read.parquet(os.path.join(small, "weather_responses.parquet"))
    landing = os.path.join(workdir, "responses")
    bucket = (F.col("response_id") % 4).cast("int")
    for b in range(4):
        responses.where(bucket == b).coalesce(1).write.parquet(os.path.join(landing, f"part={b}"))
    tables = WeatherTables(os.path.join(workdir, "out"))
    stream = (spark.readStream.schema(responses.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(landing))
    checkpoint = os.path.join(workdir, "out", "_ck")
    run_available(stream, tables.apply, checkpoint)
    run_available(stream, tables.apply, checkpoint)
    got = tables.current(spark)
    want = weather.latest_per_day(weather.response_rows(responses))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    failed = tables.failed(spark)
    n_failed = responses.where(F.col("http_status") != 200).count()
    assert (failed.count() if failed is not None else 0) == n_failed


def test_streams_resume_and_read_folders_of_part_files(spark, workdir):
    """A second call takes up only what has landed since, be the table one file or a folder."""
    start = dt.datetime(2024, 7, 1, 12)
    def rows(first, last):
        return spark.createDataFrame(
            [(i, "A", f"s{i % 3}", "NO2", start + dt.timedelta(hours=i // 3), float(i), "µg/m³", start + dt.timedelta(days=2, hours=i))
             for i in range(first, last)], "reading_id long, area_code string, station_code string, formula string, "
            "measured_at timestamp, value double, unit string, received_at timestamp").repartition(2)
    path = os.path.join(workdir, "readings.parquet")
    for first, last in ((0, 90), (60, 150)):  # the second landing repeats a third of the first
        rows(first, last).write.mode("append").parquet(path)
        found = {tuple(r) for r in streams.readings_daily_mean(spark, workdir).collect()}
        expected = offset_day_mean(latest_revision(normalized_readings(spark.read.parquet(path))))
        assert found == {tuple(r) for r in expected.select("area_code", "formula", "date", "value", "n_readings").collect()}
    assert {tuple(r) for r in streams.readings_daily_mean(spark, workdir).collect()} == found


def test_hourly_merge_sorts_readings_once(spark):
    at = dt.datetime(2024, 1, 2, 3)
    rows = spark.createDataFrame(
        [("A", "S", "NO2", at, value, at + dt.timedelta(hours=late), i, ids, at.date())
         for value, late, i, ids in ((1.0, 2, 7, [7, 3]), (2.0, 5, 4, [4]), (3.0, 5, 2, [2]), (2.0, 5, 4, [4]))],
        "area_code string, station_code string, formula string, measured_at timestamp, value double, received_at timestamp, "
        "reading_id long, reading_ids array<long>, day date")
    merged = jobs._hourly_merge(rows)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    # Grouping would sort rows with their buffers both before and after they are dealt to tasks.
    assert "Aggregate" not in plan and plan.count("Sort [") == 1
    assert [(r.value, r.reading_id, r.reading_ids) for r in merged.collect()] == [(2.0, 4, [2, 3, 4, 7])]
