"""Merges that a crash interrupts, and forecasts issued over batches of any size (all rows are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from aircast.sources import sinks
from aircast.sources.sinks import latest_wins, merge_partitions
from aircast.streaming.jobs import ForecastIssuer, ReadingsTables

ROW = "part string, k int, v int"


def test_interrupted_merge_is_finished_by_the_next(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "table")
    merge = latest_wins(["part", "k"], ["v"])
    merge_partitions(spark, path, spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 1, 1)], ROW), "part", merge)
    replace = sinks._replace_partitions

    def crash(spark, path, staging, partition_col):
        os.rename(os.path.join(path, "part=a"), os.path.join(workdir, "lost"))
        raise OSError("stopped after the old partition was deleted")

    monkeypatch.setattr(sinks, "_replace_partitions", crash)
    with pytest.raises(OSError):
        merge_partitions(spark, path, spark.createDataFrame([("a", 2, 5)], ROW), "part", merge)
    monkeypatch.setattr(sinks, "_replace_partitions", replace)
    for _ in range(2):
        got = merge_partitions(spark, path, spark.createDataFrame([("a", 3, 7)], ROW), "part", merge)
        assert sorted(map(tuple, got.select("part", "k", "v").collect())) == [
            ("a", 1, 1), ("a", 2, 5), ("a", 3, 7), ("b", 1, 1)]


def _readings(spark, days):
    start = dt.datetime(2024, 3, 1, 6)  # a day runs until 09:00 and is named for its end
    rows = [(d, "A1", start + dt.timedelta(days=d), "S1", "NO2", float(d * d), "µg/m³", start + dt.timedelta(days=d, hours=1))
            for d in days]
    return spark.createDataFrame(rows, "reading_id long, area_code string, measured_at timestamp, station_code string, "
                                       "formula string, value double, unit string, received_at timestamp")


def _week_sums(spark, daily, days):
    """Stands in for a model: the sum of the issue day's and the seven days before it."""
    asked = spark.createDataFrame([(d,) for d in days], "date_predicted date")
    near = F.col("date").between(F.date_sub("date_predicted", 7), F.col("date_predicted"))
    return (asked.join(daily, near).groupBy(F.col("formula").alias("pollutant"), "area_code", "date_predicted")
            .agg(F.sum("value").alias("prediction_value"), F.count("*").alias("n")).where("n = 8").drop("n"))


def test_forecasts_do_not_depend_on_the_batches(spark, workdir):
    found = []
    for name, batches in (("one", [range(14)]), ("many", [range(9), [9], [12, 13], [10], [11]]),
                          ("old", [range(1, 12), [0, 12, 13]])):
        out = os.path.join(workdir, name)
        issuer = ForecastIssuer(out, ReadingsTables(out), _week_sums)
        for days in batches:
            issuer.apply(_readings(spark, days))
        found.append({r["date_predicted"].day: r["prediction_value"] for r in issuer.issued(spark).collect()})
    # Days 8 to 13 of the month have a full week before them and a day with readings after them.
    assert found[0] == found[1] == found[2] == {d + 1: float(sum(i * i for i in range(d - 7, d + 1))) for d in range(7, 13)}
