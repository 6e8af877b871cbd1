"""Streaming jobs over the landed tables of a data folder.

Each job streams what has landed since its last call (``availableNow``) into tables
below the shared folder and returns the current table.  Tables and progress are kept
for each input folder, so a later call, or one after a crash, resumes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.plans import live, serving
from aircast.plans.training import LinearRun
from aircast.session import lasting_dir, materialize
from aircast.streaming.jobs import (ForecastIssuer, ReadingsTables, landed_schema, landed_stream,
                                   run_available, stream_readings, stream_weather)


def readings_daily_mean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pooled 09:00-to-09:00 daily means kept current from the readings stream."""
    tables = stream_readings(spark, root, out_dir or lasting_dir(spark, "stream-readings", root),
                             pattern="readings.parquet")
    return tables.daily_means(spark)


def readings_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The hourly latest-revision table kept current from the readings stream."""
    tables = stream_readings(spark, root, out_dir or lasting_dir(spark, "stream-readings", root),
                             pattern="readings.parquet")
    return tables.latest(spark)


def weather_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The daily feed weather table kept current from the response stream."""
    tables = stream_weather(spark, root, out_dir or lasting_dir(spark, "stream-weather", root),
                            pattern="weather_responses.parquet")
    return tables.current(spark)


def forecast_issue(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream readings; after each batch issue the forecasts of every day that it completed or changed.

    The pooled linear model and the year-ago panel are prepared once; each
    batch updates the daily pollution table that the features are built from.
    """
    out_dir = out_dir or lasting_dir(spark, "stream-forecasts", root)
    run = LinearRun(spark, root)
    feed = live.feed_units(spark, root, "truncate")
    year_ago = materialize(serving.last_year_panel(spark, root))

    def issue(spark_: SparkSession, daily: DataFrame, days: list[dt.date]) -> DataFrame:
        week = dt.timedelta(days=ForecastIssuer.HISTORY)
        recent = serving.daily_panel(feed, daily, days[0] - week, days[-1])
        lookup = serving.year_ago_lookup(recent.where(F.col("date").isin(days)), year_ago)
        feats = serving.scale_rows(serving.serving_rows(recent, lookup, days), run.stats)
        return serving.forecast_batch(feats, run).select(
            "pollutant", "area_code", "date", "prediction_value",
            F.lit("linear").alias("model"), "date_predicted")

    readings = ReadingsTables(out_dir)
    issuer = ForecastIssuer(out_dir, readings, issue)
    stream = landed_stream(spark, root, "readings.parquet",
                           landed_schema(spark, root, "readings.parquet"))
    run_available(stream, issuer.apply, os.path.join(out_dir, "_checkpoint_forecasts"))
    issued = issuer.issued(spark)
    if issued is None:
        return spark.createDataFrame([], "pollutant string, area_code string, date_predicted date, "
                                         "date date, prediction_value double")
    return issued.select("pollutant", "area_code", "date_predicted", "date", "prediction_value")
