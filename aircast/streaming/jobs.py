"""Streaming refresh of the hourly, daily-pollution, weather and forecast tables."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.functions.scalars import offset_day
from aircast.sources import readings as rd
from aircast.sources import weather
from aircast.sources.sinks import incoming_replaces, is_folder, merge_partitions, table_exists
from aircast.spec import FEED_FIELDS

HOURLY_KEY = ["station_code", "formula", "measured_at"]


def _landed(reader, spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read the files named like ``pattern`` in ``folder``, or all files of the tables with such names."""
    if is_folder(spark, os.path.join(folder, pattern)):
        return reader.parquet(os.path.join(folder, pattern))
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def landed_stream(spark: SparkSession, folder: str, pattern: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed tables named like ``pattern`` as a stream, be they single files or folders of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landed(reader, spark, folder, pattern)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process everything landed so far, then stop (``availableNow``)."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# --- hourly readings and daily pooled means ---------------------------------------------------

def _hourly_merge(df: DataFrame) -> DataFrame:
    """The last delivery of each station, formula and hour, with the ids of all.

    Few rows share a key, so a window that sorts the rows once is lighter than a grouping, which would sort and ship
    a large buffer for each row.
    """
    same = Window.partitionBy(*HOURLY_KEY)
    last = same.orderBy(F.desc("received_at"), F.desc("reading_id"))
    every = last.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (df.select("area_code", *HOURLY_KEY, "value", "received_at", "reading_id", "day",
                      F.collect_list("reading_ids").over(every).alias("reading_ids"), F.row_number().over(last).alias("place"))
            .where("place = 1")
            .select("area_code", *HOURLY_KEY, "value", "received_at", "reading_id",
                    F.array_sort(F.array_distinct(F.flatten("reading_ids"))).alias("reading_ids"), "day"))


class ReadingsTables:
    """Hourly latest-revision table and daily pooled-mean table under ``out_dir``.

    The hourly table is partitioned by the 09:00-to-09:00 day a reading
    counts for, so a day's mean is recomputed from that one partition
    whenever a batch touches it (late and corrected deliveries included).
    """

    def __init__(self, out_dir: str, cutoff_hours: int = 9):
        self.hourly = os.path.join(out_dir, "hourly")
        self.daily = os.path.join(out_dir, "daily_pooled")
        self.cutoff_hours = cutoff_hours

    def apply(self, batch: DataFrame, epoch: int | None = None) -> list[dt.date]:
        """Merge one batch; returns the days it touched, in order."""
        spark = batch.sparkSession
        rows = (rd.normalized_readings(batch)
                .select("area_code", *HOURLY_KEY, "value", "received_at", "reading_id",
                        F.array("reading_id").alias("reading_ids"),
                        offset_day(F.col("measured_at"), self.cutoff_hours).alias("day")))
        if rows.isEmpty():
            return []
        rows = rows.persist()
        days = sorted(r["day"] for r in rows.select("day").distinct().where("day is not null").collect())
        merge_partitions(spark, self.hourly, rows, "day", _hourly_merge)
        touched = spark.read.parquet(self.hourly).join(rows.select("day").distinct(), "day",
                                                       "left_semi")
        daily = (touched.groupBy("area_code", "formula", "day")
                 .agg(F.avg("value").alias("value"), F.count("value").alias("n_readings")))
        merge_partitions(spark, self.daily, daily, "day", lambda df: df.where("_incoming"))
        rows.unpersist()
        return days

    def newest_day(self, spark: SparkSession) -> dt.date | None:
        """The latest day with readings so far, which may still be going on."""
        if not table_exists(spark, self.daily):
            return None
        return spark.read.parquet(self.daily).agg(F.max("day")).first()[0]

    def latest(self, spark: SparkSession) -> DataFrame:
        return (spark.read.parquet(self.hourly)
                .select("area_code", *HOURLY_KEY, "value", "received_at",
                        F.size("reading_ids").cast("bigint").alias("n_deliveries")))

    def daily_means(self, spark: SparkSession) -> DataFrame:
        return (spark.read.parquet(self.daily).where(F.col("n_readings") > 0)
                .select("area_code", "formula", F.col("day").alias("date"), "value", "n_readings"))


def stream_readings(spark: SparkSession, folder: str, out_dir: str, pattern: str = "readings*.parquet",
                    max_files_per_trigger: int | None = None) -> ReadingsTables:
    """Run the readings stream over everything landed and return its tables."""
    schema = landed_schema(spark, folder, pattern)
    tables = ReadingsTables(out_dir)
    stream = landed_stream(spark, folder, pattern, schema, max_files_per_trigger)
    run_available(stream, tables.apply, os.path.join(out_dir, "_checkpoint_readings"))
    return tables


def landed_schema(spark: SparkSession, folder: str, pattern: str):
    """Schema of the landed tables named like ``pattern`` (read from their footers)."""
    return _landed(spark.read, spark, folder, pattern).schema


# --- weather responses ----------------------------------------------------------------------

class WeatherTables:
    """Daily feed weather table (latest request wins) and a quarantine of failed responses."""

    def __init__(self, out_dir: str):
        self.weather = os.path.join(out_dir, "feed_weather")
        self.quarantine = os.path.join(out_dir, "quarantine")

    def apply(self, batch: DataFrame, epoch: int | None = None) -> None:
        spark = batch.sparkSession
        bad = (batch.where(F.col("http_status") != 200)
               .withColumn("month", F.date_format("requested_at", "yyyy-MM")))
        if not bad.isEmpty():
            merge_partitions(spark, self.quarantine, bad, "month",
                             lambda df: df.dropDuplicates(["response_id"]))
        rows = weather.response_rows(batch)
        staged = rows.select("area_code", "date", *FEED_FIELDS,
                             F.col("response_id").alias("source_response_id"), "requested_at",
                             F.date_format("date", "yyyy-MM").alias("month"))
        if staged.isEmpty():
            return

        def merge(df: DataFrame) -> DataFrame:
            rest = [*FEED_FIELDS, "source_response_id", "requested_at", "month"]
            pick = F.max_by(F.struct(*rest), F.struct("requested_at", "source_response_id"))
            return (df.groupBy("area_code", "date").agg(pick.alias("w"))
                    .select("area_code", "date", *[F.col(f"w.{c}").alias(c) for c in rest]))
        merge_partitions(spark, self.weather, staged, "month", merge)

    def current(self, spark: SparkSession) -> DataFrame:
        return (spark.read.parquet(self.weather)
                .select("area_code", "date", *FEED_FIELDS, "source_response_id"))

    def failed(self, spark: SparkSession) -> DataFrame | None:
        return spark.read.parquet(self.quarantine) if table_exists(spark, self.quarantine) else None


def stream_weather(spark: SparkSession, folder: str, out_dir: str,
                   pattern: str = "weather_responses*.parquet",
                   max_files_per_trigger: int | None = None) -> WeatherTables:
    tables = WeatherTables(out_dir)
    stream = landed_stream(spark, folder, pattern, landed_schema(spark, folder, pattern),
                           max_files_per_trigger)
    run_available(stream, tables.apply, os.path.join(out_dir, "_checkpoint_weather"))
    return tables


# --- forecasts ------------------------------------------------------------------------------

class ForecastIssuer:
    """After each readings batch, issue the forecasts of every day whose inputs it completed or changed.

    A day is over once a later one has readings.  Its forecasts use its own
    and the seven days before, so a late delivery issues up to eight days
    anew, and the stored forecasts don't depend on how readings were split
    into batches.  ``issue(spark, daily, days)`` builds the rows of all these
    days at once from the current daily table.  They replace what was stored
    for the same issue day, series and pollutant; a day that a correction
    leaves without complete inputs keeps the forecasts it had.
    """

    #: Days before the issue day that its forecasts use.
    HISTORY = 7

    def __init__(self, out_dir: str, readings: ReadingsTables,
                 issue: Callable[[SparkSession, DataFrame, list[dt.date]], DataFrame]):
        self.readings = readings
        self.forecasts = os.path.join(out_dir, "forecasts")
        self.issue = issue

    def apply(self, batch: DataFrame, epoch: int | None = None) -> None:
        spark = batch.sparkSession
        # The newest day so far ends if the batch begins a later one, however old its other readings are.
        ending = self.readings.newest_day(spark)
        touched = self.readings.apply(batch, epoch)
        if not touched:
            return
        newest = self.readings.newest_day(spark)
        # When a batch is repeated after a crash, the day that it ended is the one before its first.
        waiting = self._waiting(spark, touched[0]) + ([ending] if ending else [])
        days = sorted({day + dt.timedelta(days=k) for day in [*waiting, *touched] for k in range(self.HISTORY + 1)})
        days = [day for day in days if day < newest]
        if not days:
            return
        rows = self.issue(spark, self.readings.daily_means(spark), days).persist()
        merge_partitions(spark, self.forecasts, rows, "date_predicted",
                         incoming_replaces(["pollutant", "area_code", "date_predicted"]))
        rows.unpersist()

    def _waiting(self, spark: SparkSession, before: dt.date) -> list[dt.date]:
        """The last day with readings before ``before``."""
        day = (spark.read.parquet(self.readings.daily).where(F.col("day") < F.lit(before))
               .agg(F.max("day")).first()[0])
        return [day] if day else []

    def issued(self, spark: SparkSession) -> DataFrame | None:
        return spark.read.parquet(self.forecasts) if table_exists(spark, self.forecasts) else None
