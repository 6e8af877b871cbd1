"""Archive preparation: raw hourly exports and archive weather to the daily panel.

Export scan -> per-station daily means -> per-area mean of station means
-> full outer join with cleaned archive weather.  One lazy plan: exchanges
happen only at the two aggregates and the join, and the area lookup is
small enough for Spark to broadcast on its own size check.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.scalars import day_name
from aircast.operators.aggregates import cross_station_mean, daily_station_mean
from aircast.session import read_table, run_dir
from aircast.sources import exports, weather
from aircast.sources.sinks import write_table
from aircast.spec import POLLUTANTS, WEATHER_COLUMNS

PANEL_COLUMNS = ["area_code", "date", "no2", "o3", *WEATHER_COLUMNS, "weekday"]


def hourly_archive(spark: SparkSession, root: str) -> DataFrame:
    return exports.archive_hourly_long(read_table(spark, root, "export_files"))


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Station columns each export file lacks relative to its exporter folder and formula."""
    return exports.station_drift(read_table(spark, root, "export_files"))


def cell_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: numeric, blank and junk cell counts."""
    return exports.cell_coercion_counts(read_table(spark, root, "export_files"))


def time_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct export time text with its parsed wall-clock time."""
    return exports.export_time_texts(read_table(spark, root, "export_files"))


def station_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_station_mean(hourly_archive(spark, root))


def area_daily(spark: SparkSession, root: str) -> DataFrame:
    return cross_station_mean(station_daily(spark, root))


def weather_clean(spark: SparkSession, root: str) -> DataFrame:
    return weather.clean_weather_archive(read_table(spark, root, "weather_archive"))


def weather_by_area(spark: SparkSession, root: str) -> DataFrame:
    return weather.archive_weather_by_area(weather_clean(spark, root),
                                           read_table(spark, root, "areas"))


def pivot_pollutants(daily: DataFrame, value: str = "value", keys=("area_code", "date")) -> DataFrame:
    """(keys, formula, value) rows to one row per key with ``no2`` and ``o3`` columns."""
    return (daily.where(F.col("formula").isin(*POLLUTANTS)).groupBy(*keys)
            .agg(*[F.max(F.when(F.col("formula") == p, F.col(value))).alias(p.lower())
                   for p in POLLUTANTS]))


def archive_panel(spark: SparkSession, root: str) -> DataFrame:
    """The combined daily panel per area (lazy; not written).

    Pollution is the mean of station means per area, formula and day,
    computed straight from station daily means into ``no2`` and ``o3``
    columns by one conditional aggregate.  Weather comes from the cleaned
    archive through each area's weather station.  Dates from either side
    are kept.
    """
    stations = station_daily(spark, root).where(F.col("formula").isin(*POLLUTANTS))
    pollution = (stations.groupBy("area_code", "date")
                 .agg(*[F.avg(F.when(F.col("formula") == p, F.col("mean"))).alias(p.lower())
                        for p in POLLUTANTS]))
    wx = weather_by_area(spark, root).drop("weekday")
    joined = pollution.join(wx, ["area_code", "date"], "full")
    return joined.select("area_code", "date", "no2", "o3", *WEATHER_COLUMNS,
                         day_name(F.col("date")).alias("weekday"))


def build_archive_panel(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build, report and write the panel; returns the written table.

    Writes ``panel`` (overwriting earlier output) and ``station_drift`` (the
    station columns each export file lacks) below ``out_dir``.
    """
    out_dir = out_dir or run_dir(spark, "archive-panel")
    files = read_table(spark, root, "export_files")
    write_table(exports.station_drift(files), os.path.join(out_dir, "station_drift"))
    panel_path = os.path.join(out_dir, "panel")
    write_table(archive_panel(spark, root), panel_path)
    return spark.read.parquet(panel_path).select(*PANEL_COLUMNS)


# --- weather archive results stated as DuckDB SQL over the input tables, for the tests ---

WEATHER_ARCHIVE_CLEAN_SQL = """
WITH typed AS (
    SELECT stn,
           CASE WHEN regexp_full_match(CAST(yyyymmdd AS VARCHAR), '[0-9]{{8}}')
                THEN CAST(try_strptime(CAST(yyyymmdd AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
           {casts}
    FROM weather_archive
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY stn, date
        ORDER BY ({filled}) DESC, {order}) AS rn
    FROM typed WHERE date BETWEEN DATE '2011-01-01' AND DATE '2024-06-30'
)
SELECT stn, date, {cols}, dayname(date) AS weekday FROM ranked WHERE rn = 1
""".format(
    casts=",\n           ".join(
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END AS {c}"
        for c in WEATHER_COLUMNS),
    filled=" + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in WEATHER_COLUMNS),
    order=", ".join(f"{c} DESC NULLS LAST" for c in WEATHER_COLUMNS),
    cols=", ".join(WEATHER_COLUMNS))

PARSE_COMPACT_DATE_SQL = """
SELECT yyyymmdd, d AS date, strftime(d, '%Y-%m-%d') AS iso_text
FROM (SELECT DISTINCT yyyymmdd,
             CASE WHEN regexp_full_match(CAST(yyyymmdd AS VARCHAR), '[0-9]{8}')
                  THEN CAST(try_strptime(CAST(yyyymmdd AS VARCHAR), '%Y%m%d') AS DATE) END AS d
      FROM weather_archive)
"""
