"""Serving: current daily tables, the eight-day and year-ago panels, serving
features and the daily refresh that issues and stores forecasts.

Serving features reuse the training definitions (same window expressions,
same feature order) over a bounded input, so a feature row at serving time
equals the training row of the same date on the same inputs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.scalars import cyclical_columns, day_name
from aircast.operators import models
from aircast.operators import windows as win
from aircast.operators.features import feature_scalers, target_scalers
from aircast.operators.linalg import dot
from aircast.plans import archive, live, monitoring
from aircast.plans.training import LinearRun, training_set
from aircast.session import materialize, read_table, run_dir
from aircast.sources.sinks import incoming_replaces, latest_wins, merge_partitions, write_table
from aircast.spec import PANEL_NUMERIC, POLLUTANTS, WEATHER_COLUMNS, spec_for

AS_OF = dt.date(2024, 10, 31)
#: The last day on which areas usually have a full week of live readings.
FEATURES_AS_OF = dt.date(2024, 10, 27)
PANEL_COLUMNS = ["area_code", "date", "no2", "o3", *WEATHER_COLUMNS, "weekday"]


# --- daily pollution table -----------------------------------------------------------------

def _archive_daily(spark, root):
    return (archive.area_daily(spark, root).where(F.col("formula").isin(*POLLUTANTS))
            .select("area_code", "formula", "date", "value", F.lit("archive").alias("source")))


def _live_daily(spark, root):
    return live.daily_pooled(spark, root).select("area_code", "formula", "date", "value",
                                                 F.lit("live").alias("source"))


def pollution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Archive daily values overwritten by live values on dates both cover (lazy)."""
    both = _archive_daily(spark, root).unionByName(_live_daily(spark, root))
    pick = F.max_by(F.struct("value", "source"), (F.col("source") == "live").cast("int"))
    return (both.groupBy("area_code", "formula", "date").agg(pick.alias("w"))
            .select("area_code", "formula", "date", "w.value", "w.source"))


def pollution_daily_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive side, apply the live batch (touched months only), read back."""
    out_dir = out_dir or run_dir(spark, "pollution-daily")
    path = os.path.join(out_dir, "pollution_daily")
    month = F.date_format("date", "yyyy-MM").alias("month")
    write_table(_archive_daily(spark, root).select("*", month), path, partition_by=["month"])
    live_rows = _live_daily(spark, root).select("*", month)
    merge = latest_wins(["area_code", "formula", "date"], ["_incoming"])
    merge_partitions(spark, path, live_rows, "month", merge)
    return spark.read.parquet(path).select("area_code", "formula", "date", "value", "source")


def _pivot(daily: DataFrame) -> DataFrame:
    return archive.pivot_pollutants(daily)


# --- serving panels ------------------------------------------------------------------------

def recent_week(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Recent feed weather of ``as_of`` and the 7 days before, with that day's pollution."""
    return recent_week_from(live.feed_units(spark, root, "truncate"),
                            live.daily_pooled(spark, root, as_of - dt.timedelta(days=7), as_of), as_of)


def recent_week_from(feed_units: DataFrame, daily: DataFrame, as_of: dt.date) -> DataFrame:
    """The eight-day panel from converted feed weather and daily pooled pollution.

    Pollution is attached by date (left join), never by row position.
    """
    return daily_panel(feed_units, daily, as_of - dt.timedelta(days=7), as_of)


def daily_panel(feed_units: DataFrame, daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Feed weather from ``first`` to ``last`` with each day's pollution, where there is any."""
    window = F.col("date").between(F.lit(first), F.lit(last))
    wx = feed_units.where(window)
    pol = _pivot(daily.where(window))
    return (wx.join(pol, ["area_code", "date"], "left")
            .select("area_code", "date", "no2", "o3", *WEATHER_COLUMNS,
                    day_name(F.col("date")).alias("weekday")))


def last_year_panel(spark: SparkSession, root: str, pollution: DataFrame | None = None) -> DataFrame:
    """Rounded year-ago feed weather joined to daily pollution on dates in both.

    ``pollution`` is the stored daily pollution table; without it, the table is built anew.
    """
    wx = live.feed_units(spark, root, "round")
    pol = _pivot(pollution_daily(spark, root) if pollution is None else pollution)
    return (wx.join(pol, ["area_code", "date"])
            .select("area_code", "date", "no2", "o3", *WEATHER_COLUMNS,
                    day_name(F.col("date")).alias("weekday")))


LOOKUP_OFFSETS = ([("last_year", 365)] + [(f"last_year_{i}_days_before", 365 + i) for i in range(1, 8)]
                  + [("last_year_3_days_after", 362)])


def lookup_columns() -> list[str]:
    return [f"{p}_{s}" for p in ("o3", "no2") for s, _ in LOOKUP_OFFSETS]


def year_ago_lookup(current: DataFrame, archive_panel: DataFrame) -> DataFrame:
    """For each current (area_code, date): o3 and no2 on calendar-day offsets a year back.

    The offsets are exploded, joined once on (area_code, date - offset) and
    folded back with a conditional aggregate.
    """
    offsets = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(k).alias("k")) for s, k in LOOKUP_OFFSETS])
    wanted = (current.select("area_code", "date").distinct()
              .select("area_code", "date", F.inline(offsets))
              .withColumn("lookup_date", F.date_sub("date", F.col("k"))))
    arch = archive_panel.select("area_code", F.col("date").alias("lookup_date"), "o3", "no2")
    found = wanted.join(arch, ["area_code", "lookup_date"], "left")
    aggs = [F.max(F.when(F.col("s") == s, F.col(p))).alias(f"{p}_{s}")
            for p in ("o3", "no2") for s, _ in LOOKUP_OFFSETS]
    return found.groupBy("area_code", "date").agg(*aggs).select("area_code", "date", *lookup_columns())


def last_year_lookup(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return year_ago_lookup(recent_week(spark, root, as_of), last_year_panel(spark, root))


# --- serving features ----------------------------------------------------------------------

def serving_rows(recent: DataFrame, lookup: DataFrame, as_of: dt.date | list[dt.date] | None,
                 targets=POLLUTANTS) -> DataFrame:
    """Unscaled feature arrays of ``as_of`` (a day, several, or all) per area and target; complete rows only.

    A row counts as complete only if ``recent`` has all seven days before it.
    """
    asked = F.lit(True) if as_of is None else F.col("date").isin(as_of if isinstance(as_of, list) else [as_of])
    k = ["area_code"]
    lag_cols = list(dict.fromkeys(c for t in targets for c in spec_for(t).lag_columns))
    wide = recent.select(*k, "date", *PANEL_NUMERIC, *cyclical_columns(F.col("date")),
                         *win.lag_columns(k, "date", lag_cols, 7),
                         *win.moving_average_columns(k, "date", lag_cols, 7),
                         F.lag("date", 7).over(win.series_window(k, "date")).alias("_week_ago"))
    day = (wide.where(asked & (F.col("_week_ago") == F.date_sub("date", 7)))
           .join(lookup, ["area_code", "date"], "left"))
    out = None
    for t in targets:
        names = spec_for(t).feature_names()
        present = F.lit(True)
        for n in names:
            present = present & F.col(n).isNotNull() & ~F.isnan(F.col(n).cast("double"))
        part = (day.where(present)
                .select("area_code", F.lit(t).alias("target"), "date",
                        F.array(*[F.col(n).cast("double") for n in names]).alias("x")))
        out = part if out is None else out.unionByName(part)
    return out


def scale_rows(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Scale feature arrays with the stored statistics of the same area and target."""
    fs = feature_scalers(stats, ["area_code"])
    scaled = F.transform("x", lambda v, i: (v - F.element_at("x_mean", i + 1))
                         / F.element_at("x_scale", i + 1))
    return rows.join(fs, ["area_code", "target"]).select("area_code", "target", "date",
                                                          scaled.alias("features"))


def serving_features(spark: SparkSession, root: str, as_of: dt.date = FEATURES_AS_OF,
                     run: LinearRun | None = None, pollution: DataFrame | None = None) -> DataFrame:
    """Scaled features of ``as_of`` per area and target.

    The scaler statistics are those of ``run``, or of the training set without one; ``pollution`` is
    the stored daily pollution table, if there is one.
    """
    recent = materialize(recent_week(spark, root, as_of))
    lookup = year_ago_lookup(recent, last_year_panel(spark, root, pollution))
    stats = run.stats if run else training_set(spark, root).stats
    return scale_rows(serving_rows(recent, lookup, as_of), stats)


# --- daily refresh -------------------------------------------------------------------------

def forecast_batch(features: DataFrame, run: LinearRun) -> DataFrame:
    """Unscaled forecasts for horizons 1..3, issued on the date of each feature row; negatives are kept."""
    w = F.broadcast(run.weights.select("target", "horizon", "intercept", "weights"))
    pred = features.join(w, "target").withColumn(
        "pred_scaled", F.col("intercept") + dot(F.col("features"), F.col("weights")))
    sc = target_scalers(run.stats, ["area_code"])
    pred = pred.join(sc, ["area_code", "target"])
    value = (F.col("pred_scaled") * F.element_at("y_scale", F.col("horizon"))
             + F.element_at("y_mean", F.col("horizon")))
    return pred.select(F.col("target").alias("pollutant"), "area_code",
                       F.col("date").alias("date_predicted"),
                       F.date_add("date", F.col("horizon")).alias("date"),
                       value.alias("prediction_value"))


def daily_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                  out_dir: str | None = None) -> DataFrame:
    """Refresh the daily tables, forecast NO2 and O3 for 1..3 days and store the batch.

    The stored history starts as the current forecast history; the batch
    replaces whatever was issued on ``as_of`` for the same areas and
    pollutants, and a rerun leaves the history unchanged.
    """
    out_dir = out_dir or run_dir(spark, "daily-refresh")
    live.feed_weather_table(spark, root, out_dir)
    pollution = pollution_daily_table(spark, root, out_dir)
    run = LinearRun(spark, root)
    batch = materialize(forecast_batch(serving_features(spark, root, as_of, run, pollution), run))
    history_path = os.path.join(out_dir, "forecast_history")
    write_table(monitoring.forecast_history(spark, root), history_path, partition_by=["date_predicted"])
    issued_at = dt.datetime.combine(as_of, dt.time(9, 0))
    stored = batch.select("pollutant", "area_code", "date", "prediction_value",
                          F.lit("linear").alias("model"),
                          F.lit(issued_at).cast("timestamp").alias("written_at"), "date_predicted")
    merge = incoming_replaces(["pollutant", "area_code", "date_predicted"])
    merge_partitions(spark, history_path, stored, "date_predicted", merge)
    return (spark.read.parquet(history_path).where(F.col("date_predicted") == F.lit(as_of))
            .join(batch.select("pollutant", "area_code").distinct(), ["pollutant", "area_code"],
                  "left_semi")
            .select("pollutant", "area_code", "date_predicted", "date", "prediction_value"))
