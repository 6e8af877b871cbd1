"""Analyses and window features over the combined daily panel.

All jobs start from the lazy archive panel (one row per area and day),
so each one is a single plan from the raw exports and archive weather.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.functions.scalars import (
    cyclical_columns, display_unit_columns, iso_text, one_hot_columns, parse_compact_date)
from aircast.operators import aggregates as agg
from aircast.operators import windows as win
from aircast.plans.archive import PANEL_COLUMNS, archive_panel
from aircast.session import materialize, read_table, run_dir
from aircast.sources.sinks import read_csv_table, write_table
from aircast.spec import PANEL_MEASURES, PANEL_NUMERIC, WEATHER_COLUMNS

KEY = "area_code"

PANEL_SCHEMA = T.StructType(
    [T.StructField("area_code", T.StringType()), T.StructField("date", T.DateType()),
     T.StructField("no2", T.DoubleType()), T.StructField("o3", T.DoubleType())]
    + [T.StructField(c, T.LongType()) for c in WEATHER_COLUMNS]
    + [T.StructField("weekday", T.StringType())])


def weekly(spark: SparkSession, root: str) -> DataFrame:
    return agg.weekly_mean(archive_panel(spark, root), KEY, "date", PANEL_MEASURES)


def weekday(spark: SparkSession, root: str) -> DataFrame:
    return agg.weekday_profile(archive_panel(spark, root), KEY, "date", PANEL_MEASURES)


def normal_year(spark: SparkSession, root: str) -> DataFrame:
    return (agg.normal_year_profile(archive_panel(spark, root), KEY, "date", PANEL_MEASURES)
            .select(KEY, "period", "month", "no2", "o3", "n_weeks"))


def trailing_year_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly means over each area's last calendar year of data.

    The cut-off is the latest date minus twelve months (29 February falls
    back to 28 February), found per area with a window so the panel is
    read once.
    """
    from pyspark.sql import Window
    panel = archive_panel(spark, root)
    last = F.max("date").over(Window.partitionBy(KEY))
    kept = (panel.withColumn("_cut", F.add_months(last, -12))
            .where(F.col("date") >= F.col("_cut")).drop("_cut"))
    return agg.weekly_mean(kept, KEY, "date", PANEL_MEASURES)


def stats(spark: SparkSession, root: str) -> DataFrame:
    return agg.summary_stats(archive_panel(spark, root), KEY, PANEL_NUMERIC)


def correlations(spark: SparkSession, root: str) -> DataFrame:
    return agg.correlation_matrix(archive_panel(spark, root), KEY, PANEL_NUMERIC)


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return agg.missing_report(archive_panel(spark, root), KEY, "date", PANEL_NUMERIC)


def minmax(spark: SparkSession, root: str) -> DataFrame:
    from aircast.operators.scaling import minmax_scale
    panel = archive_panel(spark, root)
    return minmax_scale(panel, KEY, PANEL_NUMERIC).select(KEY, "date", *PANEL_NUMERIC)


def calendar(spark: SparkSession, root: str) -> DataFrame:
    return agg.calendar_parts(archive_panel(spark, root), "date")


def cyclical(spark: SparkSession, root: str) -> DataFrame:
    dates = archive_panel(spark, root).select("date").distinct()
    return dates.select("date", *cyclical_columns(F.col("date")))


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    dates = archive_panel(spark, root).select("date").distinct()
    return dates.select("date", *one_hot_columns(F.col("date")))


def display_units(spark: SparkSession, root: str) -> DataFrame:
    return archive_panel(spark, root).select(KEY, "date", *display_unit_columns())


def date_range(spark: SparkSession, root: str, start: dt.date | None = dt.date(2023, 1, 1),
               end: dt.date | None = dt.date(2023, 12, 31)) -> DataFrame:
    """Panel rows with ``start <= date <= end``; an absent bound does not filter."""
    panel = archive_panel(spark, root)
    if start is not None:
        panel = panel.where(F.col("date") >= F.lit(start))
    if end is not None:
        panel = panel.where(F.col("date") <= F.lit(end))
    return panel.select(KEY, "date", "no2", "o3", "mean_temp")


def compact_dates(spark: SparkSession, root: str) -> DataFrame:
    digits = read_table(spark, root, "weather_archive").select("yyyymmdd").distinct()
    date = parse_compact_date(F.col("yyyymmdd"))
    return digits.select("yyyymmdd", date.alias("date"), iso_text(date).alias("iso_text"))


def csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the panel as headered CSV (replacing the folder) and read it back typed."""
    out_dir = out_dir or run_dir(spark, "panel-csv")
    path = os.path.join(out_dir, "panel_csv")
    write_table(archive_panel(spark, root).select(*PANEL_COLUMNS), path, fmt="csv")
    return read_csv_table(spark, path, PANEL_SCHEMA)


# --- window features -----------------------------------------------------------------------

def lags(spark: SparkSession, root: str) -> DataFrame:
    return win.lag_features(archive_panel(spark, root), KEY, "date", PANEL_MEASURES, 7)


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return win.moving_average(archive_panel(spark, root), KEY, "date", PANEL_MEASURES, 7)


def last_year(spark: SparkSession, root: str) -> DataFrame:
    return win.last_year_features(archive_panel(spark, root), KEY, "date", ("o3", "no2"))


def leads(spark: SparkSession, root: str) -> DataFrame:
    return win.lead_targets(archive_panel(spark, root), KEY, "date", PANEL_MEASURES, 3)


def filled_forward(spark: SparkSession, root: str) -> DataFrame:
    panel = archive_panel(spark, root).select(KEY, "date", *PANEL_MEASURES)
    return win.forward_fill(panel, KEY, "date", PANEL_MEASURES)


def decomposition(spark: SparkSession, root: str) -> DataFrame:
    return win.seasonal_decompose(filled_forward(spark, root), KEY, "date", "no2", 365)


def changes(spark: SparkSession, root: str) -> DataFrame:
    return win.day_over_day(archive_panel(spark, root), KEY, "date", PANEL_MEASURES)


def ema(spark: SparkSession, root: str) -> DataFrame:
    return win.exp_moving_average(filled_forward(spark, root), KEY, "date", PANEL_MEASURES, 7)


def complete_rows(panel: DataFrame) -> DataFrame:
    return panel.dropna(subset=list(PANEL_NUMERIC))


def split_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train, validation and test labels of complete panel rows.

    Areas with too few rows to split get none; they are listed in the stored table ``too_short``.
    """
    rows = materialize(complete_rows(archive_panel(spark, root)))  # the exports are read once for both tables
    write_table(win.too_short_to_split(rows, KEY), os.path.join(out_dir or run_dir(spark, "split"), "too_short"))
    return win.chronological_split(rows, KEY, "date").select(KEY, "date", "row_index", "split")


def latest(spark: SparkSession, root: str, n: int = 11) -> DataFrame:
    return (win.latest_rows(archive_panel(spark, root), KEY, "date", n)
            .select(KEY, "date", F.col("recency").cast("int"), "no2", "o3"))


def gap_filled(spark: SparkSession, root: str) -> DataFrame:
    # The calendar and its values both come from the panel; the exports are read once for them.
    return win.gap_filled(materialize(archive_panel(spark, root)), KEY, "date", PANEL_NUMERIC)
