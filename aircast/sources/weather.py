"""Daily weather: the station archive and landed API responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.scalars import (
    day_name, feed_to_archive_units, parse_compact_date, to_integer, to_number)
from aircast.spec import FEED_FIELDS, WEATHER_COLUMNS

# Training period of the archive panel.
ARCHIVE_START = dt.date(2011, 1, 1)
ARCHIVE_END = dt.date(2024, 6, 30)


def clean_weather_archive(archive: DataFrame, start=ARCHIVE_START, end=ARCHIVE_END) -> DataFrame:
    """Typed, deduplicated archive weather per station and day.

    ``yyyymmdd`` becomes a date (invalid digits drop the row), measure text
    becomes bigint (blank or junk is null), days outside ``[start, end]``
    are dropped before the shuffle.  Exact repeats count once; when one
    (stn, date) still has differing rows the row with more values wins,
    then the larger values in column order.
    """
    typed = archive.select(
        "stn", parse_compact_date(F.col("yyyymmdd")).alias("date"),
        *[to_integer(F.col(c)).alias(c) for c in WEATHER_COLUMNS])
    typed = typed.where(F.col("date").isNotNull())
    if start is not None:
        typed = typed.where(F.col("date") >= F.lit(start))
    if end is not None:
        typed = typed.where(F.col("date") <= F.lit(end))
    filled = sum(F.col(c).isNotNull().cast("int") for c in WEATHER_COLUMNS)
    best = F.max(F.struct(filled.alias("n_filled"), *[F.col(c) for c in WEATHER_COLUMNS]))
    return (typed.groupBy("stn", "date").agg(best.alias("b"))
            .select("stn", "date", *[F.col(f"b.{c}").alias(c) for c in WEATHER_COLUMNS],
                    day_name(F.col("date")).alias("weekday")))


def archive_weather_by_area(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Attach ``area_code`` to cleaned archive weather through each area's weather station."""
    return (clean.join(areas.select("area_code", F.col("weather_stn").alias("stn")), "stn")
            .drop("stn"))


def response_rows(responses: DataFrame) -> DataFrame:
    """Typed daily rows from successful CSV response bodies.

    The first body line names the columns, so cells are bound by header
    name.  ``datetime`` becomes ``date``.  A day repeated inside one body
    keeps its last line; that is decided inside the response's own row with
    array functions, so no shuffle is needed.
    """
    ok = responses.where(F.col("http_status") == 200)
    lines = F.filter(F.split(F.col("body"), "\r?\n"), lambda x: F.length(F.trim(x)) > 0)
    header = F.transform(F.split(F.element_at(F.col("lines"), 1), ","), lambda h: F.trim(h))

    def field(cells, name):
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(cells, pos.cast("int")))

    def parse(line):
        cells = F.split(line, ",")
        return F.struct(F.trim(field(cells, "datetime")).try_cast("date").alias("date"),
                        *[to_number(field(cells, name)).alias(name) for name in FEED_FIELDS])

    staged = ok.select("response_id", "area_code", "kind", "requested_at",
                       lines.alias("lines")).withColumn("header", header)
    parsed = staged.select(
        "response_id", "area_code", "kind", "requested_at",
        F.filter(F.transform(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), parse),
                 lambda r: r["date"].isNotNull()).alias("days"))
    last_per_day = F.filter(
        F.col("days"),
        lambda r, i: ~F.exists(F.slice(F.col("days"), i + 2, F.greatest(F.size("days"), F.lit(1))),
                               lambda later: later["date"] == r["date"]))
    return (parsed.select("response_id", "area_code", "kind", "requested_at",
                          F.inline(last_per_day)))


def latest_per_day(rows: DataFrame) -> DataFrame:
    """One row per (area_code, date): the whole row of the latest request wins.

    Ties on ``requested_at`` go to the larger ``response_id``.  Blank cells
    of the winning row stay null.  Order-independent, so replays and any
    batch split give the same table.
    """
    payload = F.struct(*[F.col(c) for c in FEED_FIELDS], F.col("response_id"))
    pick = F.max_by(payload, F.struct("requested_at", "response_id"))
    return (rows.groupBy("area_code", "date").agg(pick.alias("w"))
            .select("area_code", "date", *[F.col(f"w.{c}").alias(c) for c in FEED_FIELDS],
                    F.col("w.response_id").alias("source_response_id")))


def feed_in_archive_units(feed: DataFrame, mode: str = "truncate") -> DataFrame:
    """Current feed weather in the archive's integer units (see ``feed_to_archive_units``)."""
    return feed.select("area_code", "date", *feed_to_archive_units(mode))
