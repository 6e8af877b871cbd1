"""Live hourly measurement feed and landed measurement API pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.scalars import nan_to_null, normalize_formula, to_number, utc_date
from aircast.spec import POLLUTANTS

READING_KEY = ("station_code", "formula", "measured_at")


def normalized_readings(readings: DataFrame, formulas=POLLUTANTS) -> DataFrame:
    """Readings with trimmed upper-case formula, only the given formulas, NaN as null."""
    return (readings
            .withColumn("formula", normalize_formula(F.col("formula")))
            .where(F.col("formula").isin(list(formulas)))
            .withColumn("value", nan_to_null(F.col("value"))))


def latest_revision(readings: DataFrame) -> DataFrame:
    """One row per (station_code, formula, measured_at): the last-arrived delivery.

    The latest ``received_at`` wins, then the largest ``reading_id``; the
    winner's value is kept even when null.  ``n_deliveries`` counts distinct
    reading ids.  Expects normalized readings.
    """
    winner = F.max_by(F.struct("area_code", "value", "received_at"),
                      F.struct("received_at", "reading_id"))
    # One exchange on the hour key serves both the distinct count and the
    # winner; redeliveries are rare, so a partial aggregate would not shrink
    # the rows and would only add a second full-size shuffle.
    return (readings.repartition(*READING_KEY).groupBy(*READING_KEY)
            .agg(winner.alias("w"), F.count_distinct("reading_id").alias("n_deliveries"))
            .select(F.col("w.area_code").alias("area_code"), *READING_KEY,
                    F.col("w.value").alias("value"), F.col("w.received_at").alias("received_at"),
                    "n_deliveries"))


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per reported value of successful pages, duplicates and signs kept.

    ``value`` is parsed as a variant so a JSON number, a quoted number and
    anything else can be told apart.  ``raw_text`` is the value's JSON text; a
    variant drops trailing zeros, so that of a number is read as it stands.
    """
    schema = ("struct<data: array<struct<station_number: string, formula: string, "
              "timestamp_measured: string, value: variant>>>")
    parsed = (pages.where(F.col("http_status") == 200)
              .select("page_id", "station_code", "formula", "window_end", "fetched_at",
                      F.from_json("body", schema)["data"].alias("data"),
                      F.from_json("body", "struct<data: array<struct<value: string>>>")["data"]["value"].alias("texts"))
              .where(F.col("data").isNotNull()))
    rows = parsed.select("page_id", F.col("station_code").alias("page_station"),
                         F.col("formula").alias("page_formula"), "window_end", "fetched_at",
                         "texts", F.posexplode("data").alias("ordinal", "e"))
    v = F.col("e.value")
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    value = (F.when(kind == "STRING", to_number(as_text))
             .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                   | kind.startswith("DECIMAL"), F.try_variant_get(v, "$", "double")))
    return rows.select(
        "page_id", "ordinal", "page_station", "page_formula", "window_end", "fetched_at",
        F.col("e.station_number").alias("station_code"), F.col("e.formula").alias("formula"),
        F.trim(F.col("e.timestamp_measured")).try_cast("timestamp").alias("measured_at"),
        value.alias("value"),
        F.when(value.isNotNull() & (kind != "STRING"), F.element_at("texts", F.col("ordinal") + 1))
        .otherwise(F.coalesce(F.to_json(v), F.lit("null"))).alias("raw_text"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Successful pages with a data array, keeping per (station_code, formula, window_end)
    the latest fetch (then the largest page id)."""
    has_data = F.json_array_length(F.get_json_object(F.col("body"), "$.data")).isNotNull()
    ok = pages.where((F.col("http_status") == 200) & has_data)
    pick = F.max_by(F.col("page_id"), F.struct("fetched_at", "page_id"))
    return ok.groupBy("station_code", "formula", "window_end").agg(pick.alias("page_id"))


def page_window_mean(pages: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """Pooled daily value per area and formula from the latest page of each window.

    Pages are chosen per request (station, formula, window end) before any
    value is expanded, so only the chosen pages' bodies are parsed.
    """
    chosen = latest_pages(pages)
    kept = pages.join(chosen.select("page_id"), "page_id", "left_semi")
    values = page_rows(kept).where(F.col("value").isNotNull())
    station_area = (stations.select("station_code", "area_id")
                    .join(areas.select("area_id", "area_code"), "area_id")
                    .select(F.col("station_code").alias("page_station"), "area_code"))
    return (values.join(station_area, "page_station")
            .groupBy("area_code", F.col("page_formula").alias("formula"),
                     utc_date(F.col("window_end")).alias("date"))
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_values")))
