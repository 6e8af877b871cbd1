"""Live feeds: hourly readings, measurement API pages and weather responses.

These jobs turn landed deliveries into current daily tables.  Every
"latest wins" rule is an order-independent aggregate (``max_by`` over an
explicit ordering), so replays and any batch split give the same result.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.functions.scalars import band_for, extract_number, limit_for, status_for
from aircast.operators import aggregates as agg
from aircast.session import read_table, run_dir, spread
from aircast.sources import readings as rd
from aircast.sources import weather
from aircast.sources.sinks import latest_wins, merge_partitions
from aircast.spec import FEED_FIELDS


# --- hourly readings -----------------------------------------------------------------------

def normalized_readings(spark: SparkSession, root: str) -> DataFrame:
    return rd.normalized_readings(read_table(spark, root, "readings"))


def readings_latest(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived delivery per station, formula and hour."""
    return rd.latest_revision(normalized_readings(spark, root))


def daily_pooled(spark: SparkSession, root: str, first: dt.date | None = None,
                 last: dt.date | None = None) -> DataFrame:
    """Pooled 09:00-to-09:00 UTC daily mean per area and formula from the live feed.

    With ``first`` and ``last``, only days between them, read from only the
    readings around them.
    """
    readings = normalized_readings(spark, root)
    # A day's readings begin the day before; another day on either side covers any session time zone.
    if first:
        readings = readings.where(F.col("measured_at") >= F.lit(first - dt.timedelta(days=2)))
    if last:
        readings = readings.where(F.col("measured_at") < F.lit(last + dt.timedelta(days=2)))
    days = (agg.offset_day_mean(rd.latest_revision(readings))
            .select("area_code", "formula", "date", "value", "n_readings"))
    if first:
        days = days.where(F.col("date") >= F.lit(first))
    return days.where(F.col("date") <= F.lit(last)) if last else days


def daily_status(spark: SparkSession, root: str) -> DataFrame:
    return (agg.with_status(daily_pooled(spark, root))
            .select("area_code", "formula", "date", "value", "status"))


def daily_band(spark: SparkSession, root: str) -> DataFrame:
    d = daily_pooled(spark, root)
    return d.select("area_code", "formula", "date", "value",
                    band_for(F.col("value"), limit_for(F.col("formula"))).alias("band"))


def exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    return (agg.limit_exceedance(daily_status(spark, root))
            .select("area_code", "formula", "month", "n_days", "n_bad", "share_bad"))


def hour_coverage(spark: SparkSession, root: str) -> DataFrame:
    return agg.station_hour_coverage(readings_latest(spark, root))


def lateness(spark: SparkSession, root: str) -> DataFrame:
    return agg.lateness_profile(read_table(spark, root, "readings"))


# --- measurement API pages -----------------------------------------------------------------

def page_values(spark: SparkSession, root: str) -> DataFrame:
    rows = rd.page_rows(spread(read_table(spark, root, "api_pages")))
    return rows.select("page_id", F.col("ordinal").cast("int").alias("ordinal"), "station_code",
                       "formula", "measured_at", "value")


def page_numbers(spark: SparkSession, root: str) -> DataFrame:
    rows = rd.page_rows(spread(read_table(spark, root, "api_pages")))
    return (rows.select("raw_text").distinct()
            .select("raw_text", extract_number(F.col("raw_text")).alias("number")))


def page_daily(spark: SparkSession, root: str) -> DataFrame:
    return rd.page_window_mean(spread(read_table(spark, root, "api_pages")),
                               read_table(spark, root, "stations"), read_table(spark, root, "areas"))


# --- weather responses ---------------------------------------------------------------------

def weather_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = weather.response_rows(spread(read_table(spark, root, "weather_responses")))
    return rows.select("response_id", "area_code", "kind", "requested_at", "date", *FEED_FIELDS)


def feed_weather(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Current feed weather per area and day (optionally from one response kind only)."""
    rows = weather_rows(spark, root)
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    return weather.latest_per_day(rows)


def feed_weather_table(spark: SparkSession, root: str, out_dir: str | None = None,
                       batches: int = 2) -> DataFrame:
    """Maintain the daily feed weather table from landed responses, batch by batch.

    Responses are applied in ``batches`` slices of request time, each
    rewriting only the days it touches; the last slice is then replayed to
    show the table does not change.  Returns the stored table.
    """
    out_dir = out_dir or run_dir(spark, "feed-weather")
    path = os.path.join(out_dir, "feed_weather")
    rows = weather_rows(spark, root)
    merge = latest_wins(["area_code", "date"], ["requested_at", "source_response_id"])
    staged = rows.select("area_code", "date", *FEED_FIELDS,
                         F.col("response_id").alias("source_response_id"), "requested_at",
                         F.date_format("date", "yyyy-MM").alias("month"))
    bucket = F.abs(F.xxhash64("source_response_id")) % batches
    for b in list(range(batches)) + [batches - 1]:
        merge_partitions(spark, path, staged.where(bucket == b), "month", merge)
    return (spark.read.parquet(path)
            .select("area_code", "date", *FEED_FIELDS, "source_response_id"))


def feed_units(spark: SparkSession, root: str, mode: str) -> DataFrame:
    kind = "recent" if mode == "truncate" else "last_year"
    return weather.feed_in_archive_units(feed_weather(spark, root, kind), mode)


def feed_units_truncate(spark: SparkSession, root: str) -> DataFrame:
    """Recent feed weather in archive units, truncated as the live refresh does."""
    return feed_units(spark, root, "truncate")


def feed_units_round(spark: SparkSession, root: str) -> DataFrame:
    """Year-ago feed weather in archive units, rounded half to even."""
    return feed_units(spark, root, "round")


def pending_dates(spark: SparkSession, root: str, as_of=dt.date(2024, 11, 5),
                  lookback: int = 7, kind: str | None = None, ahead: int = 0) -> DataFrame:
    """Days the daily weather table still lacks per area, up to a target day.

    The target is ``as_of`` for the recent table.  For the year-ago table
    (``kind='last_year'``) it is ``as_of - 365 + ahead`` days, so the table
    always reaches a few days past the same day a year earlier.
    """
    target = as_of - dt.timedelta(days=365) + dt.timedelta(days=ahead) if kind == "last_year" else as_of
    stored = feed_weather(spark, root, kind).groupBy("area_code").agg(F.max("date").alias("last"))
    return pending_from(read_table(spark, root, "areas").select("area_code"), stored, target, lookback)


def pending_from(areas: DataFrame, stored: DataFrame, target: dt.date, lookback: int) -> DataFrame:
    """Per area: latest stored day + 1 .. target, or target - lookback .. target on first load."""
    start = F.coalesce(F.date_add("last", 1), F.date_sub(F.lit(target), lookback))
    bounds = areas.join(stored, "area_code", "left").select("area_code", start.alias("lo"))
    return (bounds.where(F.col("lo") <= F.lit(target))
            .select("area_code", F.explode(F.sequence("lo", F.lit(target))).alias("date")))


def weather_union(spark: SparkSession, root: str) -> DataFrame:
    """Archive weather and converted recent feed weather stacked by column name."""
    from aircast.plans.archive import weather_by_area
    archive = weather_by_area(spark, root).withColumn("source", F.lit("archive"))
    feed = feed_units(spark, root, "truncate").withColumn("source", F.lit("feed"))
    cols = ["area_code", "date", "wind_speed", "mean_temp", "global_radiation", "precipitation",
            "pressure", "minimum_visibility", "humidity", "weekday", "source"]
    return archive.unionByName(feed, allowMissingColumns=True).select(*cols)


# --- the same results stated as DuckDB SQL over the input tables, for the tests -----------

_LATEST_CTE = """
WITH r AS (
    SELECT reading_id, area_code, station_code, upper(trim(formula)) AS formula, measured_at,
           CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
    FROM readings WHERE upper(trim(formula)) IN ('NO2', 'O3')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_code, formula, measured_at
                                 ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM r
), deliveries AS (
    SELECT station_code, formula, measured_at, count(DISTINCT reading_id) AS n_deliveries
    FROM r GROUP BY ALL
), latest AS (
    SELECT k.area_code, k.station_code, k.formula, k.measured_at, k.value, k.received_at,
           d.n_deliveries
    FROM ranked k JOIN deliveries d USING (station_code, formula, measured_at) WHERE k.rn = 1
)"""

READINGS_LATEST_SQL = _LATEST_CTE + """
SELECT area_code, station_code, formula, measured_at, value, received_at, n_deliveries FROM latest
"""

_DAILY_CTE = _LATEST_CTE + """, daily AS (
    SELECT area_code, formula,
           DATE '1970-01-01' + CAST((epoch_us(measured_at) - 32400000001) // 86400000000 + 1 AS INTEGER)
               AS date,
           avg(value) AS value, count(value) AS n_readings
    FROM latest GROUP BY ALL HAVING count(value) > 0
)"""

DAILY_POOLED_SQL = _DAILY_CTE + """
SELECT area_code, formula, date, value, n_readings FROM daily
"""

THRESHOLD_STATUS_SQL = _DAILY_CTE + """
SELECT area_code, formula, date, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN round_even(value, 0) < (CASE formula WHEN 'O3' THEN 120.0 ELSE 40.0 END) THEN 'Good'
            ELSE 'Bad' END AS status
FROM daily
"""

SEVERITY_BAND_SQL = _DAILY_CTE + """
SELECT area_code, formula, date, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN value < (CASE formula WHEN 'O3' THEN 120.0 ELSE 40.0 END) THEN 1
            WHEN value < 2 * (CASE formula WHEN 'O3' THEN 120.0 ELSE 40.0 END) THEN 2
            ELSE 3 END AS band
FROM daily
"""

LIMIT_EXCEEDANCE_SQL = _DAILY_CTE + """, status AS (
    SELECT area_code, formula, date,
           CASE WHEN round_even(value, 0) < (CASE formula WHEN 'O3' THEN 120.0 ELSE 40.0 END)
                THEN 'Good' ELSE 'Bad' END AS status
    FROM daily
)
SELECT area_code, formula, date_trunc('month', date)::DATE AS month, count(status) AS n_days,
       count(*) FILTER (WHERE status = 'Bad') AS n_bad,
       count(*) FILTER (WHERE status = 'Bad') / count(status) AS share_bad
FROM status GROUP BY ALL
"""

STATION_HOUR_COVERAGE_SQL = _LATEST_CTE + """
SELECT max(area_code) AS area_code, station_code, formula,
       DATE '1970-01-01' + CAST((epoch_us(measured_at) - 3600000000) // 86400000000 AS INTEGER) AS date,
       count(value) AS n_hours, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(value) = 24 AS complete
FROM latest GROUP BY station_code, formula, date
"""

LATENESS_PROFILE_SQL = """
WITH r AS (
    SELECT area_code, station_code, upper(trim(formula)) AS f, measured_at, reading_id,
           CAST(trunc((epoch_us(received_at) - epoch_us(measured_at)) / 1000000) AS BIGINT) AS late
    FROM readings
), keys AS (
    SELECT area_code, count(*) FILTER (WHERE ids > 1) AS n_redelivered
    FROM (SELECT area_code, station_code, f, measured_at, count(DISTINCT reading_id) AS ids
          FROM r GROUP BY ALL) GROUP BY area_code
)
SELECT r.area_code, count(*) AS n_rows, count(*) FILTER (WHERE late > 3600) AS n_late_1h,
       count(*) FILTER (WHERE late > 86400) AS n_late_1d, max(late) AS max_lateness_s,
       any_value(keys.n_redelivered) AS n_redelivered
FROM r JOIN keys USING (area_code) GROUP BY r.area_code
"""

_PAGE_ROWS_CTE = """
WITH ok AS (
    SELECT page_id, station_code AS page_station, formula AS page_formula, window_end, fetched_at,
           json_extract(body, '$.data') AS data
    FROM api_pages WHERE http_status = 200 AND json_array_length(json_extract(body, '$.data')) IS NOT NULL
), elems AS (
    SELECT page_id, page_station, page_formula, window_end, fetched_at,
           unnest(json_extract(data, '$[*]')) AS e,
           generate_subscripts(json_extract(data, '$[*]'), 1) - 1 AS ordinal
    FROM ok
), vals AS (
    SELECT *, json_extract(e, '$.value') AS v, json_type(json_extract(e, '$.value')) AS t
    FROM elems
), page_rows AS (
    SELECT page_id, CAST(ordinal AS INTEGER) AS ordinal,
           json_extract_string(e, '$.station_number') AS station_code,
           json_extract_string(e, '$.formula') AS formula,
           TRY_CAST(trim(json_extract_string(e, '$.timestamp_measured')) AS TIMESTAMPTZ) AS measured_at,
           CASE WHEN t IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(v AS DOUBLE)
                WHEN t = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(e, '$.value')),
                                                         '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                THEN CAST(trim(json_extract_string(e, '$.value')) AS DOUBLE) END AS value,
           page_station, page_formula, window_end, fetched_at
    FROM vals
)"""

MEASUREMENT_PAGE_ROWS_SQL = _PAGE_ROWS_CTE + """
SELECT page_id, ordinal, station_code, formula, measured_at, value FROM page_rows
"""

PAGE_WINDOW_MEAN_SQL = _PAGE_ROWS_CTE + """, chosen AS (
    SELECT page_id FROM (
        SELECT page_id, row_number() OVER (PARTITION BY page_station, page_formula, window_end
                                           ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM ok) WHERE rn = 1
)
SELECT a.area_code, p.page_formula AS formula,
       DATE '1970-01-01' + CAST(epoch_us(p.window_end) // 86400000000 AS INTEGER) AS date,
       avg(p.value) AS value, count(p.value) AS n_values
FROM page_rows p
JOIN chosen USING (page_id)
JOIN stations s ON s.station_code = p.page_station
JOIN areas a ON a.area_id = s.area_id
WHERE p.value IS NOT NULL
GROUP BY ALL
"""

_WEATHER_ROWS_CTE = """
WITH ok AS (
    SELECT response_id, area_code, kind, requested_at,
           list_filter(list_transform(string_split(body, chr(10)), lambda x: rtrim(x, chr(13))),
                       lambda x: length(trim(x)) > 0) AS lines
    FROM weather_responses WHERE http_status = 200
), split AS (
    SELECT response_id, area_code, kind, requested_at,
           list_transform(string_split(lines[1], ','), lambda x: trim(x)) AS header,
           unnest(lines[2:]) AS line, generate_subscripts(lines[2:], 1) AS i
    FROM ok
), cells AS (
    SELECT *, string_split(line, ',') AS c FROM split
), typed AS (
    SELECT response_id, area_code, kind, requested_at, i,
           TRY_CAST(trim(CASE WHEN list_position(header, 'datetime') > 0
                              THEN c[list_position(header, 'datetime')] END) AS DATE) AS date,
           {fields}
    FROM cells
), weather_rows AS (
    SELECT * EXCLUDE (rn, i) FROM (
        SELECT *, row_number() OVER (PARTITION BY response_id, date ORDER BY i DESC) AS rn
        FROM typed WHERE date IS NOT NULL) WHERE rn = 1
)""".format(fields=",\n           ".join(
    f"CASE WHEN list_position(header, '{f}') > 0 AND regexp_full_match(trim(c[list_position(header, '{f}')]), "
    f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(c[list_position(header, '{f}')]) AS DOUBLE) "
    f"END AS {f}" for f in FEED_FIELDS))

WEATHER_RESPONSE_ROWS_SQL = _WEATHER_ROWS_CTE + """
SELECT response_id, area_code, kind, requested_at, date, {cols} FROM weather_rows
""".format(cols=", ".join(FEED_FIELDS))


def _feed_sql(kind: str | None) -> str:
    where = f"WHERE kind = '{kind}'" if kind else ""
    return _WEATHER_ROWS_CTE + f""", feed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY area_code, date
                                     ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM weather_rows {where}) WHERE rn = 1
)"""


WEATHER_FEED_UPSERT_SQL = _feed_sql(None) + """
SELECT area_code, date, {cols}, response_id AS source_response_id FROM feed
""".format(cols=", ".join(FEED_FIELDS))

FEED_UNITS_TRUNCATE_SQL = _feed_sql("recent") + """
SELECT area_code, date,
       CAST(trunc(windspeed / 3.6 * 10) AS BIGINT) AS wind_speed,
       CAST(trunc(temp * 10) AS BIGINT) AS mean_temp,
       CAST(trunc(solarradiation) AS BIGINT) AS global_radiation,
       CAST(trunc(precip * 10) AS BIGINT) AS precipitation,
       CAST(trunc(sealevelpressure * 10) AS BIGINT) AS pressure,
       CAST(trunc(visibility * 10) AS BIGINT) AS minimum_visibility,
       CAST(trunc(humidity) AS BIGINT) AS humidity
FROM feed
"""

FEED_UNITS_ROUND_SQL = _feed_sql("last_year") + """
SELECT area_code, date,
       CAST(round_even(windspeed / 3.6 * 10, 0) AS BIGINT) AS wind_speed,
       CAST(round_even(temp * 10, 0) AS BIGINT) AS mean_temp,
       CAST(round_even(solarradiation, 0) AS BIGINT) AS global_radiation,
       CAST(round_even(precip * 10, 0) AS BIGINT) AS precipitation,
       CAST(round_even(round_even(sealevelpressure, 0) * 10, 0) AS BIGINT) AS pressure,
       CAST(round_even(visibility * 10, 0) AS BIGINT) AS minimum_visibility,
       CAST(round_even(humidity, 0) AS BIGINT) AS humidity
FROM feed
"""

PENDING_LOAD_DATES_SQL = _feed_sql(None) + """, last AS (
    SELECT area_code, max(date) AS last FROM feed GROUP BY area_code
), bounds AS (
    SELECT a.area_code, coalesce(l.last + 1, DATE '2024-11-05' - 7) AS lo
    FROM areas a LEFT JOIN last l USING (area_code)
)
SELECT area_code, CAST(d AS DATE) AS date
FROM bounds, generate_series(lo, DATE '2024-11-05', INTERVAL 1 DAY) AS g(d)
WHERE lo <= DATE '2024-11-05'
"""

RECENT_WEEK_PANEL_SQL = _DAILY_CTE + ", " + _feed_sql("recent").strip()[len("WITH"):] + """
SELECT f.area_code, f.date, p.no2, p.o3,
       CAST(trunc(f.windspeed / 3.6 * 10) AS BIGINT) AS wind_speed,
       CAST(trunc(f.temp * 10) AS BIGINT) AS mean_temp,
       CAST(trunc(f.solarradiation) AS BIGINT) AS global_radiation,
       CAST(trunc(f.precip * 10) AS BIGINT) AS precipitation,
       CAST(trunc(f.sealevelpressure * 10) AS BIGINT) AS pressure,
       CAST(trunc(f.visibility * 10) AS BIGINT) AS minimum_visibility,
       CAST(trunc(f.humidity) AS BIGINT) AS humidity,
       dayname(f.date) AS weekday
FROM feed f
LEFT JOIN (SELECT area_code, date, max(CASE WHEN formula = 'NO2' THEN value END) AS no2,
                  max(CASE WHEN formula = 'O3' THEN value END) AS o3
           FROM daily GROUP BY ALL) p USING (area_code, date)
WHERE f.date BETWEEN DATE '2024-10-24' AND DATE '2024-10-31'
"""
