"""Stored forecasts: current history, pairing with observations, live accuracy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.operators import evaluate
from aircast.plans.live import _DAILY_CTE, daily_pooled
from aircast.session import read_table

FORECAST_KEY = ["pollutant", "area_code", "date_predicted"]


def current_forecasts(history: DataFrame) -> DataFrame:
    """Per issue day, series and pollutant keep only the latest-written batch.

    Window over the issue key: each partition holds a handful of batches
    of three rows, so this is one exchange with tiny sorts.
    """
    w = Window.partitionBy(*FORECAST_KEY)
    return (history.withColumn("_latest", F.max("written_at").over(w))
            .where(F.col("written_at") == F.col("_latest")).drop("_latest"))


def forecast_history(spark: SparkSession, root: str) -> DataFrame:
    return (current_forecasts(read_table(spark, root, "forecast_history"))
            .select("pollutant", "area_code", "date_predicted", "date", "prediction_value",
                    "model", "written_at"))


def actuals(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    return daily_pooled(spark, root, first, last).select("area_code", F.col("formula").alias("pollutant"),
                                            "date", "value")


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    fc = forecast_history(spark, root)
    obs = actuals(spark, root).withColumnRenamed("value", "actual_value")
    return (fc.join(obs, ["area_code", "pollutant", "date"])
            .select("pollutant", "area_code", "date_predicted", "date",
                    F.datediff("date", "date_predicted").alias("horizon"),
                    "prediction_value", "actual_value"))


def actuals_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    fc = forecast_history(spark, root).select("area_code", "pollutant", "date")
    return (actuals(spark, root).join(fc, ["area_code", "pollutant", "date"], "left_semi")
            .select("area_code", F.col("pollutant").alias("formula"), "date", "value"))


def select_forecasts(spark: SparkSession, root: str, pollutant: str | None = "NO2",
                     issued: dt.date | None = None, horizon: int | None = 2) -> DataFrame:
    """Stored forecasts filtered by any of pollutant, issue day and horizon."""
    fc = forecast_history(spark, root).withColumn(
        "horizon", F.datediff("date", "date_predicted"))
    if pollutant is not None:
        fc = fc.where(F.col("pollutant") == pollutant)
    if issued is not None:
        fc = fc.where(F.col("date_predicted") == F.lit(issued))
    if horizon is not None:
        fc = fc.where(F.col("horizon") == horizon)
    return fc.select("pollutant", "area_code", "date_predicted", "date", "horizon",
                     "prediction_value")


def timeline(spark: SparkSession, root: str, as_of=dt.date(2024, 10, 28)) -> DataFrame:
    """Eight observed days up to ``as_of`` followed by the three days forecast on it."""
    obs = (actuals(spark, root, as_of - dt.timedelta(days=7), as_of)
           .select("area_code", "pollutant", "date", F.lit(False).alias("is_forecast"), "value"))
    fc = (forecast_history(spark, root).where(F.col("date_predicted") == F.lit(as_of))
          .select("area_code", "pollutant", "date", F.lit(True).alias("is_forecast"),
                  F.col("prediction_value").alias("value")))
    return obs.unionByName(fc)


def _paired(spark, root):
    return (forecast_vs_actual(spark, root).where(F.col("prediction_value").isNotNull())
            .withColumnsRenamed({"prediction_value": "predicted", "actual_value": "actual"}))


def horizon_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.error_metrics(_paired(spark, root), ["pollutant", "horizon"]) \
        .select("pollutant", "horizon", "n", "rmse", "smape")


def overall_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.overall_rmse(_paired(spark, root), ["area_code", "pollutant"])


def live_accuracy(spark: SparkSession, root: str) -> DataFrame:
    m = evaluate.error_metrics(_paired(spark, root), ["area_code", "pollutant", "horizon"])
    return m.select("area_code", "pollutant", "horizon", "n", "rmse",
                    (F.col("smape") * 100).alias("smape_pct"))


def live_accuracy_summary(spark: SparkSession, root: str) -> DataFrame:
    return (live_accuracy(spark, root).groupBy("area_code", "pollutant")
            .agg(F.count(F.lit(1)).alias("n_horizons"), F.avg("rmse").alias("rmse"),
                 F.avg("smape_pct").alias("smape_pct")))


# --- the same results stated as DuckDB SQL over the input tables, for the tests -----------


_FORECASTS_CTE = _DAILY_CTE + """, fc AS (
    SELECT f.* FROM forecast_history f
    JOIN (SELECT pollutant, area_code, date_predicted, max(written_at) AS w
          FROM forecast_history GROUP BY ALL) m
      ON f.pollutant = m.pollutant AND f.area_code = m.area_code
     AND f.date_predicted = m.date_predicted AND f.written_at = m.w
), pairs AS (
    SELECT fc.pollutant, fc.area_code, fc.date_predicted, fc.date,
           CAST(fc.date - fc.date_predicted AS INTEGER) AS horizon,
           fc.prediction_value, d.value AS actual_value
    FROM fc JOIN daily d ON d.area_code = fc.area_code AND d.formula = fc.pollutant
                        AND d.date = fc.date
), scored AS (
    SELECT *, prediction_value - actual_value AS err,
           CASE WHEN abs(actual_value) + abs(prediction_value) = 0 THEN 0.0
                ELSE 2 * abs(prediction_value - actual_value)
                     / (abs(actual_value) + abs(prediction_value)) END AS s
    FROM pairs WHERE prediction_value IS NOT NULL
)"""

FORECAST_BATCH_REPLACE_SQL = _FORECASTS_CTE + """
SELECT pollutant, area_code, date_predicted, date, prediction_value, model, written_at FROM fc
"""

FORECAST_VS_ACTUAL_SQL = _FORECASTS_CTE + "\nSELECT * FROM pairs\n"

ACTUALS_WITH_FORECAST_SQL = _FORECASTS_CTE + """
SELECT d.area_code, d.formula, d.date, d.value FROM daily d
WHERE EXISTS (SELECT 1 FROM fc WHERE fc.area_code = d.area_code AND fc.pollutant = d.formula
                                  AND fc.date = d.date)
"""

FORECAST_SELECTION_SQL = _FORECASTS_CTE + """
SELECT pollutant, area_code, date_predicted, date, CAST(date - date_predicted AS INTEGER) AS horizon,
       prediction_value
FROM fc WHERE pollutant = 'NO2' AND date - date_predicted = 2
"""

FORECAST_TIMELINE_SQL = _FORECASTS_CTE + """
SELECT area_code, formula AS pollutant, date, false AS is_forecast, value FROM daily
WHERE date BETWEEN DATE '2024-10-21' AND DATE '2024-10-28'
UNION ALL
SELECT area_code, pollutant, date, true AS is_forecast, prediction_value AS value FROM fc
WHERE date_predicted = DATE '2024-10-28'
"""

HORIZON_METRICS_SQL = _FORECASTS_CTE + """
SELECT pollutant, horizon, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(s) AS smape
FROM scored GROUP BY ALL
"""

LIVE_ACCURACY_SQL = _FORECASTS_CTE + """
SELECT area_code, pollutant, horizon, count(*) AS n, sqrt(avg(err * err)) AS rmse,
       100 * avg(s) AS smape_pct
FROM scored GROUP BY ALL
"""

LIVE_ACCURACY_SUMMARY_SQL = _FORECASTS_CTE + """
SELECT area_code, pollutant, count(*) AS n_horizons, avg(rmse) AS rmse, avg(smape_pct) AS smape_pct
FROM (SELECT area_code, pollutant, horizon, sqrt(avg(err * err)) AS rmse, 100 * avg(s) AS smape_pct
      FROM scored GROUP BY ALL) GROUP BY ALL
"""

OVERALL_METRICS_SQL = _FORECASTS_CTE + """
SELECT area_code, pollutant, sqrt(sum(sse) / sum(n)) AS pooled_rmse, avg(sqrt(sse / n)) AS macro_rmse
FROM (SELECT area_code, pollutant, horizon, sum(err * err) AS sse, count(*) AS n
      FROM scored GROUP BY ALL) GROUP BY ALL
"""
