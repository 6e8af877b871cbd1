"""The deployed forecasters: linear support vector regression for O3, the network for NO2.

Models are stored by pollutant with their kind, scaler statistics and feature order, and
are loaded again to forecast any number of issue days at once.
"""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators.linalg import dot
from aircast.operators.mlp import load_params, mlp_predictions, save_params
from aircast.operators.models import unscale
from aircast.plans import live, monitoring, serving
from aircast.plans.modelling import fit_networks, svr_run
from aircast.plans.training import KEYS, LinearRun, store_features
from aircast.session import materialize, run_dir
from aircast.sources.sinks import incoming_replaces, merge_partitions, table_exists, write_table

#: Which model serves a pollutant.
DEPLOYED = {"O3": "svr", "NO2": "mlp"}


def train_models(spark: SparkSession, root: str, store: str, kinds: dict[str, str] | None = None) -> None:
    """Train the model of each pollutant on the archive and store it below ``store``.

    Kinds are ``linear``, ``svr`` and ``mlp``.
    """
    kinds = kinds or DEPLOYED
    run = LinearRun(spark, root)
    networks = [t for t, kind in kinds.items() if kind == "mlp"]
    for net in fit_networks(run.training, networks) if networks else []:
        save_params(spark, net.params, os.path.join(store, net.target, "mlp"))
    for kind in {"linear", "svr"} & set(kinds.values()):
        weights = run.weights if kind == "linear" else svr_run(run)[0]
        for target in (t for t, k in kinds.items() if k == kind):
            write_table(weights.where(F.col("target") == target), os.path.join(store, target, kind))
    store_features(run.training, store)


def stored_kind(spark: SparkSession, store: str, target: str) -> str:
    """The kind of model that is stored for a pollutant."""
    found = [kind for kind in ("linear", "svr", "mlp") if table_exists(spark, os.path.join(store, target, kind))]
    if len(found) != 1:
        raise ValueError(f"expected one model for {target} in {store}, found {found or 'none'}")
    return found[0]


def forecast(features: DataFrame, store: str) -> DataFrame:
    """Forecasts of the stored models in µg/m³ for rows of ``area_code, target, date, features``; negatives are kept."""
    spark = features.sparkSession
    stats = spark.read.parquet(os.path.join(store, "scalers"))
    targets = [r.target for r in spark.read.parquet(os.path.join(store, "features")).select("target").distinct().collect()]
    parts = []
    for target in sorted(targets):
        kind = stored_kind(spark, store, target)
        path, rows = os.path.join(store, target, kind), features.where(F.col("target") == target)
        if kind == "mlp":
            unknown = F.array_repeat(F.lit(None).cast("double"), 3).alias("targets")
            pred = mlp_predictions(rows.select("area_code", "target", "date", "features", unknown), load_params(spark, path))
        else:
            # One row of weights for each horizon.
            weights = F.broadcast(spark.read.parquet(path).select("target", "horizon", "intercept", "weights"))
            pred = rows.join(weights, "target").withColumn("pred_scaled", F.col("intercept") + dot(F.col("features"), F.col("weights")))
        parts.append(pred.select("area_code", "target", "date", "horizon", "pred_scaled").withColumn("model", F.lit(kind)))
    pred = unscale(functools.reduce(DataFrame.unionByName, parts), stats, KEYS, ["pred_scaled"])
    return pred.select(F.col("target").alias("pollutant"), "area_code", F.col("date").alias("date_predicted"),
                       F.date_add("date", F.col("horizon")).alias("date"), F.col("pred").alias("prediction_value"), "model")


def live_features(spark: SparkSession, root: str, store: str, days: list[dt.date] | None = None) -> DataFrame:
    """Scaled features of every day, or of ``days``, with complete live inputs."""
    feed = live.feed_units(spark, root, "truncate")
    daily = materialize(live.daily_pooled(spark, root))
    first, last = (min(days), max(days)) if days else daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    recent = materialize(serving.daily_panel(feed, daily, first - dt.timedelta(days=7), last))
    asked = recent.where(F.col("date").isin(days)) if days else recent
    lookup = serving.year_ago_lookup(asked, serving.last_year_panel(spark, root))
    return serving.scale_rows(serving.serving_rows(recent, lookup, days), spark.read.parquet(os.path.join(store, "scalers")))


def backfill(spark: SparkSession, root: str, days: list[dt.date] | None = None, store: str | None = None,
             out_dir: str | None = None) -> DataFrame:
    """Forecast every day with complete live inputs (or ``days``) and put the forecasts into the history.

    Models are taken from ``store``, or trained first if there is none.  The
    forecasts replace all that the history holds for the same pollutant, area and
    issue day; the rest stays, so a rerun changes nothing.
    """
    out_dir = out_dir or run_dir(spark, "backfill")
    if store is None:
        store = os.path.join(out_dir, "models")
        train_models(spark, root, store)
    issued = materialize(forecast(live_features(spark, root, store, days), store))
    history = os.path.join(out_dir, "forecast_history")
    if not table_exists(spark, history):
        write_table(monitoring.forecast_history(spark, root), history, partition_by=["date_predicted"])
    # As if written at nine on the issue day.
    written = F.timestamp_seconds(F.unix_date("date_predicted") * 86_400 + 9 * 3_600)
    merge_partitions(spark, history, issued.withColumn("written_at", written).select(
        "pollutant", "area_code", "date", "prediction_value", "model", "written_at", "date_predicted"),
        "date_predicted", incoming_replaces(["pollutant", "area_code", "date_predicted"]))
    return issued
