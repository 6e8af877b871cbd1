"""How forecasts would have fared: intervals from past errors, and a year of monthly retraining."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators.linalg import combine_factors, combined_factors, dot, r_factor, solve_factors
from aircast.plans.training import LinearRun, training_set

SERIES = ["area_code", "target", "horizon"]


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of test observations within the interval that 80% of validation errors of their area and horizon span."""
    return covered(LinearRun(spark, root).predictions(None))


def covered(predictions: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Coverage of forecast intervals; ``predictions`` has ``split``, ``pred`` and ``actual``.

    Bounds are quantiles of the validation rows' errors (observation minus
    forecast), interpolated between neighbours.  A series has at most a
    year of validation rows, so its quantiles are exact.
    """
    errors = predictions.withColumn("error", F.col("actual") - F.col("pred"))
    bounds = (errors.where("split = 'validation'").groupBy(*SERIES).agg(F.percentile("error", F.array(F.lit(low), F.lit(high))).alias("b"))
              .select(*SERIES, F.col("b")[0].alias("low"), F.col("b")[1].alias("high")))
    inside = F.col("actual").between(F.col("pred") + F.col("low"), F.col("pred") + F.col("high"))
    return (errors.where("split = 'test'").join(bounds, SERIES).groupBy(*SERIES, "low", "high")
            .agg(F.count("*").alias("n"), F.avg(inside.cast("double")).alias("coverage"))
            .select("area_code", "target", F.col("horizon").cast("int"), "n", "low", "high", "coverage"))


def month_starts(first: dt.date, months: int) -> list[dt.date]:
    return [dt.date(first.year + (first.month - 1 + k) // 12, (first.month - 1 + k) % 12 + 1, 1) for k in range(months)]


def retrain_backtest(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 7, 1), months: int = 12) -> DataFrame:
    """Errors of a year of forecasts with a model refitted each month, next to those of the first month's model."""
    return rolling_retrain(training_set(spark, root).rows, month_starts(first, months))


def rolling_retrain(rows: DataFrame, months: Sequence[dt.date], gap_days: int = 4) -> DataFrame:
    """Refit the pooled linear model for each month and forecast that month's rows.

    ``rows`` has ``area_code, target, date`` and unscaled ``x`` and ``y``.  A fit uses the rows dated at
    least ``gap_days`` before the month, scaled by their area's own mean and spread.

    One pass reduces the rows between two fits to a triangular factor for each area.
    Later fits add the next factors to the earlier ones, and scaling is applied to the
    factors too, so the number of refits adds next to no work.
    """
    ends = [m - dt.timedelta(days=gap_days) for m in months]
    piece = F.lit(len(months))
    for k in range(len(months) - 1, -1, -1):
        piece = F.when(F.col("date") <= F.lit(ends[k]), k).otherwise(piece)
    known = rows.withColumn("piece", piece.cast("int")).where(F.col("piece") < len(months))
    factors = combined_factors(known, ["target", "area_code", "piece"], "x", "y")
    fits = factors.groupBy("target", "area_code").applyInPandas(
        _scaled_fits(len(months)), "target string, area_code string, month int, part int, n long, p int, h int, r array<double>, "
                                   "x_mean array<double>, x_scale array<double>, y_mean array<double>, y_scale array<double>")
    fits = fits.persist()
    scaled = fits.select("target", "month", "part", "n", "p", "h", "r", F.pmod(F.hash("area_code"), F.lit(32)).alias("bucket"))
    pooled = combine_factors(combine_factors(scaled, ["target", "month", "bucket"], "part")
                             .withColumn("part", F.col("bucket")), ["target", "month"], "part")
    weights = solve_factors(pooled.drop("part", "bucket"), ["target", "month"]).select("target", "month", "horizon", "intercept", "weights")
    month = F.lit(None)
    for k, start in enumerate(months):
        month = F.when(F.trunc("date", "month") == F.lit(start), k).otherwise(month)
    asked = rows.withColumn("month", month.cast("int")).where(F.col("month").isNotNull())

    def squares(frozen: bool) -> DataFrame:
        own = weights.where("month = 0").drop("month") if frozen else weights
        scale = fits.where("month = 0").drop("month") if frozen else fits
        on = ["target"] if frozen else ["target", "month"]
        x = F.zip_with(F.zip_with("x", "x_mean", lambda a, b: a - b), "x_scale", lambda a, b: a / b)
        # A row of weights for each target, month and horizon.
        pred = (asked.join(scale.drop("n", "p", "h", "r", "part"), [*on, "area_code"]).withColumn("x", x)
                .join(F.broadcast(own), on))
        value = (F.col("intercept") + dot(F.col("x"), F.col("weights"))) * F.element_at("y_scale", F.col("horizon")) \
            + F.element_at("y_mean", F.col("horizon"))
        return (pred.withColumn("error", value - F.element_at("y", F.col("horizon")))
                .groupBy("area_code", "target", "month", "horizon")
                .agg(F.count("*").alias("n"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")))
    frozen = squares(True).select("area_code", "target", "month", "horizon", F.col("rmse").alias("rmse_frozen"))
    start = F.element_at(F.array(*map(F.lit, months)), F.col("month") + 1)
    return (squares(False).join(frozen, ["area_code", "target", "month", "horizon"], "left")
            .select("area_code", "target", start.alias("month"), "horizon", "n", "rmse", "rmse_frozen"))


def _scaled_fits(months: int):
    """For one area: the factor of its scaled rows and its scaling, as of each fit."""
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("piece")
        first = pieces.iloc[0]
        p, h, n, r, out = int(first["p"]), int(first["h"]), 0, None, []
        d = 1 + p + h
        waiting = dict(zip(pieces["piece"], zip(pieces["n"], pieces["r"])))
        for k in range(months):
            if k in waiting:
                more = np.asarray(waiting[k][1], float).reshape(d, d)
                r, n = r_factor(more if r is None else np.vstack([r, more])), n + int(waiting[k][0])
            if r is None:
                continue
            # The first column is all ones, so the first row of the factor holds the means.
            mean = r[0, 1:] / r[0, 0]
            spread = np.sqrt((r[1:, 1:] ** 2).sum(0) / n)
            constant = spread <= 1e-10 * np.maximum(np.abs(mean), 1e-3)
            scale = np.where(constant, 1.0, spread)
            own = np.zeros_like(r)
            own[0, 0] = r[0, 0]
            own[1:, 1:] = np.where(constant, 0.0, r[1:, 1:] / scale)
            out.append((first["target"], first["area_code"], k, 0, n, p, h, own.ravel(), mean[:p], scale[:p], mean[p:], scale[p:]))
        return pd.DataFrame(out, columns=["target", "area_code", "month", "part", "n", "p", "h", "r",
                                          "x_mean", "x_scale", "y_mean", "y_scale"])
    return run
