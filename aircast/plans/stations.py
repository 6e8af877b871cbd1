"""Jobs on single stations of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators.quantiles import exact_medians
from aircast.plans.archive import station_daily
from aircast.session import materialize

SERIES = ["area_code", "formula"]


def outlier_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days that stray from their area by more than three robust standard deviations."""
    return stray_days(station_daily(spark, root))


def stray_days(daily: DataFrame, limit: float = 3.0) -> DataFrame:
    """Station daily means far from the area's mean of station means, with their score.

    ``daily`` has ``area_code, station_code, formula, date, mean``.  The spread of an area
    and formula is 1.4826 times the median distance of its deviations from their
    median, so a few broken stations don't widen it.  Days with one station tell
    nothing and don't count; areas without spread give no rows.
    """
    present = daily.where(F.col("mean").isNotNull())
    area = (present.groupBy(*SERIES, "date").agg(F.avg("mean").alias("area_mean"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    deviations = materialize(present.join(area, [*SERIES, "date"]).select(
        "area_code", "station_code", "formula", "date", "mean", "area_mean", (F.col("mean") - F.col("area_mean")).alias("deviation")))
    usual = exact_medians(deviations, SERIES, "deviation").withColumnRenamed("median", "usual")
    distances = deviations.join(usual, SERIES).withColumn("distance", F.abs(F.col("deviation") - F.col("usual")))
    spread = exact_medians(distances, SERIES, "distance").select(*SERIES, (1.4826 * F.col("median")).alias("spread"))
    return (deviations.join(spread.where("spread >= 1e-9"), SERIES).where(F.abs("deviation") > limit * F.col("spread"))
            .select("area_code", "station_code", "formula", "date", "mean", "area_mean",
                    (F.col("deviation") / F.col("spread")).alias("score")))
