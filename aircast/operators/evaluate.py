"""Forecast error metrics.

sMAPE is a fraction, ``mean(2|p - y| / (|y| + |p|))``; a term with
``y = p = 0`` counts as 0.  Multiply by 100 for percent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smape_term(actual: Column, predicted: Column) -> Column:
    denom = F.abs(actual) + F.abs(predicted)
    return F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.abs(predicted - actual) / denom)


def error_metrics(df: DataFrame, keys: Sequence[str], actual: str = "actual",
                  predicted: str = "predicted") -> DataFrame:
    """n, RMSE and sMAPE (fraction) per group."""
    err = F.col(predicted) - F.col(actual)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.avg(smape_term(F.col(actual), F.col(predicted))).alias("smape")))


def overall_rmse(df: DataFrame, keys: Sequence[str], horizon: str = "horizon",
                 actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Pooled RMSE (root of the overall MSE) and macro RMSE (mean of per-horizon RMSEs)."""
    err = F.col(predicted) - F.col(actual)
    per_h = (df.groupBy(*keys, horizon)
             .agg(F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("n")))
    return (per_h.groupBy(*keys)
            .agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("pooled_rmse"),
                 F.avg(F.sqrt(F.col("sse") / F.col("n"))).alias("macro_rmse")))
