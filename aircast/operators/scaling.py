"""Scaling fitted on a subset of rows and applied to all rows of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def minmax_scale(df: DataFrame, keys, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` per series over non-null values; 0 when constant."""
    k = _keys(keys)
    stats = df.groupBy(*k).agg(*[F.min(c).alias(f"_lo_{c}") for c in cols],
                               *[F.max(c).alias(f"_hi_{c}") for c in cols])
    joined = df.join(stats, k)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_lo_{c}").cast("double"), F.col(f"_hi_{c}").cast("double")
        scaled[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))
    return joined.withColumns(scaled).drop(*[c for c in joined.columns if c.startswith("_lo_")
                                             or c.startswith("_hi_")])


def standard_scale(df: DataFrame, keys, cols: Sequence[str], fit_on=None) -> tuple[DataFrame, DataFrame]:
    """``(x - mean) / std`` per series with the population std of the ``fit_on`` rows.

    ``fit_on`` is a boolean column (for example ``split == 'train'``); only
    those rows shape the statistics, which are returned as the second
    DataFrame.  A constant column gets scale 1.
    """
    k = _keys(keys)
    base = df.where(fit_on) if fit_on is not None else df
    stats = base.groupBy(*k).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols],
                                 *[F.when(F.min(c) == F.max(c), F.lit(1.0)).otherwise(F.stddev_pop(c)).alias(f"_s_{c}")
                                   for c in cols])
    joined = df.join(stats, k)
    scaled = joined.withColumns({c: (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}") for c in cols})
    return scaled.drop(*[c for c in scaled.columns if c.startswith("_m_") or c.startswith("_s_")]), stats
