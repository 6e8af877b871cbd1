"""Window operators over date-ordered series.

Offsets count rows, not days, within each series (``keys``) ordered by
``date``; a missing date is simply skipped.  All expressions of one call
share a single window specification, so Spark plans one sort per series
partition however many lags are requested.  Daily series are bounded by the
calendar (one row per day), so partitioning by series holds at any data
size: growth comes from more series, which spread across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from aircast.functions.scalars import day_name


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def series_window(keys, date: str = "date"):
    return Window.partitionBy(*_keys(keys)).orderBy(date)


def lag_columns(keys, date: str, cols: Sequence[str], lags: int = 7) -> list[Column]:
    w = series_window(keys, date)
    return [F.lag(c, k).over(w).alias(f"{c}_lag_{k}") for c in cols for k in range(1, lags + 1)]


def moving_average_columns(keys, date: str, cols: Sequence[str], n: int = 7) -> list[Column]:
    """Mean of the current and ``n-1`` previous rows, null unless all ``n`` are present."""
    frame = series_window(keys, date).rowsBetween(1 - n, 0)
    return [F.when(F.count(c).over(frame) == n, F.avg(c).over(frame)).alias(f"{c}_sma_{n}")
            for c in cols]


def last_year_columns(keys, date: str, cols: Sequence[str] = ("o3", "no2"), period: int = 365,
                      before: int = 7, after: int = 3, interleave: bool = False) -> list[Column]:
    """Values ``period``, ``period + i`` (i = 1..before) and ``period - after`` rows back.

    ``interleave`` orders columns offset by offset (o3, no2, o3, no2, ...)
    as the feature matrix does; otherwise column by column.
    """
    w = series_window(keys, date)
    offsets = [("last_year", period)]
    offsets += [(f"last_year_{i}_days_before", period + i) for i in range(1, before + 1)]
    offsets.append((f"last_year_{after}_days_after", period - after))
    if interleave:
        return [F.lag(c, k).over(w).alias(f"{c}_{s}") for s, k in offsets for c in cols]
    return [F.lag(c, k).over(w).alias(f"{c}_{s}") for c in cols for s, k in offsets]


def lead_columns(keys, date: str, cols: Sequence[str], horizons: int = 3) -> list[Column]:
    w = series_window(keys, date)
    return [F.lead(c, h).over(w).alias(f"{c}_plus_{h}_day") for c in cols
            for h in range(1, horizons + 1)]


def lag_features(df: DataFrame, keys, date: str, cols: Sequence[str], lags: int = 7) -> DataFrame:
    return df.select(*_keys(keys), date, *lag_columns(keys, date, cols, lags))


def moving_average(df: DataFrame, keys, date: str, cols: Sequence[str], n: int = 7) -> DataFrame:
    return df.select(*_keys(keys), date, *moving_average_columns(keys, date, cols, n))


def last_year_features(df: DataFrame, keys, date: str, cols: Sequence[str] = ("o3", "no2"),
                       period: int = 365, before: int = 7, after: int = 3) -> DataFrame:
    return df.select(*_keys(keys), date, *last_year_columns(keys, date, cols, period, before, after))


def lead_targets(df: DataFrame, keys, date: str, cols: Sequence[str], horizons: int = 3) -> DataFrame:
    return df.select(*_keys(keys), date, *lead_columns(keys, date, cols, horizons))


def forward_fill(df: DataFrame, keys, date: str, cols: Sequence[str]) -> DataFrame:
    """Replace each column by its latest non-null value so far; leading nulls stay."""
    frame = series_window(keys, date).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(c, ignorenulls=True).over(frame) for c in cols}
    return df.withColumns(filled)


def day_over_day(df: DataFrame, keys, date: str, cols: Sequence[str]) -> DataFrame:
    """``trunc(c) - trunc(previous c)`` as bigint; null on the first row or a null side."""
    w = series_window(keys, date)
    return df.select(*_keys(keys), date,
                     *[(F.col(c).cast("bigint") - F.lag(F.col(c).cast("bigint"), 1).over(w))
                       .alias(f"{c}_change") for c in cols])


def exp_moving_average(df: DataFrame, keys, date: str, cols: Sequence[str], span: int = 7) -> DataFrame:
    """EMA with ``alpha = 2 / (span + 1)`` seeded with the first non-null value.

    The recursion runs over each series from its first row; one series is
    bounded by the calendar, so it fits in a task.  Nulls are skipped and stay
    null, and NaN counts as null.
    """
    k = _keys(keys)
    names = [f"{c}_ema_{span}" for c in cols]

    def smooth(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(date)
        for c, name in zip(cols, names):
            value = part[c].astype("float64")
            part[name] = value.ewm(span=span, adjust=False, ignore_na=True).mean().where(value.notna())
        return part[[*k, date, *names]]

    source = df.select(*k, date, *[F.col(c).cast("double").alias(c) for c in cols])
    schema = StructType([*source.select(*k, date).schema, *[StructField(n, DoubleType()) for n in names]])
    smoothed = source.groupBy(*k).applyInPandas(smooth, schema)
    return smoothed.withColumns({n: F.nanvl(n, F.lit(None).cast("double")) for n in names})


def chronological_split(df: DataFrame, keys, date: str, val: int = 365, test: int = 365,
                        embargo: int = 0) -> DataFrame:
    """Label rows 'test' (latest ``test``), 'validation' (the ``val`` before) or 'train'.

    Series with fewer than ``val + test`` rows are left out (see
    :func:`too_short_to_split`).  ``row_index`` is the 0-based position by
    ascending date.  ``embargo`` drops that many train rows before the
    validation block so targets built from later rows cannot leak into it.
    """
    k = _keys(keys)
    desc = Window.partitionBy(*k).orderBy(F.col(date).desc())
    whole = Window.partitionBy(*k)
    ranked = df.withColumns({"_rank": F.row_number().over(desc), "_n": F.count(F.lit(1)).over(whole)})
    labelled = (ranked.where(F.col("_n") >= val + test)
                .withColumn("split", F.when(F.col("_rank") <= test, "test")
                            .when(F.col("_rank") <= test + val, "validation").otherwise("train"))
                .withColumn("row_index", (F.col("_n") - F.col("_rank")).cast("bigint")))
    if embargo:
        labelled = labelled.where((F.col("split") != "train") | (F.col("_rank") > test + val + embargo))
    return labelled.drop("_rank", "_n")


def too_short_to_split(df: DataFrame, keys, val: int = 365, test: int = 365) -> DataFrame:
    """Series that cannot be split: their row count and the rows needed."""
    k = _keys(keys)
    return (df.groupBy(*k).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") < val + test)
            .withColumn("n_needed", F.lit(val + test).cast("bigint")))


def latest_rows(df: DataFrame, keys, date: str, n: int = 11) -> DataFrame:
    """The ``n`` latest rows per series with ``recency`` 1 for the newest."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(date).desc())
    return df.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def seasonal_decompose(df: DataFrame, keys, date: str, col: str, period: int = 365) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    Rows are indexed 0.. by date after leading nulls are removed; series
    with fewer than two full periods give no rows.  The trend is the
    centred mean of ``period`` rows (an even period half-weights the two end
    rows), null where the window leaves the series.  The seasonal part is
    the mean detrended value of each phase ``i mod period``, centred on zero.
    """
    k = _keys(keys)
    w = series_window(k, date)
    started = (df.withColumn("_seen", F.count(col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .where(F.col("_seen") > 0).drop("_seen"))
    indexed = started.withColumns({"_i": F.row_number().over(w) - 1,
                                   "_n": F.count(F.lit(1)).over(Window.partitionBy(*k))})
    indexed = indexed.where(F.col("_n") >= 2 * period)
    half = period // 2
    if period % 2:
        frame = series_window(k, "_i").rowsBetween(-half, half)
        trend = F.when(F.count(col).over(frame) == period, F.avg(col).over(frame))
    else:
        frame = series_window(k, "_i").rowsBetween(-half, half)
        ends = (F.first(col).over(frame) + F.last(col).over(frame)) * 0.5
        trend = F.when(F.count(col).over(frame) == period + 1,
                       (F.sum(col).over(frame) - ends) / period)
    with_trend = indexed.withColumn("trend", trend).withColumn("_phase", F.col("_i") % period)
    phases = (with_trend.groupBy(*k, "_phase")
              .agg(F.avg(F.col(col) - F.col("trend")).alias("_s")))
    centred = phases.withColumn("_s", F.col("_s") - F.avg("_s").over(Window.partitionBy(*k)))
    out = with_trend.join(centred, [*k, "_phase"], "left")
    return out.select(*k, date, F.col(col), "trend", F.col("_s").alias("seasonal"),
                      (F.col(col) - F.col("trend") - F.col("_s")).alias("residual"))


def gap_filled(df: DataFrame, keys, date: str, cols: Sequence[str]) -> DataFrame:
    """One row per calendar day between a series' first and last date, filled forward.

    ``filled`` marks days with no original row or with any column taken
    from an earlier day.
    """
    k = _keys(keys)
    spine = (df.groupBy(*k).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
             .select(*k, F.explode(F.sequence("_lo", "_hi")).alias(date)))
    marked = df.select(*k, date, *cols, F.lit(True).alias("_orig"))
    joined = spine.join(marked, [*k, date], "left")
    frame = series_window(k, date).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(c, ignorenulls=True).over(frame) for c in cols}
    out = joined.select(*k, date, *[F.col(c).alias(f"_raw_{c}") for c in cols], "_orig",
                        *[v.alias(c) for c, v in filled.items()])
    any_filled = F.lit(False)
    for c in cols:
        any_filled = any_filled | (F.col(f"_raw_{c}").isNull() & F.col(c).isNotNull())
    return out.select(*k, date, *cols, day_name(F.col(date)).alias("weekday"),
                      (F.col("_orig").isNull() | any_filled).alias("filled"))
