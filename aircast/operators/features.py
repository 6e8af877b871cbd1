"""Feature matrices for multi-horizon forecasting.

One window pass per series computes every feature either target needs
(same-day values, cyclical calendar, lags, 7-row means, year-ago lags and
lead targets).  Rows with any missing panel value, feature or target are
dropped, the rest are split chronologically, and each feature and target
is standardized with the mean and population standard deviation of the
series' own train rows.  Train-only statistics keep validation and test
rows out of the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.scalars import cyclical_columns
from aircast.operators import windows as win
from aircast.spec import PANEL_NUMERIC, POLLUTANTS, FeatureSpec, spec_for


def wide_features(panel: DataFrame, keys: Sequence[str] = ("area_code",), date: str = "date",
                  specs: Sequence[FeatureSpec] | None = None) -> DataFrame:
    """Every feature and target column of the given specs, in one window ``select``."""
    specs = list(specs or [spec_for(t) for t in POLLUTANTS])
    k = list(keys)
    lag_cols = list(dict.fromkeys(c for s in specs for c in s.lag_columns))
    first = specs[0]
    cols = [*k, date, *PANEL_NUMERIC, *cyclical_columns(F.col(date))]
    cols += win.lag_columns(k, date, lag_cols, first.lags)
    cols += win.moving_average_columns(k, date, lag_cols, first.sma)
    cols += win.last_year_columns(k, date, ("o3", "no2"), first.period, first.before,
                                  first.after, interleave=True)
    cols += win.lead_columns(k, date, sorted({s.target_column for s in specs}), first.horizons)
    return panel.select(*cols)


def _all_present(names: Sequence[str]):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull() & ~F.isnan(F.col(n))
    return cond


def _target_struct(spec: FeatureSpec) -> object:
    feats, targs = spec.feature_names(), spec.target_names()
    needed = list(dict.fromkeys([*PANEL_NUMERIC, *feats, *targs]))
    return F.struct(F.lit(spec.target).alias("target"),
                    F.array(*[F.col(c).cast("double") for c in feats]).alias("x"),
                    F.array(*[F.col(c).cast("double") for c in targs]).alias("y"),
                    _all_present(needed).alias("complete"))


def target_rows(wide: DataFrame, spec: FeatureSpec | Sequence[FeatureSpec],
                keys: Sequence[str] = ("area_code",), date: str = "date") -> DataFrame:
    """Raw (unscaled) ``x`` and ``y`` arrays per target, with a completeness flag.

    Several specs are emitted from the same wide row with ``inline``, so
    the feature window runs once and the rows keep its partitioning by series.
    """
    specs = [spec] if isinstance(spec, FeatureSpec) else list(spec)
    return wide.select(*keys, date, F.inline(F.array(*[_target_struct(s) for s in specs]))) \
        .select(*keys, "target", date, "x", "y", "complete")


@dataclass
class TrainingSet:
    """Lazy pieces of a training matrix for several targets."""

    rows: DataFrame          # keys, target, date, split, row_index, x, y (unscaled)
    matrix: DataFrame        # keys, target, date, split, features, targets (scaled)
    stats: DataFrame         # keys, target, kind, position, mean, scale
    report: DataFrame        # keys, target, rows_before, rows_after, rows_dropped
    too_short: DataFrame     # keys, target, n_rows, n_needed
    feature_names: dict[str, list[str]]


def build_training_set(panel: DataFrame, keys: Sequence[str] = ("area_code",), date: str = "date",
                       targets: Sequence[str] = POLLUTANTS, val: int = 365, test: int = 365,
                       reuse: Callable[[DataFrame], DataFrame] | None = None) -> TrainingSet:
    """Features, split, train-only scaling and the missing-row report for each target.

    ``reuse`` (for example a checkpoint) is applied to the split rows,
    which every later output reads.
    """
    k = list(keys)
    specs = [spec_for(t) for t in targets]
    wide = wide_features(panel, k, date, specs)
    per_target = target_rows(wide, specs, k, date)
    report = (per_target.groupBy(*k, "target")
              .agg(F.count(F.lit(1)).alias("rows_before"), F.count_if("complete").alias("rows_after"))
              .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after")))
    complete = per_target.where("complete").drop("complete")
    split = win.chronological_split(complete, [*k, "target"], date, val, test)
    if reuse is not None:
        split = reuse(split)
    too_short = win.too_short_to_split(complete, [*k, "target"], val, test)

    # Train-only statistics in long form: one exploded value per position,
    # reduced by partial aggregation before the exchange.
    train = split.where(F.col("split") == "train")
    long = train.select(*k, "target", F.inline(F.concat(
        F.transform("x", lambda v, i: F.struct(F.lit("feature").alias("kind"), i.alias("position"),
                                               v.alias("v"))),
        F.transform("y", lambda v, i: F.struct(F.lit("target").alias("kind"), i.alias("position"),
                                               v.alias("v"))))))
    stats = (long.groupBy(*k, "target", "kind", "position")
             .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("_sd"),
                  (F.min("v") == F.max("v")).alias("_constant"))
             .select(*k, "target", "kind", "position", "mean",
                     F.when(F.col("_constant"), F.lit(1.0)).otherwise(F.col("_sd")).alias("scale")))

    fs = feature_scalers(stats, k)
    ts_ = target_scalers(stats, k)

    def scale(values, means, scales):
        return F.transform(values, lambda v, i: (v - F.element_at(means, i + 1))
                           / F.element_at(scales, i + 1))

    scaled = split.join(fs, [*k, "target"]).join(ts_, [*k, "target"])
    matrix = scaled.select(*k, "target", date, "split", "row_index",
                           scale(F.col("x"), F.col("x_mean"), F.col("x_scale")).alias("features"),
                           scale(F.col("y"), F.col("y_mean"), F.col("y_scale")).alias("targets"))
    return TrainingSet(rows=split, matrix=matrix, stats=stats, report=report, too_short=too_short,
                       feature_names={s.target: s.feature_names() for s in specs})


def target_scalers(stats: DataFrame, keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """Per series and target: arrays of target means and scales by horizon."""
    t = stats.where(F.col("kind") == "target")
    return (t.groupBy(*keys, "target")
            .agg(F.array_sort(F.collect_list(F.struct("position", "mean", "scale"))).alias("_s"))
            .select(*keys, "target", F.transform("_s", lambda s: s["mean"]).alias("y_mean"),
                    F.transform("_s", lambda s: s["scale"]).alias("y_scale")))


def feature_scalers(stats: DataFrame, keys: Sequence[str] = ("area_code",)) -> DataFrame:
    """Per series and target: arrays of feature means and scales by position."""
    t = stats.where(F.col("kind") == "feature")
    return (t.groupBy(*keys, "target")
            .agg(F.array_sort(F.collect_list(F.struct("position", "mean", "scale"))).alias("_s"))
            .select(*keys, "target", F.transform("_s", lambda s: s["mean"]).alias("x_mean"),
                    F.transform("_s", lambda s: s["scale"]).alias("x_scale")))
