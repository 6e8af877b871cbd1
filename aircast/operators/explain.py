"""Feature rankings for fitted linear models.

Importances are computed from aggregates over the training rows, never by
scoring one row at a time on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.operators.linalg import dot


def feature_name(target: Column, names: Mapping[str, Sequence[str]], position: Column) -> Column:
    """Name of a 0-based feature position for the row's target."""
    expr = None
    for t, ns in names.items():
        arr = F.array(*[F.lit(n) for n in ns])
        branch = F.element_at(arr, position + 1)
        expr = F.when(target == t, branch) if expr is None else expr.when(target == t, branch)
    return expr


def coefficient_ranking(weights: DataFrame, names: Mapping[str, Sequence[str]],
                        horizon: int = 1, digits: int = 5) -> DataFrame:
    """Weights of one horizon rounded half to even, ranked by absolute size then name."""
    w = weights.where(F.col("horizon") == horizon).select(
        "target", F.posexplode("weights").alias("pos", "w"))
    w = w.select("target", feature_name(F.col("target"), names, F.col("pos")).alias("feature"),
                 F.bround("w", digits).alias("coefficient"))
    order = Window.partitionBy("target").orderBy(F.abs("coefficient").desc(), "feature")
    return w.withColumn("rank", F.row_number().over(order).cast("int"))


def shapley_importance(rows: DataFrame, weights: DataFrame,
                       names: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mean absolute exact Shapley value per feature of a linear model.

    For ``f(x) = b + w·x`` with independent features and background mean
    ``m``, feature j's Shapley value on a row is ``w_j (x_j - m_j)``; the
    mean over rows of the mean over horizons of its absolute value factors
    into ``mean_h |w_hj| * mean_r |x_rj - m_j|``.
    """
    long = rows.select("target", F.posexplode("features").alias("pos", "x"))
    means = long.groupBy("target", "pos").agg(F.avg("x").alias("m"))
    mad = (long.join(means, ["target", "pos"])
           .groupBy("target", "pos").agg(F.avg(F.abs(F.col("x") - F.col("m"))).alias("mad")))
    absw = (weights.select("target", "horizon", F.posexplode("weights").alias("pos", "w"))
            .groupBy("target", "pos").agg(F.avg(F.abs("w")).alias("aw")))
    return (mad.join(absw, ["target", "pos"])
            .select("target", feature_name(F.col("target"), names, F.col("pos")).alias("feature"),
                    (F.col("aw") * F.col("mad")).alias("importance")))


def permuted_pairs(rows: DataFrame, columns: Sequence[str], repeats: int = 10, seed: int = 2,
                   buckets: int = 16) -> DataFrame:
    """Each row with the features ``xp`` of another one, once for every repeat ``rep``.

    Each repeat draws a seeded random permutation without a global sort:
    rows are hashed into ``buckets`` groups and each row takes the feature
    vector of the next row in a hashed order within its group, so every
    row's partner is uniformly random among the other rows.  A task sorts the
    rows of a bucket, so choose about one bucket for each 200,000 rows of a
    target; another number draws another permutation.
    """
    reps = rows.select("target", "area_code", "date", "features", *columns,
                       F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("rep"))
    ident = [F.lit(seed), F.col("rep"), F.col("area_code"), F.col("date")]
    reps = reps.withColumns({"bucket": F.abs(F.xxhash64(*ident, F.lit("b"))) % buckets,
                             "okey": F.xxhash64(*ident, F.lit("o"))})
    w = Window.partitionBy("target", "rep", "bucket").orderBy("okey", "area_code", "date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    partner = F.coalesce(F.lead("features", 1).over(w), F.first("features").over(whole))
    return reps.withColumn("xp", partner).select("target", "rep", "features", "xp", *columns)


def permutation_importance(rows: DataFrame, weights: DataFrame,
                           names: Mapping[str, Sequence[str]], repeats: int = 10, seed: int = 2,
                           buckets: int = 16) -> DataFrame:
    """Mean fall in R² (mean over horizons) when one feature column is permuted.

    Rows are paired as in :func:`permuted_pairs`.  For a linear
    model the permuted error of feature j is ``e_h - w_hj (x'_j - x_j)``, so
    the permuted SSE of every feature follows from three sums per
    (repeat, feature, horizon), aggregated with partial aggregation.
    ``std`` is the population standard deviation over repeats.
    """
    wide_w = (weights.groupBy("target")
              .agg(F.array_sort(F.collect_list(F.struct("horizon", "intercept", "weights"))).alias("m")))
    scored = rows.join(F.broadcast(wide_w), "target").withColumn(
        "err", F.transform("m", lambda mh: F.element_at("targets", mh["horizon"])
                           - (mh["intercept"] + dot(F.col("features"), mh["weights"]))))
    # Total sum of squares and base SSE per target and horizon.
    per_h = scored.select("target", F.posexplode(F.arrays_zip("targets", "err")).alias("h", "te"))
    base = (per_h.groupBy("target", "h")
            .agg(F.var_pop("te.targets").alias("vy"), F.count(F.lit(1)).alias("n"),
                 F.sum(F.col("te.err") * F.col("te.err")).alias("sse"))
            .withColumn("sst", F.col("vy") * F.col("n")))
    paired = permuted_pairs(scored, ["err"], repeats, seed, buckets)
    sums = _pair_sums(paired)
    wl = weights.select("target", (F.col("horizon") - 1).alias("h"),
                        F.posexplode("weights").alias("pos", "w"))
    long = sums.select("target", "rep", "pos", "dd", F.posexplode(
        F.array(*[F.col(f"ed{h}") for h in range(3)])).alias("h", "ed"))
    joined = long.join(wl, ["target", "h", "pos"]).join(base, ["target", "h"])
    perm_sse = F.col("sse") - 2 * F.col("w") * F.col("ed") + F.col("w") * F.col("w") * F.col("dd")
    drop = (F.try_divide(perm_sse, F.col("sst")) - F.try_divide(F.col("sse"), F.col("sst")))
    per_rep = joined.groupBy("target", "rep", "pos").agg(F.avg(drop).alias("fall"))
    return (per_rep.groupBy("target", "pos")
            .agg(F.avg("fall").alias("importance"), F.stddev_pop("fall").alias("std"))
            .select("target", feature_name(F.col("target"), names, F.col("pos")).alias("feature"),
                    "importance", "std"))


def _pair_sums(paired: DataFrame) -> DataFrame:
    """Per (target, rep, feature): sum of d² and of e_h·d over rows, d = x' - x.

    Computed with NumPy inside each Arrow batch, so a task emits only
    ``4 * p`` numbers per target and repeat instead of one row per feature.
    """
    schema = ("target string, rep int, pos int, dd double, ed0 double, ed1 double, ed2 double")

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for (target, rep), g in pdf.groupby(["target", "rep"], sort=False):
                x = np.stack(g["features"].to_numpy())
                d = np.stack(g["xp"].to_numpy()) - x
                e = np.stack(g["err"].to_numpy())
                dd = (d * d).sum(axis=0)
                ed = e.T @ d
                for j in range(d.shape[1]):
                    out.append((target, int(rep), j, float(dd[j]),
                                *[float(ed[h, j]) if h < ed.shape[0] else 0.0 for h in range(3)]))
            yield pd.DataFrame(out, columns=["target", "rep", "pos", "dd", "ed0", "ed1", "ed2"])

    parts = paired.mapInPandas(run, schema)
    return (parts.groupBy("target", "rep", "pos")
            .agg(*[F.sum(c).alias(c) for c in ("dd", "ed0", "ed1", "ed2")]))


def merge_rankings(permutation: DataFrame | None, shapley: DataFrame | None) -> DataFrame:
    """One ranking from permutation and Shapley scores; Shapley decides when present."""
    if permutation is None and shapley is None:
        raise ValueError("give permutation scores, Shapley scores or both")
    if permutation is None:
        merged = shapley.select("target", "feature", F.lit(None).cast("double").alias("permutation"),
                                F.col("importance").alias("shapley"))
        key = F.col("shapley")
    elif shapley is None:
        merged = permutation.select("target", "feature", F.col("importance").alias("permutation"),
                                    F.lit(None).cast("double").alias("shapley"))
        key = F.col("permutation")
    else:
        merged = (permutation.select("target", "feature", F.col("importance").alias("permutation"))
                  .join(shapley.select("target", "feature", F.col("importance").alias("shapley")),
                        ["target", "feature"], "left"))
        key = F.col("shapley")
    order = Window.partitionBy("target").orderBy(key.desc_nulls_last(), "feature")
    return merged.withColumn("rank", F.row_number().over(order).cast("int"))
