"""Training, evaluation and explanation jobs on the archive panel.

The scaled matrix is built once per job and checkpointed before the
iterative or repeated passes that read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import os
import uuid

from aircast.operators import explain, models
from aircast.operators.evaluate import smape_term
from aircast.operators.features import TrainingSet, build_training_set
from aircast.plans.archive import archive_panel
from aircast.session import lasting_dir, materialize, run_dir
from aircast.sources.sinks import write_table

KEYS = ["area_code"]


def training_set(spark: SparkSession, root: str, reuse: bool = True) -> TrainingSet:
    """The archive panel's training set.

    With ``reuse`` the daily panel and the split rows are checkpointed once,
    so the feature windows and the raw export scan behind them run once per
    job however many outputs read them.  The panel is daily and far smaller
    than the hourly input, so this cut is cheap at any scale.
    """
    panel = archive_panel(spark, root)
    if reuse:
        panel = materialize(panel)
    return build_training_set(panel, KEYS, "date", reuse=materialize if reuse else None)


def store_features(ts: TrainingSet, path: str) -> None:
    """Store what serving needs of a training set: the scaler statistics and the ordered feature list."""
    write_table(ts.stats, os.path.join(path, "scalers"))
    names = [(t, i, n) for t, ns in ts.feature_names.items() for i, n in enumerate(ns)]
    write_table(ts.stats.sparkSession.createDataFrame(names, "target string, position int, feature string"),
                os.path.join(path, "features"))


def training_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The scaled feature matrix.

    Its scaler statistics, feature list, missing-row report and the areas too
    short to split are stored as ``scalers``, ``features``, ``dropped`` and ``too_short``.
    """
    out_dir = out_dir or run_dir(spark, "training-set")
    ts = training_set(spark, root)
    ts.stats.persist()
    store_features(ts, out_dir)
    write_table(ts.report, os.path.join(out_dir, "dropped"))
    write_table(ts.too_short, os.path.join(out_dir, "too_short"))
    return ts.matrix.select("area_code", "target", "date", "split", "features", "targets")


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return training_set(spark, root, reuse=False).report.select(
        "area_code", "target", "rows_before", "rows_after", "rows_dropped")


def scale_stats(spark: SparkSession, root: str) -> DataFrame:
    return training_set(spark, root).stats.select(
        "area_code", "target", "kind", F.col("position").cast("int"), "mean", "scale")


def inverse_scaled(spark: SparkSession, root: str) -> DataFrame:
    """Scaled targets mapped back to µg/m³ with the stored statistics."""
    ts = training_set(spark, root)
    long = ts.matrix.select("area_code", "target", "date",
                            F.posexplode("targets").alias("h0", "actual_scaled"))
    long = long.withColumn("horizon", (F.col("h0") + 1).cast("int")).drop("h0")
    out = models.unscale(long, ts.stats, KEYS, cols=("actual_scaled",))
    return out.select("area_code", "target", "date", "horizon", F.col("actual").alias("value"))


class LinearRun:
    """A pooled (or per-series) linear fit with its matrix and statistics, reused across reports."""

    def __init__(self, spark: SparkSession, root: str, per_series: bool = False):
        ts = training_set(spark, root)
        self.training = ts
        self.feature_names = ts.feature_names
        # The split rows are checkpointed inside the training set; the statistics
        # and weights derived from them are tiny, so caching them is enough.
        self.stats = ts.stats = ts.stats.persist()
        self.matrix = ts.matrix = materialize(ts.matrix)
        self.keys = ["area_code", "target"] if per_series else ["target"]
        self.weights = models.fit_linear(self.matrix, self.keys).persist()
        self.per_series = per_series

    def predictions(self, split: str | None = "test") -> DataFrame:
        rows = self.matrix.where(F.col("split") == split) if split else self.matrix
        pred = models.linear_predictions(rows, self.weights, self.keys, pooled=not self.per_series)
        return models.unscale(pred, self.stats, KEYS)

    def metrics(self) -> DataFrame:
        return models.test_metrics(self.predictions("test"), KEYS)


LINEAR_PARAMS = {"intercept": "true", "solver": "tsqr", "weights": "minimum-norm", "horizons": "3"}


def linear_eval(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The pooled least-squares forecaster's test scores; the model is stored and the run logged."""
    run = LinearRun(spark, root)
    save_linear_model(run, out_dir or run_dir(spark, "linear-model"))
    predictions = run.predictions("test")
    log_runs(run.training, predictions, "linear", {t: LINEAR_PARAMS for t in run.feature_names})
    return models.test_metrics(predictions, KEYS)


def per_series_linear(spark: SparkSession, root: str) -> DataFrame:
    return LinearRun(spark, root, per_series=True).metrics()


# --- explanation -----------------------------------------------------------------------------

def _train_rows(run: LinearRun) -> DataFrame:
    return run.matrix.where(F.col("split") == "train")


def coefficients(spark: SparkSession, root: str) -> DataFrame:
    run = LinearRun(spark, root)
    return explain.coefficient_ranking(run.weights, run.feature_names)


def permutation(spark: SparkSession, root: str) -> DataFrame:
    run = LinearRun(spark, root)
    return explain.permutation_importance(_train_rows(run), run.weights, run.feature_names)


def shapley(spark: SparkSession, root: str) -> DataFrame:
    run = LinearRun(spark, root)
    return explain.shapley_importance(_train_rows(run), run.weights, run.feature_names)


def ranking(spark: SparkSession, root: str) -> DataFrame:
    run = LinearRun(spark, root)
    rows = _train_rows(run)
    perm = explain.permutation_importance(rows, run.weights, run.feature_names)
    shap = explain.shapley_importance(rows, run.weights, run.feature_names)
    return explain.merge_rankings(perm, shap)


# --- persistence ---------------------------------------------------------------------------

def save_linear_model(run: LinearRun, path: str) -> None:
    """Store weights, scaler statistics and the ordered feature list of a fitted model."""
    write_table(run.weights, os.path.join(path, "weights"))
    store_features(run.training, path)


def load_linear_model(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {part: spark.read.parquet(os.path.join(path, part))
            for part in ("weights", "scalers", "features")}


def save_reload(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the test rows with the fitted model and with its stored copy; compare exactly."""
    out_dir = out_dir or run_dir(spark, "linear-model")
    run = LinearRun(spark, root)
    save_linear_model(run, out_dir)
    loaded = load_linear_model(spark, out_dir)
    test = run.matrix.where(F.col("split") == "test")
    before = models.unscale(models.linear_predictions(test, run.weights, run.keys), run.stats, KEYS)
    after = models.unscale(models.linear_predictions(test, loaded["weights"], run.keys),
                           loaded["scalers"], KEYS)
    k = ["area_code", "target", "date", "horizon"]
    return (before.select(*k, F.col("pred").alias("before"))
            .join(after.select(*k, F.col("pred").alias("after")), k)
            .withColumn("same", F.col("before") == F.col("after")))


RUN_COLUMNS = ["run_name", "model", "target", "params", "rmse", "smape", "n_features", "features"]


def log_runs(ts: TrainingSet, predictions: DataFrame, model: str, params: dict[str, dict[str, str]],
             table: str | None = None) -> DataFrame:
    """Append one record for each target to the run table and return them.

    ``predictions`` are unscaled test rows; their errors are pooled over areas
    and horizons.  All runs of a shared folder go to one table, which only grows.
    """
    spark = predictions.sparkSession
    table = table or lasting_dir(spark, "training_runs")
    execution = uuid.uuid4().hex
    err = F.col("pred") - F.col("actual")
    scores = (predictions.groupBy("target")
              .agg(F.sqrt(F.avg(err * err)).alias("rmse"),
                   F.avg(smape_term(F.col("actual"), F.col("pred"))).alias("smape")))
    meta = spark.createDataFrame(
        [(t, {k: str(v) for k, v in own.items()}, len(ts.feature_names[t]), ts.feature_names[t])
         for t, own in params.items()],
        "target string, params map<string,string>, n_features int, features array<string>")
    rows = scores.join(meta, "target").withColumns(
        {"run_name": F.concat(F.lit(f"{model}_"), F.col("target")), "model": F.lit(model),
         "execution_id": F.lit(execution), "logged_at": F.current_timestamp()})
    rows.select(*RUN_COLUMNS, "execution_id", "logged_at").write.mode("append").parquet(table)
    return spark.read.parquet(table).where(F.col("execution_id") == execution).select(*RUN_COLUMNS)


def run_log(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Train the linear models and return the records appended to the run table, one for each target."""
    run = LinearRun(spark, root)
    return log_runs(run.training, run.predictions("test"), "linear", {t: LINEAR_PARAMS for t in run.feature_names}, table)


# --- skill against persistence -------------------------------------------------------------

def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Skill of the pooled linear forecast over persistence on each area's test block.

    Persistence forecasts every horizon with the value observed on the issue
    day.  ``skill = 1 - MSE_model / MSE_persistence``: positive means the
    model beats carrying today's value forward; null when persistence is
    exact.
    """
    run = LinearRun(spark, root)
    pred = run.predictions("test")
    today = (run.training.rows.select("area_code", "target", "date", "x")
             .withColumn("persist", F.when(F.col("target") == "NO2", F.element_at("x", 1))
                         .otherwise(F.element_at("x", 2))).drop("x"))
    joined = pred.join(today, ["area_code", "target", "date"])
    e_model = F.col("pred") - F.col("actual")
    e_pers = F.col("persist") - F.col("actual")
    out = (joined.groupBy("area_code", "target", "horizon")
           .agg(F.count(F.lit(1)).alias("n"), F.avg(e_model * e_model).alias("mse_model"),
                F.avg(e_pers * e_pers).alias("mse_persistence")))
    return out.select("area_code", "target", F.col("horizon").cast("int"), "n",
                      F.sqrt("mse_model").alias("rmse_model"),
                      F.sqrt("mse_persistence").alias("rmse_persistence"),
                      (1 - F.try_divide(F.col("mse_model"), F.col("mse_persistence"))).alias("skill"))
