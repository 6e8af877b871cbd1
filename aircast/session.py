"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "aircast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the library assumes.

    ``master`` and ``shuffle_partitions`` are only for local runs; on a
    cluster leave them unset so the deployment decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Tables written by jobs (panels, model folders, run logs, upsert
    targets) live below it, and ``DataFrame.checkpoint`` uses it too.  Only
    in local mode, where one machine runs every task, an unset folder is
    replaced by a fresh temporary one; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # One machine runs every task in local mode, so its own disk is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="aircast-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one job's outputs."""
    return os.path.join(shared_dir(spark), "aircast", f"{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A folder that later calls find again, for tables that grow and streams that resume.

    With ``root``, each input folder gets its own.
    """
    shared_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    mark = f"-{zlib.crc32(root.rstrip('/').encode()):08x}" if root else ""
    return os.path.join(base, "aircast", f"{name}{mark}")


def table_path(root: str, name: str) -> str:
    """Location of a named input table below a data folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str):
    """Read one Parquet input table by name."""
    return spark.read.parquet(table_path(root, name))


def spread(df, min_partitions: int | None = None):
    """Repartition a scan that yields fewer partitions than the cluster has cores.

    A landed table stored as a few large row groups (for example one row
    per raw file) would otherwise be parsed by one or two tasks.  Large
    tables already scan as many splits and are returned unchanged, so the
    extra exchange only ever happens when the input is small.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def materialize(df):
    """Cut lineage before a DataFrame is reused by several jobs.

    Uses a reliable checkpoint in the shared folder when one is configured
    (it survives lost executors); otherwise caches, which falls back to
    recomputation from lineage.
    """
    sc = df.sparkSession.sparkContext
    if (sc.getCheckpointDir() or df.sparkSession.conf.get("spark.checkpoint.dir", None)
            or sc.master.startswith("local")):
        shared_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.persist()
