"""Result-table writers: overwrite, partition-scoped upserts and read-back.

Parquet has no transactions, so upserts stage the merged partitions in a
fresh folder first and only then overwrite the touched partitions of the
target (dynamic partition overwrite).  That step deletes old partitions
before it moves the new ones in, so a staged merge is marked as ready first
and the next merge finishes one that a crash left half done.  Replaying a
batch gives the same table because every merge is an order-independent
"latest wins" rule.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Overwrite a result table; CSV gets a header line and ISO dates."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True).option("dateFormat", "yyyy-MM-dd") \
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Headered comma-separated scan with an explicit schema."""
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def _located(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _located(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, pattern: str) -> bool:
    """Whether a path, or the first one that fits a pattern, is a folder."""
    fs, hpath = _located(spark, pattern)
    found = fs.globStatus(hpath)
    return bool(found) and found[0].isDirectory()


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, hpath = _located(spark, os.path.join(folder, name))
    fs.create(hpath, True).close()


def _staging_prefix(path: str) -> str:
    folder, name = os.path.split(path.rstrip("/"))
    return os.path.join(folder, f"_staging-{name}-")


def _replace_partitions(spark: SparkSession, path: str, staging: str, partition_col: str) -> None:
    """Overwrite the partitions that ``staging`` holds; large ones are split over several tasks by size."""
    (spark.read.parquet(staging).hint("rebalance", partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def finish_merges(spark: SparkSession, path: str, partition_col: str) -> int:
    """Apply merges of this table that were staged whole but may not have reached it; returns how many.

    Their staging folders belong to an earlier run, so they are marked as
    applied and left in place.
    """
    fs, pattern = _located(spark, _staging_prefix(path) + "*")
    waiting = [str(s.getPath()) for s in fs.globStatus(pattern) or []]
    waiting = [s for s in waiting if table_exists(spark, os.path.join(s, "_ready"))
               and not table_exists(spark, os.path.join(s, "_applied"))]
    for staging in waiting:
        _replace_partitions(spark, path, staging, partition_col)
        _mark(spark, staging, "_applied")
    return len(waiting)


def merge_partitions(spark: SparkSession, path: str, batch: DataFrame, partition_col: str,
                     merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a batch to a partitioned Parquet table, rewriting only touched partitions.

    ``merge`` turns the union of the stored rows of the touched partitions
    and the batch (told apart by a boolean ``_incoming`` column) into the
    new content of those partitions.  The result is
    staged in a fresh folder before the target's partitions are replaced,
    and the staging folder (created here) is removed afterwards.  One job at
    a time may merge into a table.
    """
    finish_merges(spark, path, partition_col)
    incoming = batch.withColumn("_incoming", F.lit(True))
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        touched = batch.select(partition_col).distinct()
        current = (stored.join(touched, partition_col, "left_semi")
                   .withColumn("_incoming", F.lit(False)))
        combined = current.unionByName(incoming.select(*current.columns))
    else:
        combined = incoming
    merged = merge(combined)
    if "_incoming" in merged.columns:
        merged = merged.drop("_incoming")
    staging = _staging_prefix(path) + uuid.uuid4().hex
    merged.write.parquet(staging)
    _mark(spark, staging, "_ready")
    _replace_partitions(spark, path, staging, partition_col)
    # The mark goes first: a folder that is only partly removed must not be applied again.
    for made in (os.path.join(staging, "_ready"), staging):
        fs, hpath = _located(spark, made)
        fs.delete(hpath, True)
    return spark.read.parquet(path)


def latest_wins(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: per key keep the whole row that is largest by ``order``."""
    def merge(df: DataFrame) -> DataFrame:
        rest = [c for c in df.columns if c not in keys and c != "_incoming"]
        pick = F.max_by(F.struct(*rest), F.struct(*order))
        return df.groupBy(*keys).agg(pick.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])
    return merge


def incoming_replaces(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: every key present in the batch is replaced by the batch's rows."""
    from pyspark.sql import Window

    def merge(df: DataFrame) -> DataFrame:
        w = Window.partitionBy(*keys)
        has_new = F.max(F.col("_incoming").cast("int")).over(w)
        return (df.withColumn("_has_new", has_new)
                .where(F.col("_incoming") | (F.col("_has_new") == 0))
                .drop("_has_new").dropDuplicates())
    return merge
