"""Intermediate tables and fixed-size membership maps shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.session import run_dir

#: Membership maps hold this many bits (16 MB) whatever the size of the data.
MAP_BITS = 1 << 27


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps then start from files every executor can reach, so a lost
    executor costs at most the tasks it was running.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership(df: DataFrame, key: Column, bits: int = MAP_BITS) -> np.ndarray:
    """A bit map of the hashed ``key`` values in ``df``, ``bits / 8`` bytes long.

    A set bit may belong to another key, so callers use the map only where
    an extra match costs time and never changes a result.  ``key`` is a
    long column; its cell is the value modulo ``bits``.
    """
    cell = F.pmod(key, F.lit(bits)) + 1  # bucket numbers and positions count from cell 1
    parts = (df.select(cell.alias("cell"))
             .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("map")))
    out = np.zeros(bits // 8, np.uint8)
    width = 4096
    for bucket, part in parts.toLocalIterator():
        out[(bucket - 1) * width:bucket * width] = np.frombuffer(bytes(part), np.uint8)
    return out


def is_member(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the uint64 or int64 ``keys`` have their bit set in a ``membership`` map."""
    cell = keys.astype(np.int64) & np.int64(8 * len(table) - 1)
    return (table[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
