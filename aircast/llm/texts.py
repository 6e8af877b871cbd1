"""Columns computed from whole texts by NumPy code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType


def with_text_columns(docs: DataFrame, text_column: str, added: dict[str, DataType],
                      make: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add columns that ``make`` computes from a batch of texts; all rows and other columns stay.

    Columns of ``docs`` with the names of new ones are replaced.  The texts
    that ``make`` gets may hold nulls.
    """
    docs = docs.drop(*added)
    place = docs.columns.index(text_column)
    names = [*docs.columns, *added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *make(batch.column(place))], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema, *(StructField(k, v) for k, v in added.items())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, seed: int, id_column: str,
                    text_column: str) -> DataFrame:
    """Texts of up to ``rows`` labelled documents with their ``quality``, 0 or 1, and the hash that picked them."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column), F.col("quality").cast("int").alias("_quality"),
                      F.xxhash64(id_column, F.lit(seed)).alias("_pick"))
              .distinct().orderBy("_pick", id_column, "_quality").limit(rows))
    return (docs.select(id_column, text_column).join(F.broadcast(chosen), id_column)
            .select(F.col("_pick").alias("pick"), F.col("_quality").alias("quality"), F.col(text_column).alias("text")))
