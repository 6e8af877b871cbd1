"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, width: float = 1 / 64) -> DataFrame:
    """The median of each group as a column ``median``; for an even number, the mean of the middle two.

    Values are first counted in cells of ``width``.  Only the cells that hold
    the middle of their group are then counted value by value, so no task
    gathers a large group.  Null values are left out.
    """
    keys = list(keys)
    cells = df.where(F.col(value).isNotNull()).withColumn("_cell", F.floor(F.col(value) / width))
    upto = Window.partitionBy(*keys).orderBy("_cell")
    counts = (cells.groupBy(*keys, "_cell").agg(F.count("*").alias("_n"))
              .select(*keys, "_cell", (F.sum("_n").over(upto) - F.col("_n")).alias("_before"), "_n",
                      F.sum("_n").over(Window.partitionBy(*keys)).alias("_all")))
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)  # places of the middle values, from 0

    def holds(place):
        return (F.col("_before") <= place) & (place < F.col("_before") + F.col("_n"))
    middle = counts.where(holds(low) | holds(high)).drop("_n")
    ordered = Window.partitionBy(*keys, "_cell").orderBy(value)
    ranked = (cells.join(middle, [*keys, "_cell"]).groupBy(*keys, "_cell", value, "_before", "_all").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.col("_before") + F.sum("_n").over(ordered) - F.col("_n")))
    return (ranked.groupBy(*keys)
            .agg(((F.max(F.when(holds(low), F.col(value))) + F.max(F.when(holds(high), F.col(value)))) / 2).alias("median")))
