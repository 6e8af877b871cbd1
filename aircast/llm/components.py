"""Connected components of a link table of any size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import written

#: Links a task contracts at once; this bounds its memory.
AT_ONCE = 1 << 18


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links by one from each node to the smallest that it reaches over links read at the same time."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    def found() -> pa.RecordBatch:
        nodes = [x for x in parent if top(x) != x]
        return pa.record_batch([pa.array(nodes, pa.int64()), pa.array([top(x) for x in nodes], pa.int64())],
                               names=["node", "root"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            parent[max(a, b)] = min(a, b)
        if len(parent) >= 2 * AT_ONCE + 20_000:  # the nodes of so many links, and a batch
            yield found()
            parent.clear()
    yield found()


def _closer(links: DataFrame) -> DataFrame:
    """One round: nodes above a node, then those below it, are linked to its smallest neighbour instead.

    The smallest neighbours are partly found before the exchange, and joins
    read a node's links as a stream, so a node may have any number of them.
    """
    both = links.union(links.select("root", "node"))
    least = both.groupBy("node").agg(F.min("root").alias("low")).where("low < node")
    links = (links.join(least.withColumnRenamed("node", "root"), "root", "left")
             .select("node", F.coalesce("low", "root").alias("root")))
    least = links.groupBy("node").agg(F.min("root").alias("low"))
    ends = F.when(F.col("root") == F.col("low"), F.array("node")).otherwise(F.array("node", "root"))
    return links.join(least, "node").select(F.explode(ends).alias("node"), F.col("low").alias("root")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none."""
    ends = links.select("node", F.lit(1).alias("up")).union(links.select("root", F.lit(0)))
    return (ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
            .where("ups > 1 or (ups = 1 and least = 0)").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the long pairs ``links`` that is not its component's smallest.

    The number of tasks follows the number of links.  What one task can hold
    is settled at once.  Beyond that, rounds go on until every node is linked to its
    component's smallest.  The table of links doesn't grow, and the number of
    rounds follows the logarithm of the longest chain.
    """
    tasks = -(-links.count() // AT_ONCE)
    if tasks > 1:
        links = written(links.mapInArrow(_contract, "node long, root long").distinct(), "components")
        while (tasks := -(-links.count() // AT_ONCE)) > 1 and not _settled(links):
            links = written(_closer(links).mapInArrow(_contract, "node long, root long").distinct(), "components")
    return links if tasks > 1 else written(links.coalesce(1).mapInArrow(_contract, "node long, root long"), "components")
