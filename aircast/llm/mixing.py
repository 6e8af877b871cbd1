"""Mix overlapping sources to target weights.

Documents are grouped by the set of sources they belong to, which leaves a
small network: groups supply words, sources want them, and a word costs more
each time it repeats.  The cheapest flow says how many words each group gives.
Within a group, documents are taken in the order of a seeded hash until that
number is met, so reruns agree and no document is sorted or moved.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.llm.storage import written

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the documents, and the most often a word may appear.
BUDGET = 1.5
REPEATS = 2
SEED = 61

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Split ``total`` by weight, none getting over ``repeats`` times its size; the excess goes to the others."""
    out, open_, left = [0.0] * len(sizes), list(range(len(sizes))), total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= repeats * sizes[i]]
        if not full:
            for i in open_:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = float(repeats * sizes[i])
            left -= out[i]
        open_ = [i for i in open_ if i not in full]
    return out


def cheapest_flow(supply: Sequence[int], wanted: Sequence[int], members: Sequence[Sequence[int]],
                  repeats: int) -> list[int]:
    """Words that each group gives so that sources come as near to ``wanted`` as they can at the least cost.

    Group g may give its ``supply`` to any source in ``members[g]``, up to
    ``repeats`` times over; the k-th time costs k - 1 a word.  Flow is sent
    along cheapest paths, which may take words of one source back for another.
    """
    groups, start, end = len(supply), 0, 1
    arcs: list[list[int]] = []  # to, capacity, cost; each followed by its reverse
    at: list[list[int]] = [[] for _ in range(2 + groups + len(wanted))]

    def arc(a: int, b: int, capacity: int, cost: int) -> None:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            at[x].append(len(arcs))
            arcs.append([y, c, w])

    for g, size in enumerate(supply):
        for k in range(repeats):
            arc(start, 2 + g, size, k)
        for s in members[g]:
            arc(2 + g, 2 + groups + s, repeats * size, 0)
    for s, words in enumerate(wanted):
        arc(2 + groups + s, end, words, 0)
    while True:
        cost, via, queue = {start: 0}, {}, [start]
        for node in queue:  # grows while paths get cheaper
            for i in at[node]:
                to, capacity, price = arcs[i]
                if capacity > 0 and cost[node] + price < cost.get(to, 1 << 60):
                    cost[to], via[to] = cost[node] + price, i
                    queue.append(to)
        if end not in cost:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= amount
            arcs[i ^ 1][1] += amount
    return [sum(arcs[i][1] for i in at[2 + g] if arcs[i][0] == start) for g in range(groups)]


def mix_sources(docs: DataFrame, sources: Column, id_column: str = "doc_id", text_column: str = "text",
                weights: Callable[[int], float] = lambda i: WEIGHTS[i % len(WEIGHTS)],
                budget: float = BUDGET, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """Add what the mix takes of each document, keeping every row and column of ``docs``.

    ``sources`` is an array of the sources a document belongs to; null stands
    for a source of its own, and an empty or null array for none.  Sources are
    ordered by code point, null last, and the i-th weighs ``weights(i)``.  New
    columns: ``size`` (words in the whole text, 0 for null), ``sources``,
    ``source_size`` and ``target`` (words in and wanted from its sources, in all)
    and ``taken`` (words the mix takes, repeats counted).  ``taken`` is a
    multiple of ``size`` but for one document a group, of which a part may
    complete the quota.  Rows that repeat an id get the same multiple.  Columns
    of ``docs`` that have these names are replaced.
    """
    group = F.to_json(F.array_sort(F.array_distinct(sources)))
    docs = docs.withColumns({"_group": group, "_order": F.xxhash64(F.col(id_column), F.lit(seed))})
    docs = docs.drop("size", "sources", "source_size", "target", "taken").withColumn("size", word_count(F.col(text_column)))
    sizes = written(docs.select("_group", "_order", "size"), "document-sizes")
    rows = sizes.groupBy("_group").agg(F.sum("size").alias("size")).orderBy("_group").collect()
    names = [json.loads(r["_group"]) if r["_group"] else [] for r in rows]
    known = sorted({s for own in names for s in own}, key=lambda s: (s is None, s or ""))
    members = [[known.index(s) for s in own] for own in names]
    held = [sum(r["size"] for r, own in zip(rows, members) if i in own) for i in range(len(known))]
    wanted = share_out(held, [weights(i) for i in range(len(known))], budget * sum(r["size"] for r in rows), repeats)
    given = cheapest_flow([r["size"] for r in rows], [round(x) for x in wanted], members, repeats)

    spark = docs.sparkSession
    plan = spark.createDataFrame(
        [(r["_group"], [known[i] for i in own], sum(held[i] for i in own), float(sum(wanted[i] for i in own)),
          words // r["size"] if r["size"] else 0, words % r["size"] if r["size"] else 0)
         for r, own, words in zip(rows, members, given)],
        "_group string, sources array<string>, source_size long, target double, _times long, _rest long")
    # Where in the hash order the rest of each group runs out: first by coarse steps of it, then by document.
    step = F.shiftright("_order", 52)
    steps = sizes.groupBy("_group", step.alias("_step")).agg(F.sum("size").alias("_size"))
    so_far = F.sum("_size").over(Window.partitionBy("_group").orderBy("_step"))
    last = (steps.withColumn("_after", so_far).join(F.broadcast(plan.select("_group", "_rest")), "_group")
            .where("_after > _rest and _after - _size <= _rest")
            .select("_group", "_step", (F.col("_rest") - F.col("_after") + F.col("_size")).alias("_left")))
    inner = sizes.withColumn("_step", step).join(last, ["_group", "_step"])
    so_far = F.sum("size").over(Window.partitionBy("_group").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0))
    cut = (inner.withColumn("_after", so_far).where("_after > _left and _after - size <= _left")
           .select("_group", F.col("_order").alias("_cut"), (F.col("_left") - F.col("_after") + F.col("size")).alias("_part")))
    # The driver has solved for these groups, so one row for each is small enough for every task.
    plan = written(plan.join(cut, plan["_group"].eqNullSafe(cut["_group"]), "left").drop(cut["_group"]), "mix-plan")
    rest = (F.when(F.col("_order") < F.col("_cut"), F.col("size"))
            .when(F.col("_order") == F.col("_cut"), F.least("size", "_part")).otherwise(0))
    docs = docs.withColumnRenamed("_group", "_own")
    return (docs.join(F.broadcast(plan), F.col("_own").eqNullSafe(F.col("_group")))
            .withColumn("taken", F.col("_times") * F.col("size") + rest)
            .drop("_own", "_group", "_order", "_times", "_rest", "_cut", "_part"))
