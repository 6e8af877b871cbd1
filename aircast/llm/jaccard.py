"""Exact similarity join of documents on their word n-grams.

Two documents link when their sets of distinct word runs have a Jaccard
similarity of at least ``threshold``.  The join is exact and avoids comparing
all pairs by using relations between sets twice:

* **Between a set and the index.**  Sets are put in one global order, runs that
  many documents share last.  Similar sets must then have a run in common among
  the first ``n - ceil(threshold * n) + 1``, so only those are indexed.  An
  index list is ordered by set size and position in the set, and blocks of
  entries that cannot reach the needed overlap from there are skipped.
* **Between sets.**  Copies share one answer.  Near copies are first compared
  with some neighbours in the lists only, in two rounds.  A set that links to
  one with known answers takes over that set's component, and just the pairs of
  different components that share a list are compared after that.

Lists that very many documents share are split into blocks, and each pair of
blocks is compared on its own, so no task has to hold such a list.

No step can lose a link, and a group of thousands of near copies costs
comparisons in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.components import components
from aircast.llm.storage import is_member, membership, written
from aircast.llm.words import blocks, mix, shingles

#: A run met this often within single tasks counts as common and goes last in the order.
COMMON = 4
#: Runs a task gathers before it counts repeats among them.
COUNT_AT_ONCE = 1 << 22
#: Index entries a task holds at once, besides the rest of a list.
ENTRIES_AT_ONCE = 1 << 20
#: Lists of more entries than this are split into blocks of about this many.
LONG = 1 << 13
#: Orders in which neighbours are taken, so that near copies meet several others.
SHUFFLES = 4
#: How far apart neighbours may be when components that one group fell into are joined.
REACH = 16
#: Fewest cells of the per-document histogram that rules out most unlike pairs.
CELLS = 128
#: Runs a cell of a longer document's histogram holds at most on average.
RUNS_A_CELL = 4

Batches = Iterator[pa.RecordBatch]
#: Words of 64 bits that tell, for each of as many groups of runs, whether the set holds an odd number of them.
PARITY = ["odd_0", "odd_1", "odd_2", "odd_3"]
_ENTRY = ["run", "part", "id", "n", "position", *PARITY]
#: Parts an entry of a split list plays where all its pairs are compared; entries of other lists have 0.
ASKS, ANSWERS, ANSWERS_ALL = 1, 2, 3


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _histogram(own: np.ndarray) -> bytes:
    """How many of the runs fall in each cell, up to 255; the number of cells is a power of two and follows the set's size."""
    cells = max(CELLS, 1 << (len(own) // RUNS_A_CELL).bit_length())
    counts = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _difference(x: np.ndarray, y: np.ndarray) -> int:
    """At most the number of runs in one of two sets only, from their histograms."""
    x, y = x.astype(np.int64), y.astype(np.int64)
    cells = min(len(x), len(y))
    x, y = (np.minimum(v.reshape(-1, cells).sum(0), 255) for v in (x, y))
    return int(np.abs(x - y).sum())


def _parity(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, a row of ``PARITY`` words; ``flat`` holds the runs of all sets, ``sizes`` their numbers."""
    bits = 64 * len(PARITY)
    group = np.repeat(np.arange(len(sizes)) * bits, sizes) + (flat >> np.uint64(32)).astype(np.int64) % bits
    odd = np.bincount(group, minlength=len(sizes) * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, len(PARITY))


def _profiles(width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch.num_rows
            n, cells = np.zeros(rows, np.int64), [b""] * rows
            one, two = np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
            for block in blocks(batch.column(1)):
                for i, own in enumerate(shingles(block, width), block.first):
                    n[i], one[i], two[i] = len(own), own.sum(), mix(own ^ np.uint64(CELLS)).sum()
                    cells[i] = _histogram(own)
            yield pa.record_batch([batch.column(0), pa.array(n), _signed(one), _signed(two),
                                   pa.array(cells, pa.binary())], names=["id", "n", "one", "two", "cells"])
    return run


def _chosen_sets(batches: Batches, width: int, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and sets of the documents whose id is in the ``wanted`` map, block by block."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        keep = is_member(wanted, ids)
        if keep.any():
            ids, texts = ids[keep], batch.column(1).filter(pa.array(keep))
            for block in blocks(texts):
                yield ids[block.first:block.first + len(block)], shingles(block, width)


def _repeats(width: int, wanted) -> Callable[[Batches], Batches]:
    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        runs, counts = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.record_batch([_signed(runs[counts > 1]), pa.array(counts[counts > 1])], names=["run", "times"])

    def run(batches: Batches) -> Batches:
        gathered, size = [], 0
        for _, sets in _chosen_sets(batches, width, wanted.value):
            gathered += sets
            size += sum(map(len, sets))
            if size >= COUNT_AT_ONCE:
                yield counted(gathered)
                gathered, size = [], 0
        if gathered:
            yield counted(gathered)
    return run


def _prefixes(width: int, share: Fraction, wanted, common, long) -> Callable[[Batches], Batches]:
    """Index entries; ``part`` is 0, or from 1 the block of an entry whose run is among the ``long`` lists."""
    def part(runs: np.ndarray, ids: np.ndarray) -> np.ndarray:
        names, count = long.value
        out = np.zeros(len(runs), np.int32)
        if len(names):
            at = np.minimum(np.searchsorted(names, runs), len(names) - 1)
            hit = names[at] == runs
            out[hit] = 1 + mix(ids[hit].view(np.uint64) + runs[hit].view(np.uint64)) % count[at[hit]]
        return out

    def run(batches: Batches) -> Batches:
        for ids, sets in _chosen_sets(batches, width, wanted.value):
            flat = np.concatenate(sets)
            late = is_member(common.value, flat)
            sizes = np.array([len(x) for x in sets])
            lengths = np.where(sizes > 0, sizes + (-sizes * share.numerator) // share.denominator + 1, 0)
            parts, at = [], 0
            for n, length in zip(sizes, lengths):
                own, last = flat[at:at + n], late[at:at + n]
                first = own[~last][:length]
                parts += [first, own[last][:length - len(first)]]
                at += n
            total = int(lengths.sum())
            position = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            runs, owner = np.concatenate(parts).view(np.int64), np.repeat(ids, lengths)
            odd = np.repeat(_parity(flat, sizes), lengths, axis=0)
            yield pa.record_batch(
                [pa.array(runs), pa.array(part(runs, owner)), pa.array(owner),
                 pa.array(np.repeat(sizes, lengths).astype(np.int32)), pa.array(position.astype(np.int32)),
                 *(pa.array(odd[:, k].copy()) for k in range(len(PARITY)))], names=_ENTRY)
    return run


def _whole_lists(batches: Batches, *keys: str) -> Iterator[dict[str, np.ndarray]]:
    """Entries sorted by ``keys`` in portions of whole lists, with the number of each entry's ``list``."""
    def numbered(table: pa.Table) -> dict[str, np.ndarray]:
        e = {c: table[c].to_numpy() for c in table.column_names}
        new = np.zeros(len(table), bool)
        for k in keys:
            new[1:] |= e[k][1:] != e[k][:-1]
        return e | {"list": np.cumsum(new)}

    held, size, enough = [], 0, ENTRIES_AT_ONCE
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= enough:
            table = pa.Table.from_batches(held)
            e = numbered(table)
            last = int(np.searchsorted(e["list"], e["list"][-1]))
            if last:
                yield {c: v[:last] for c, v in e.items()}
            held, size = table.slice(last).to_batches(), size - last
            enough = max(ENTRIES_AT_ONCE, 2 * size)
    if size:
        yield numbered(pa.Table.from_batches(held))


def _lists(share: Fraction) -> Callable[[Batches], Batches]:
    """The index lists of two or more entries; then, without a size, pairs of neighbours in them."""
    def run(batches: Batches) -> Batches:
        for e in _whole_lists(batches, "run", "part"):
            keep = e["part"] > 0  # the rest of a split list is elsewhere
            same = e["list"][1:] == e["list"][:-1]
            keep[1:] |= same
            keep[:-1] |= same
            e = {c: v[keep] for c, v in e.items()}
            yield pa.record_batch([pa.array(e[c]) for c in _ENTRY], names=_ENTRY)
            pairs = _neighbours(e, share, SHUFFLES, 1)
            nothing = pa.nulls(pairs.num_rows, pa.int32())
            yield pa.record_batch([pairs.column("b"), nothing, pairs.column("a"), nothing, nothing,
                                   *[pa.nulls(pairs.num_rows, pa.int64())] * len(PARITY)], names=_ENTRY)
    return run


def _reachable(e: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, share: Fraction) -> np.ndarray:
    """Whether two sets can still link if the list of entries ``a`` and ``b`` is the first that they share.

    Nothing before their positions is then in both sets.  A pair that fails
    here but shares an earlier list is judged there.  Wherever one set has an odd
    number of a group's runs and the other an even one, at least one run is in
    only one of them, and similar sets have few such runs.
    """
    n, m = e["n"][a].astype(np.int64), e["n"][b].astype(np.int64)
    most = np.minimum(n - e["position"][a], m - e["position"][b])
    apart = sum(np.bitwise_count((e[k][a] ^ e[k][b]).view(np.uint64)).astype(np.int64) for k in PARITY)
    both = share.numerator + share.denominator
    return (most * both >= share.numerator * (n + m)) & (apart * both <= (share.denominator - share.numerator) * (n + m))


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0) if len(a) else np.zeros((0, 2), np.int64)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.record_batch([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def _neighbours(e: dict[str, np.ndarray], share: Fraction, orders: int, reach: int) -> pa.RecordBatch:
    """Pairs of entries up to ``reach`` places apart in a list, as it is ordered and in one of ``orders`` others.

    Where components are known, only pairs of different ones are returned.
    """
    shuffle = mix(e["run"].view(np.uint64) % np.uint64(orders))
    order = np.lexsort((mix(e["id"].view(np.uint64) + shuffle), e["list"]))
    left, right = [], []
    for k in range(1, reach + 1):
        a = np.flatnonzero(e["list"][k:] == e["list"][:-k])
        left += [a, order[a]]
        right += [a + k, order[a + k]]
    a, b = np.concatenate(left), np.concatenate(right)
    near = _reachable(e, a, b, share)
    if "root" in e:
        near &= e["root"][a] != e["root"][b]
    return _pairs(e["id"][a[near]], e["id"][b[near]])


def _apart(share: Fraction) -> Callable[[Batches], Batches]:
    """Pairs of near entries of one list whose documents are in different components."""
    def run(batches: Batches) -> Batches:
        for e in _whole_lists(batches, "run", "part"):
            yield _neighbours(e, share, 1 << 32, REACH)
    return run


def _block_pairs(labelled: DataFrame, block: int) -> DataFrame:
    """Entries with lists of more than ``block`` split so that every pair to compare is in one of the new lists.

    A pair of different components has a side outside the list's largest one.
    Blocks of those entries ask, blocks of all entries answer, and each pair of
    blocks is a list of its own.  Lists that one component has are left out.
    """
    split = labelled.where("part > 0")
    sizes = (split.groupBy("run", "root").agg(F.count("*").alias("size"))
             .groupBy("run").agg(F.sum("size").alias("all"), F.max(F.struct("size", "root")).alias("largest"))
             .where("all > largest.size")
             .select("run", F.col("largest.root").alias("top"), F.ceil(F.col("all") / block).alias("answering"),
                     F.ceil((F.col("all") - F.col("largest.size")) / block).alias("asking")))
    own = lambda count: F.pmod(F.xxhash64("id", "run"), F.col(count))
    role = lambda part, i, j: F.struct(F.lit(part).alias("part"), i.alias("i"), j.alias("j"))
    outside = F.col("root") != F.col("top")
    asks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("answering") - 1), lambda j: role(ASKS, own("asking"), j))
    answers = F.transform(F.sequence(F.lit(0).cast("long"), F.col("asking") - 1), lambda i: F.struct(
        F.when(outside, ANSWERS).otherwise(ANSWERS_ALL).alias("part"), i.alias("i"), own("answering").alias("j")))
    pieces = (split.join(F.broadcast(sizes), "run")
              .withColumn("role", F.explode(F.when(outside, F.concat(asks, answers)).otherwise(answers)))
              .select(F.xxhash64("run", "role.i", "role.j").alias("run"), F.col("role.part").alias("part"),
                      "id", "n", "position", *PARITY, "root"))
    return labelled.where("part = 0").unionByName(pieces)


def _across(share: Fraction) -> Callable[[Batches], Batches]:
    """All pairs of entries of one list whose documents are in different components."""
    def run(batches: Batches) -> Batches:
        left, right, size = [], [], 0
        for e in _whole_lists(batches, "run"):
            starts = np.flatnonzero(np.diff(e["list"], prepend=-1))
            for s, t in zip(starts, np.append(starts[1:], len(e["list"]))):
                root, n, part, ids = e["root"][s:t], e["n"][s:t].astype(np.int64), e["part"][s:t], e["id"][s:t]
                if (root == root[0]).all():
                    continue  # one component has the whole list: its answers are known
                if part[0] == 0:
                    # Every pair has a side outside the largest component.
                    names, own = np.unique(root, return_inverse=True)
                    asks = own != np.bincount(own).argmax()
                    answers, always = np.ones(len(own), bool), ~asks
                else:
                    asks, always = part == ASKS, part == ANSWERS_ALL
                    answers = ~asks
                for k in np.flatnonzero(asks):
                    low = np.searchsorted(n, -(-n[k] * share.numerator // share.denominator))
                    high = np.searchsorted(n, n[k] * share.denominator // share.numerator, "right")
                    near = slice(low, high)
                    other = low + np.flatnonzero(answers[near] & (root[near] != root[k])
                                                 & (always[near] | (ids[near] > ids[k])))
                    other = other[_reachable(e, np.full(len(other), s + k), s + other, share)]
                    left.append(np.full(len(other), ids[k]))
                    right.append(ids[other])
                    size += len(other)
                    if size > COUNT_AT_ONCE:
                        yield _pairs(np.concatenate(left), np.concatenate(right))
                        left, right, size = [], [], 0
        if left:
            yield _pairs(np.concatenate(left), np.concatenate(right))
    return run


def _near(share: Fraction) -> Callable[[Batches], Batches]:
    """Keep pairs whose histograms differ by no more than two similar sets can."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            apart = np.fromiter((_difference(np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8))
                                 for x, y in zip(batch.column("cells_a"), batch.column("cells_b"))),
                                np.int64, batch.num_rows)
            keep = apart * (share.denominator + share.numerator) <= total * (share.denominator - share.numerator)
            yield pa.record_batch([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(keep))
    return run


def _sets(width: int, wanted) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for ids, sets in _chosen_sets(batches, width, wanted.value):
            yield pa.record_batch([pa.array(ids), pa.array([x.tobytes() for x in sets], pa.binary())],
                                  names=["id", "runs"])
    return run


def _linked(share: Fraction) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("runs_a"), batch.column("runs_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared * share.denominator >= share.numerator * (len(both) - shared))
            yield pa.record_batch([batch.column("a"), batch.column("b")],
                                  names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def similar_documents(docs: DataFrame, threshold: float = 0.75, width: int = 5,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest id reachable over links, its own included.
    Words are runs of characters other than ASCII white space, A-Z read as a-z.
    A text with fewer than ``width`` words has its whole sequence as its one
    run.  Null, empty and blank texts have no runs and link with nothing.  Ids
    are whole numbers; rows that repeat an id count as one document with either
    text, and a row without an id links with nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    share = Fraction(str(threshold))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    send = spark.sparkContext.broadcast

    profile = written(texts.mapInArrow(_profiles(width), "id long, n long, one long, two long, cells binary"),
                      "set-profiles")
    filled = profile.where("n > 0 and id is not null")
    classes = written(filled.groupBy("n", "one", "two").agg(F.min(F.struct("id", "cells")).alias("first"))
                      .select("n", "one", "two", "first.*"), "set-classes")
    known = texts.where("id is not null and text is not null")
    wanted = send(membership(classes, F.col("id")))

    repeats = known.mapInArrow(_repeats(width, wanted), "run long, times long")
    repeats = written(repeats.groupBy("run").agg(F.sum("times").alias("times")).where(F.col("times") >= COMMON),
                      "common-runs")
    common = send(membership(repeats, F.col("run")))
    split = repeats.where(F.col("times") > LONG).orderBy("run").toPandas()
    long = send((split["run"].to_numpy(np.int64), -(-split["times"].to_numpy(np.int64) // LONG).astype(np.uint64)))
    entry = ", ".join(["run long, part int, id long, n int, position int", *(f"{k} long" for k in PARITY)])
    order = ["n", "position", "id"]
    index = written(known.mapInArrow(_prefixes(width, share, wanted, common, long), entry)
                    .repartition("run", "part").sortWithinPartitions("run", "part", *order)
                    .mapInArrow(_lists(share), entry), "set-index")
    lists = index.where("n is not null")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                            F.col("cells").alias(f"cells_{side}")), side)
        near = written(pairs.mapInArrow(_near(share), "a long, b long"), "set-pairs")
        asked = send(membership(near.select(F.explode(F.array("a", "b")).alias("id")), F.col("id")))
        sets = known.mapInArrow(_sets(width, asked), "id long, runs binary")
        for side in ("a", "b"):
            near = near.join(sets.select(F.col("id").alias(side), F.col("runs").alias(f"runs_{side}")), side)
        return written(near.mapInArrow(_linked(share), "a long, b long"), "set-links")

    links = confirmed(index.where("n is null").select(F.col("id").alias("a"), F.col("run").alias("b")).distinct())
    for step in ("neighbours", "all"):
        roots = components(links)
        labelled = (lists.join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .select(*_ENTRY, F.coalesce("root", "id").alias("root")))
        if step == "neighbours":
            pairs = (labelled.repartition("run", "part").sortWithinPartitions("run", "part", *order)
                     .mapInArrow(_apart(share), "a long, b long"))
        else:
            pairs = (_block_pairs(labelled, LONG).repartition("run").sortWithinPartitions("run", *order)
                     .mapInArrow(_across(share), "a long, b long"))
        links = links.unionByName(confirmed(pairs.distinct()))
    roots = components(links)

    groups = (classes.join(roots, F.col("id") == F.col("node"), "left")
              .select("n", "one", "two", F.coalesce("root", "id").alias("component")))
    return (profile.join(groups, ["n", "one", "two"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component", "id")).alias("component_id")))
