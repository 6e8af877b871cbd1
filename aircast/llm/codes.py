"""Compress vectors to short codes: each part of a vector is replaced by an entry of that part's codebook.

Codebooks are fitted on all vectors with metric trees.  Vectors are packed once
into blocks, and each part position of a block gets a tree of balls that keep the
sum and number of their points.  A round walks down the trees with the entries that
may still be nearest; once one is left, it takes the whole ball without a look at
its points.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.storage import written
from aircast.llm.vectors import EXACT, is_finite, squared_distances, whole

#: Vectors are turned into whole numbers of this many steps a unit.
STEPS = 4096
ROWS_PER_BLOCK = 4096
#: Balls with at most this many points are not divided.
LEAF = 48

TREE = pa.struct([(name, pa.binary()) for name in ("order", "points", "nodes", "total", "radius")])
TREE_SCHEMA = "array<struct<order binary, points binary, nodes binary, total binary, radius binary>>"
Batches = Iterator[pa.RecordBatch]


@dataclass
class Tree:
    """Balls around points.  The first node is the root; ``nodes`` has first point, end, and two children or -1."""

    order: np.ndarray
    points: np.ndarray
    nodes: np.ndarray
    total: np.ndarray
    radius: np.ndarray

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in TREE.names}

    @classmethod
    def unpacked(cls, row: dict[str, bytes], size: int) -> Tree:
        return cls(np.frombuffer(row["order"], np.int32),
                   np.frombuffer(row["points"], np.int32).reshape(-1, size).astype(np.int64),
                   np.frombuffer(row["nodes"], np.int32).reshape(-1, 4),
                   np.frombuffer(row["total"], np.int64).reshape(-1, size), np.frombuffer(row["radius"]))


def anchored(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about sqrt(n) anchors, each point going to its nearest one.

    Every new anchor is the point farthest from its own, and only takes
    points that are nearer to it; those close to their anchor need no look.
    """
    owner = np.zeros(len(points), np.int64)
    gap = ((points - points[0]) ** 2).sum(1)
    anchors = [0]
    while len(anchors) ** 2 < len(points) and gap.max() > 0:
        new = int(gap.argmax())
        between = ((points[anchors] - points[new]) ** 2).sum(1)
        near = np.flatnonzero(4 * gap > between[owner])
        own = ((points[near] - points[new]) ** 2).sum(1)
        taken = own < gap[near]
        owner[near[taken]], gap[near[taken]] = len(anchors), own[taken]
        anchors.append(new)
    return [group for group in (np.flatnonzero(owner == k) for k in range(len(anchors))) if len(group)]


def grow(points: np.ndarray) -> Tree:
    """The tree of balls over points, grown from the middle: anchors first, then balls around pairs and within anchors."""
    balls: list[tuple[np.ndarray, int, int]] = []  # points and children
    centre, radius = [], []

    def ball(own: np.ndarray, left: int = -1, right: int = -1) -> int:
        middle = points[own].sum(0) / len(own)
        balls.append((own, left, right))
        centre.append(middle)
        radius.append(np.sqrt(((points[own] - middle) ** 2).sum(1).max()))
        return len(balls) - 1

    def tree(own: np.ndarray) -> int:
        groups = anchored(points[own]) if len(own) > LEAF else []
        if len(groups) < 2:
            return ball(own)
        top = np.array([tree(own[g]) for g in groups])
        at, wide = np.array([centre[b] for b in top]), np.array([radius[b] for b in top])
        cost = np.sqrt(((at[:, None] - at) ** 2).sum(2)) + wide[:, None] + wide
        np.fill_diagonal(cost, np.inf)
        for _ in range(len(top) - 1):  # join the two balls that fit the smallest one around both
            i, j = np.unravel_index(cost.argmin(), cost.shape)
            top[i] = ball(np.concatenate([balls[top[i]][0], balls[top[j]][0]]), top[i], top[j])
            at[i], wide[i] = centre[top[i]], radius[top[i]]
            cost[j], cost[:, j] = np.inf, np.inf
            left = np.isfinite(cost[i])
            cost[i, left] = cost[left, i] = np.sqrt(((at[left] - at[i]) ** 2).sum(1)) + wide[left] + wide[i]
        return int(top[i])

    order, nodes, kept = [], [], []
    waiting, at = [(tree(np.arange(len(points))), -1, 0)], 0
    while waiting:  # number the balls so that each covers neighbouring points
        b, parent, side = waiting.pop()
        own, left, right = balls[b]
        if parent >= 0:
            nodes[parent][2 + side] = len(nodes)
        if left >= 0:
            waiting += [(right, len(nodes), 1), (left, len(nodes), 0)]
        nodes.append([at, at + len(own), -1, -1])
        kept.append(b)
        if left < 0:
            order.append(own)
            at += len(own)
    order = np.concatenate(order)
    total = np.array([points[balls[b][0]].sum(0) for b in kept])
    return Tree(order.astype(np.int32), points[order].astype(np.int32), np.array(nodes, np.int32), total,
                np.array([radius[b] for b in kept]))


def owners(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Nodes that together hold all points, each with the numbers of the entries that may be nearest to its points."""
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2))
    nodes, wanted = np.zeros(1, np.int64), np.ones((1, len(entries)), bool)
    while len(nodes):
        first, end, left, right = tree.nodes[nodes].T
        centre = tree.total[nodes] / (end - first)[:, None]
        gap = ((centre[:, None] - entries) ** 2).sum(2)
        best = np.where(wanted, gap, np.inf).argmin(1)
        least = gap[np.arange(len(nodes)), best][:, None]
        reach = 2 * tree.radius[nodes][:, None] * apart[best]
        lead = gap - least - reach  # by how much the best entry is closer to any point of the ball
        tied = (lead == 0) & (reach == 0) & (gap < EXACT) & (np.arange(len(entries)) > best[:, None])
        wanted &= ~((lead > 1e-6 * (1 + gap + least)) | tied)
        done = (wanted.sum(1) == 1) | (left < 0)
        for node, entry in zip(nodes[done], wanted[done]):
            yield int(node), np.flatnonzero(entry)
        nodes, wanted = np.concatenate([left[~done], right[~done]]), np.concatenate([wanted[~done]] * 2)


def assigned(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of every point, in the tree's order; ties go to the smaller number."""
    out = np.zeros(len(tree.points), np.int64)
    for node, near in owners(tree, entries):
        own = slice(*tree.nodes[node, :2])
        out[own] = near[0] if len(near) == 1 else near[squared_distances(tree.points[own], entries[near]).argmin(1)]
    return out


def _pack(size: int, parts: int, steps: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BLOCK):
                cut = batch.slice(at, ROWS_PER_BLOCK)
                points = whole(cut.column("vector"), size, steps).reshape(cut.num_rows, parts, -1)
                trees = [grow(points[:, p]).packed() for p in range(parts)]
                rows = pa.ListArray.from_arrays(pa.array([0, cut.num_rows], pa.int32()), cut.column("row"))
                yield pa.record_batch([rows, pa.array([trees], pa.list_(TREE))], names=["rows", "trees"])
    return run


def _sums(books: np.ndarray):
    """Component sums and number of the parts nearest to each entry, one set for each task."""
    parts, _, width = books.shape

    def run(batches: Batches) -> Batches:
        total, count = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for p, packed in enumerate(trees.as_py()):
                    tree = Tree.unpacked(packed, width)
                    for node, near in owners(tree, books[p]):
                        first, end = tree.nodes[node, :2]
                        if len(near) == 1:
                            total[p, near[0]] += tree.total[node]
                            count[p, near[0]] += end - first
                            continue
                        own = tree.points[first:end]
                        nearest = near[squared_distances(own, books[p][near]).argmin(1)]
                        np.add.at(total[p], nearest, own)
                        count[p] += np.bincount(nearest, minlength=books.shape[1])
        at = np.indices(books.shape).reshape(3, -1)
        yield pa.record_batch([*map(pa.array, at), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))],
                              names=["part", "entry", "position", "total", "n"])
    return run


def _encode(books: np.ndarray):
    parts, _, width = books.shape

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for rows, trees in zip(batch.column("rows"), batch.column("trees")):
                codes = np.zeros((len(rows), parts), np.uint8)
                error = np.zeros(len(rows), np.int64)
                for p, packed in enumerate(trees.as_py()):
                    tree = Tree.unpacked(packed, width)
                    nearest = assigned(tree, books[p])
                    codes[tree.order, p] = nearest
                    error[tree.order] += ((tree.points - books[p][nearest]) ** 2).sum(1)
                digits = codes.tobytes().hex()
                yield pa.record_batch([rows.values, pa.array([digits[i:i + 2 * parts] for i in
                                                              range(0, len(digits), 2 * parts)]), pa.array(error)],
                                      names=["row", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, size: int = 64,
                     steps: int = STEPS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Replace every vector by a ``code`` of two hex digits for each of its ``parts``.

    Components become whole numbers, ``floor(steps * x)``, so the result is
    exact and the same on every run.  The codebook of a part starts as that part of
    the vectors with the smallest ids.  Each round assigns every part to the nearest
    of up to 256 entries (ties: the smaller number) and moves each entry to the
    rounded-down mean of its parts; an unused one stays.

    Returns the other columns of ``vectors``, with ``code``, ``error`` (the squared
    distance between the vector and its code's entries) and ``codebooks_sha256``, a
    digest of all entries, in place of columns with these names.

    Vectors that are null, have another number of components than ``size``, or
    hold a null or non-finite one take no part.  Repeated rows each count.  Rows
    without an id get codes but never start an entry.  With fewer vectors than
    ``entries`` the codebooks are as short.
    """
    if size % parts or not 0 < entries <= 256:
        raise ValueError("size must be a multiple of parts, and codes have room for 1 to 256 entries")
    added = ("code", "error", "codebooks_sha256")
    others = [c for c in vectors.columns if c not in (vector_column, *added)]
    vector = F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.struct(*others).alias("row"), vector.alias("vector"))
            .where(is_finite(F.col("vector")) & (F.size("vector") == size)))
    start = (rows.where(F.col("row")[id_column].isNotNull()).orderBy(F.col("row")[id_column], "vector")
             .select("vector").limit(entries).collect())
    kind = rows.schema["row"].dataType
    result = f"row {kind.simpleString()}, code string, error long"
    if not start:
        return (vectors.sparkSession.createDataFrame([], result)
                .select("row.*", "code", "error", F.lit("").alias("codebooks_sha256")))
    books = whole(pa.array([r.vector for r in start]), size, steps).reshape(len(start), parts, -1).transpose(1, 0, 2)
    blocks = written(rows.mapInArrow(_pack(size, parts, steps), f"rows array<{kind.simpleString()}>, trees {TREE_SCHEMA}"),
                     "vector-trees")
    for _ in range(rounds):
        sums = (blocks.select("trees").mapInArrow(_sums(books), "part long, entry long, position long, total long, n long")
                .groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        moved = books.copy()
        for r in sums.where("n > 0").collect():  # one row for each component of each entry
            moved[r.part, r.entry, r.position] = r.total // r.n
        if (moved == books).all():
            break  # further rounds change nothing
        books = moved
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (blocks.mapInArrow(_encode(books), result)
            .select("row.*", "code", "error", F.lit(digest).alias("codebooks_sha256")))
