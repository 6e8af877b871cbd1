"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is scaled to length one and turned by a random rotation; the code
keeps only the sign of each coordinate, and one number says how well those
signs point along the vector.  From a code and a query follow an estimate of
their cosine and a bound on its error.  Only vectors that may be among the
nearest by that bound are compared in full.

Queries and vectors meet in a grid of bounded parts.  A part reranks what its
bounds leave open, so all that leaves it is the nearest few of each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.llm.storage import written

#: Bits of a code.  Vectors with fewer numbers are spread over as many, which narrows the error.
CODE_BITS = 512
#: Numbers in the vectors that one task compares with each other, on either side (8 MB).
NUMBERS_PER_PART = 1 << 20
#: Queries and codes compared at once within a task, and pairs reranked at once.
QUERIES_AT_ONCE = 512
CODES_AT_ONCE = 8192
PAIRS_AT_ONCE = 1 << 15
#: Width of the error bound in standard deviations: higher loses fewer neighbours and compares more.
BOUND = 2.0
SEED = 43

Batches = Iterator[pa.RecordBatch]


def rotation(size: int, seed: int = SEED) -> np.ndarray:
    """Turns vectors of ``size`` numbers into a random direction of a space with one dimension a code bit."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(max(size, CODE_BITS), size)))
    return (q * np.sign(np.diag(r))).T


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, and how far along its vector each code points (up to 1)."""
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turn.shape[1])


def estimate(queries: np.ndarray, bits: np.ndarray, along: np.ndarray, turn: np.ndarray,
             bound: float = BOUND) -> tuple[np.ndarray, np.ndarray]:
    """Cosine of each unit query (row) with each coded vector (column), and the error to allow for in a column."""
    size = turn.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    inner = (queries @ turn).astype(np.float32) @ signs.T / np.sqrt(size)
    error = bound * np.sqrt(np.maximum(1 - along ** 2, 0)) / (along * np.sqrt(size - 1))
    return inner / along, error + 1e-5


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(1, keepdims=True))


def _with_codes(batches: Batches) -> Batches:
    """Add each vector's code and how far along the vector it points."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        bits, along = np.empty(len(sizes), object), np.ones(len(sizes))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for at in range(0, len(own), CODES_AT_ONCE):
                rows = own[at:at + CODES_AT_ONCE]
                packed, along[rows] = encode(_unit(_matrix(batch.column("vector").take(pa.array(rows)), size)), rotation(size))
                bits[rows] = [x.tobytes() for x in packed]
        yield pa.record_batch([*batch.columns, pa.array(bits, pa.binary()), pa.array(along)],
                              names=[*batch.schema.names, "bits", "along"])


def best_of(queries: np.ndarray, units: np.ndarray, ids: np.ndarray, bits: np.ndarray, along: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each unit query: query row, id and cosine, nearest first and ties to the smaller id.

    A code is passed over if even the most that its estimate allows falls short of the k-th best cosine so far.
    """
    turn = rotation(units.shape[1])
    row, found, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    cut = np.full(len(queries), -np.inf)
    for at in range(0, len(ids), CODES_AT_ONCE):
        part = slice(at, at + CODES_AT_ONCE)
        cosine, error = estimate(queries, bits[part], along[part], turn)
        own = units[part]
        few = min(k, len(own))
        likely = np.argpartition(cosine, len(own) - few, axis=1)[:, len(own) - few:]
        if few == k:
            cut = np.maximum(cut, np.einsum("qd,qkd->qk", queries, own[likely]).min(1))
        open_ = cosine + error >= cut[:, None]
        np.put_along_axis(open_, likely, True, axis=1)
        q, c = np.nonzero(open_)
        exact = [(queries[q[i:i + PAIRS_AT_ONCE]] * own[c[i:i + PAIRS_AT_ONCE]]).sum(1) for i in range(0, len(q), PAIRS_AT_ONCE)]
        row, found = np.concatenate([row, q]), np.concatenate([found, ids[part][c]])
        score = np.clip(np.concatenate([score, *exact]), -1, 1)
        order = np.lexsort((found, -score, row))
        row, found, score = row[order], found[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        row, found, score = (x[place < k] for x in (row, found, score))
        last = place[place < k] == k - 1
        cut[row[last]] = score[last]
    return row, found, score


def _nearest_in_part(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(queries: pa.Table, codes: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(codes):
            size = codes.column("size")[0].as_py()
            asked, units = (_unit(_matrix(t.column("vector").combine_chunks(), size)) for t in (queries, codes))
            bits = np.frombuffer(b"".join(codes.column("bits").to_pylist()), np.uint8).reshape(len(codes), -1)
            ids, along, names = (t.column(c).to_numpy() for t, c in ((codes, "class"), (codes, "along"), (queries, "class")))
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                row, found, score = best_of(asked[at:at + QUERIES_AT_ONCE], units, ids, bits, along, k)
                out.append(pa.table({"query": names[at + row], "class": found, "score": score}))
        return pa.concat_tables(out) if out else pa.schema(
            [("query", pa.int64()), ("class", pa.int64()), ("score", pa.float64())]).empty_table()
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    cosine of the two original vectors in double precision.  Ties go to the
    smaller id.  With fewer other rows, all are returned.  Vectors that are
    null, all zero, or hold a null or non-finite number take no part, nor do
    rows without an id, and only vectors of equal dimension are compared.
    Equal vectors are searched once; rows that repeat an id count as one.
    """
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & _usable(F.col("vector")))
            .select("id", "asks", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector")))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's nearest.
    rows = written(rows.groupBy("id").agg(F.max(F.struct("asks", "vector")).alias("r")).select("id", "r.*"), "vectors")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = written(rows.select("id", "vector").withColumn("place", place).where(F.col("place") <= k + 1)
                      .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
                      .select(F.col("members")[0].alias("class"), F.size("vector").alias("size"), "vector", "members")
                      .mapInArrow(_with_codes, "class long, size int, vector array<double>, members array<long>, "
                                               "bits binary, along double"), "vector-classes")
    asked = written(rows.where("asks").join(classes.select("vector", "class", "size"), "vector")
                    .select("id", "class", "size", "vector"), "queries")
    queries = asked.select("class", "size", "vector").dropDuplicates(["class"])

    def parts(df: DataFrame) -> int:
        return -(-(df.agg(F.sum("size")).first()[0] or 1) // NUMBERS_PER_PART)
    # Every part of the queries meets every part of the vectors once, each pair of parts in a group of its own.
    across, down = parts(queries), parts(classes)

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("class"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))
    grid = ["size", "across", "down"]
    found = written(dealt(queries, "across", across, "down", down).groupBy(*grid)
                    .cogroup(dealt(classes.drop("members"), "down", down, "across", across).groupBy(*grid))
                    .applyInArrow(_nearest_in_part(k + 1), "query long, class long, score double"), "nearest-in-parts")
    near = Window.partitionBy("query").orderBy(F.desc("score"), "class")
    exact = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= k + 1).drop("place")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    answers = (exact.join(classes.select("class", "members"), "class")
               .select("query", "score", F.explode("members").alias("id"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
               .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("found")))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("asker")), 1, k)
    return (asked.select(F.col("id").alias("asker"), F.col("class").alias("query")).join(answers, "query")
            .select("asker", F.posexplode(others).alias("at", "hit"))
            .select(F.col("asker").alias("query_id"), (F.col("at") + 1).cast("int").alias("rank"),
                    F.col("hit.id").alias(id_column), F.col("hit.score").alias("score")))
