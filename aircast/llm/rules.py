"""Quality rules: per-text statistics, hard limits, and an isolation forest for the rest.

Each whole text gets counts of words, symbols, repeated lines and repeated
word runs.  Two hard limits reject texts that are too short or mostly
repetition.  The forest judges the others: each tree splits the statistics of its own
small draw from all documents at random, and a document that ends up alone after
few splits is unlike the rest.  All labelled documents together say which statistics
the splits should favour, and how few splits are too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from aircast.llm.storage import written
from aircast.llm.texts import with_text_columns
from aircast.llm.words import WHITE, blocks, windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 200
#: Each tree isolates the rows of its own draw from all documents; larger draws hide anomalies behind each other.
ROWS_PER_TREE = 256
#: Rejecting a good document counts as much as keeping so many poor ones.
GOOD_WEIGHT = 4.0
#: Splits favour a statistic by this power of the distance between good and poor documents in it.
FOCUS = 8
#: This share of the splits falls evenly on all statistics, so that an anomaly in any of them is noticed.
EVEN_SHARE = 1 / 3
#: Texts above this anomaly go where there are no labels to set a threshold.
UNLABELLED_THRESHOLD = 0.7
SEED = 17

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks"]

_CLASSES = {
    "word_chars": ~WHITE & ~np.isin(np.arange(256), np.arange(0x80, 0xC0)),  # first bytes of characters
    "n_symbols": np.isin(np.arange(256), list(b"#*$%&|<>")),
    "n_upper": np.isin(np.arange(256), np.arange(65, 91)),
    "n_marks": np.isin(np.arange(256), list(b"!?\"'(),-./:;=@[\\]^_`{}~+")),
}


def _repeated_words(runs: np.ndarray) -> int:
    """Words inside three-word runs that occur at least twice; ``runs`` are their hashes in order."""
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(runs) + 2, bool)
    found = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        inside[found + k] = True
    return int(inside.sum())


def rule_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for every text of a column; null counts as empty."""
    out = {c: np.zeros(len(column), np.int64) for c in COUNTS}
    for block in blocks(column):
        rows = slice(block.first, block.first + len(block))
        out["n_words"][rows] = np.diff(block.words)
        filled = np.flatnonzero(np.diff(block.offsets))
        for name, members in _CLASSES.items():
            if len(filled):
                out[name][block.first + filled] = np.add.reduceat(members[block.data], block.offsets[filled],
                                                                  dtype=np.int64)
        runs, at = windows(block.hashes(), block.words, 3)
        for i in filled:
            out["n_repeat_words"][block.first + i] = _repeated_words(runs[at[i]:at[i + 1]])
            lines = [x for x in block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().split(b"\n") if x.strip()]
            out["n_lines"][block.first + i] = len(lines)
            out["n_dup_lines"][block.first + i] = len(lines) - len(set(lines))
    return out


def base_failed() -> Column:
    """True for texts with too few words or with too many of them in repeated runs."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def _shares(x: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: the counts relative to the size of the text."""
    words, chars = np.maximum(x["n_words"], 1), np.maximum(x["word_chars"], 1)
    return np.stack([x["word_chars"] / words, x["n_symbols"] / chars, x["n_upper"] / chars, x["n_marks"] / chars,
                     x["n_dup_lines"] / np.maximum(x["n_lines"], 1), x["n_repeat_words"] / words], 1)


@dataclass
class IsolationForest:
    """Random split trees, stored as complete binary trees of equal depth."""

    feature: np.ndarray  # tree, inner node
    value: np.ndarray
    length: np.ndarray  # tree, leaf: splits that led there, plus those its rows would need
    usual: float
    threshold: float = 1.0

    @classmethod
    def fit(cls, rows: np.ndarray, weights: np.ndarray, trees: int = TREES, per_tree: int = ROWS_PER_TREE,
            seed: int = SEED) -> IsolationForest:
        """``weights`` are the relative chances of the columns of ``rows`` to be split on."""
        rng = np.random.default_rng(seed)
        depth = int(np.ceil(np.log2(max(2, min(per_tree, len(rows))))))
        feature = np.zeros((trees, 2 ** depth - 1), np.int64)
        value = np.full((trees, 2 ** depth - 1), np.inf)
        length = np.zeros((trees, 2 ** depth))
        dealt = rng.permutation(len(rows)) if len(rows) >= trees * per_tree else None
        for t in range(trees):
            drawn = (rng.choice(len(rows), min(per_tree, len(rows)), replace=False) if dealt is None
                     else dealt[t * per_tree:(t + 1) * per_tree])
            parts = {0: (rows[drawn], 0)}
            for node in range(2 ** depth - 1):
                own, splits = parts.pop(node)
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(rows.shape[1]),) * 2
                chance = np.where(high > low, weights, 0.0)
                if len(own) > 1 and chance.any():
                    k = rng.choice(len(chance), p=chance / chance.sum())
                    feature[t, node], value[t, node] = k, rng.uniform(low[k], high[k])
                    splits += 1
                left = own[:, feature[t, node]] < value[t, node]
                parts[2 * node + 1], parts[2 * node + 2] = (own[left], splits), (own[~left], splits)
            for node, (own, splits) in parts.items():
                length[t, node - (2 ** depth - 1)] = splits + _expected(len(own))
        return cls(feature, value, length, _expected(min(per_tree, len(rows))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: higher for rows that few splits set apart."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, value, length in zip(self.feature, self.value, self.length):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[every, feature[node]] >= value[node])
            total += length[node - inner]
        return 2.0 ** (-total / len(self.length) / max(self.usual, 1e-9))


def _expected(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def _by_label(rows: DataFrame, values: Column) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each place of the array ``values``: its distinct values in order, and how many poor and good rows have each."""
    found = (rows.select("quality", F.posexplode(values).alias("place", "value")).groupBy("place", "value")
             .agg(F.count_if(F.col("quality") == 0).alias("poor"), F.count_if(F.col("quality") == 1).alias("good"))
             .toPandas().sort_values(["place", "value"]))
    return [tuple(own[c].to_numpy() for c in ("value", "poor", "good")) for _, own in found.groupby("place")]


def _distance(poor: np.ndarray, good: np.ndarray) -> float:
    """Largest gap between the cumulative shares of two kinds of rows, from 0 (alike) to 1 (apart)."""
    return float(np.abs(np.cumsum(poor) / poor.sum() - np.cumsum(good) / good.sum()).max())


def _measured(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Id and forest statistics, as ``x``, of every text that passes the hard limits."""
    def measured(column: pa.Array) -> list[pa.Array]:
        counts = rule_counts(column)
        return [*map(pa.array, counts.values()), pa.array(list(_shares(counts)), pa.list_(pa.float64()))]
    added = dict.fromkeys(COUNTS, LongType()) | {"x": ArrayType(DoubleType())}
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return with_text_columns(texts, "text", added, measured).where(~base_failed()).select("id", "x")


def _draw(rows: DataFrame, total: int) -> np.ndarray:
    """Rows for all trees, about as many as they take in all, each of the ``total`` with the same chance."""
    pick = F.xxhash64("id", F.lit(SEED))
    share = min(1.0, 1.05 * TREES * ROWS_PER_TREE / max(total, 1))
    drawn = rows.where(F.pmod(pick, F.lit(1 << 40)) < int(share * (1 << 40))).select(pick.alias("pick"), "x").collect()
    return np.array([r.x for r in sorted(drawn)], float)


def fit_forest(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> IsolationForest | None:
    """Fit on labelled documents and set the threshold that best parts good from poor.

    All labelled documents that pass the hard limits count.  Splits favour the
    statistics in which poor ones differ most.  Without at least two good and
    two poor ones, the forest is fitted on documents of any kind, with splits on
    all statistics alike and ``UNLABELLED_THRESHOLD``.  None if fewer than two pass
    the hard limits.
    """
    marks = (labels.where(F.col("quality").isin(0, 1) & F.col(id_column).isNotNull())
             .select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality")).distinct())
    # The statistics are joined, not the texts, so that little is moved.
    measured = written(_measured(docs, id_column, text_column), "text-statistics")
    rows = written(measured.join(marks, "id"), "labelled-statistics")
    counts = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 2:
        drawn = _draw(measured, measured.count())
        if len(drawn) < 2:
            return None
        forest = IsolationForest.fit(drawn, np.ones(drawn.shape[1]))
        forest.threshold = UNLABELLED_THRESHOLD
        return forest
    # Close values count as one, relative to their size, which bounds the number of distinct ones.
    close = F.transform("x", lambda v: F.round(F.log1p(v), 4))
    apart = np.array([_distance(poor, good) ** FOCUS for _, poor, good in _by_label(rows, close)])
    forest = IsolationForest.fit(_draw(rows, sum(counts.values())),
                                 (1 - EVEN_SHARE) * apart / max(apart.sum(), 1e-9) + EVEN_SHARE / len(apart))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([batch["quality"], pa.array(shared.value.score(x))], names=["quality", "anomaly"])
    (anomaly, poor, good), = _by_label(rows.select("quality", "x").mapInArrow(scored, "quality int, anomaly double"),
                                       F.array(F.round("anomaly", 5)))
    best = GOOD_WEIGHT * (1 - np.cumsum(good) / good.sum()) + np.cumsum(poor) / poor.sum()
    # Halfway to the next score, so that rows just like the labelled ones stay on their side.
    at = int(np.argmin(best))
    forest.threshold = float((anomaly[at] + np.append(anomaly, 1.0)[at + 1]) / 2)
    return forest


def apply_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                labelled: DataFrame | None = None) -> DataFrame:
    """Judge every text by the hard limits and the isolation forest.

    Keeps the rows and columns of ``docs`` and adds the counts in ``COUNTS``,
    ``anomaly`` (0 to 1), ``base_failed`` and ``kept``, in place of columns of
    these names.  Words are runs of characters other than ASCII white space.  A
    null or empty text has no words and fails.  Repeated rows get the same
    verdict.  ``labels`` holds ids with ``quality`` 1 (good) or 0; rows with
    another value are not used.  With fewer than two of either kind the forest
    learns from unlabelled documents.  The labelled texts are looked up in ``labelled``, or in
    ``docs`` without it; give it where ``docs`` has already lost poor ones.
    """
    forest = fit_forest(docs if labelled is None else labelled, labels, id_column, text_column)
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def judged(column: pa.Array) -> list[pa.Array]:
        counts = rule_counts(column)
        anomaly = shared.value.score(_shares(counts)) if shared.value else np.zeros(len(column))
        return [*map(pa.array, counts.values()), pa.array(anomaly)]

    added = dict.fromkeys(COUNTS, LongType()) | {"anomaly": DoubleType()}
    return (with_text_columns(docs.drop("base_failed", "kept"), text_column, added, judged)
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= (forest.threshold if forest else 1.0))))
