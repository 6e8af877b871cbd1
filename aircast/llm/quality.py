"""Text quality classifier on random-indexing word vectors.

Every token has a fixed sparse random vector.  A word's vector is the sum of
those of its neighbours over the whole corpus, so words used alike get similar
vectors without any training.  A document is pooled to the mean and the spread
of its words' vectors and how alike neighbouring ones are, and a small neural network turns that into the
probability that the document is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from aircast.llm.texts import labelled_sample, with_text_columns
from aircast.llm.words import WHITE, Block, blocks

#: Tokens share this many vectors by hash, of so many numbers each, so the table stays at 4 MB.
VECTORS = 1 << 15
SIZE = 32
POOLED = 2 * SIZE + 1
NONZERO = 2
#: Tokens whose vectors are held at once.
SLICE = 1 << 15
REACH = 2  # neighbours on either side
#: Frequent tokens count less in the mean: weight RARE / (RARE + share of all tokens).
RARE = 1e-3
#: At most so many labelled documents, picked by a hash of their id, train the network.
TRAIN_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60
LEAST_STEPS = 2_000
BATCH = 128
MIN_SCORE = 0.3
SEED = 29

_KIND = np.full(256, 1, np.uint8)  # letters, digits and every byte of other alphabets
_KIND[:128] = 2
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
_KIND[WHITE] = 0


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Vector number of each token and where each document's tokens begin.

    Tokens are runs of letters and digits, and runs of other visible characters.
    """
    kind = np.concatenate([[0], _KIND[block.data], [0]]).astype(np.uint8)
    change = kind[1:] != kind[:-1]
    change[block.offsets] = True
    cuts = np.flatnonzero(change)
    start = cuts[:-1][kind[cuts[:-1] + 1] > 0] if len(cuts) else cuts
    end = cuts[1:][kind[cuts[:-1] + 1] > 0] if len(cuts) else cuts
    own = replace(block, start=start, end=end, words=np.searchsorted(start, block.offsets))
    return (own.hashes() >> np.uint64(49)).astype(np.int64), own.words


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero numbers in every token's own random vector."""
    rng = np.random.default_rng(SEED)
    return rng.integers(0, SIZE, (VECTORS, NONZERO)), rng.choice([-1.0, 1.0], (VECTORS, NONZERO))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each vector number a task met: how often, and the sum of its neighbours' random vectors."""
    places, signs = _random_vectors()
    sums, times = np.zeros(VECTORS * SIZE), np.zeros(VECTORS, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            tokens, at = _tokens(block)
            times += np.bincount(tokens, minlength=VECTORS)
            document = np.repeat(np.arange(len(at) - 1, dtype=np.int32), np.diff(at))
            for first in range(0, len(tokens), SLICE):
                for k in range(1, REACH + 1):
                    to = min(first + SLICE, len(tokens) - k)
                    inside = document[first + k:to + k] == document[first:to]
                    a, b = tokens[first:to][inside], tokens[first + k:to + k][inside]
                    for x, y in ((a, b), (b, a)):
                        sums += np.bincount((x[:, None] * SIZE + places[y]).ravel(), signs[y].ravel(), VECTORS * SIZE)
    met = np.flatnonzero(times)
    sums = sums.reshape(VECTORS, SIZE)[met].astype(np.int64)
    yield pa.record_batch([pa.array(met), pa.array(times[met]), pa.array([x.tobytes() for x in sums], pa.binary())],
                          names=["vector", "times", "sums"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times, sums = np.zeros(VECTORS, np.int64), np.zeros((VECTORS, SIZE), np.int64)
    for batch in batches:
        at = batch.column(0).to_numpy()
        np.add.at(times, at, batch.column(1).to_numpy())
        np.add.at(sums, at, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64).reshape(-1, SIZE))
    met = np.flatnonzero(times)
    yield pa.record_batch([pa.array(met), pa.array(times[met]), pa.array([x.tobytes() for x in sums[met]], pa.binary())],
                          names=["vector", "times", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of unit length, with the token's weight in a last column, from every text of a one-column table."""
    kind = "vector long, times long, sums binary"
    rows = (texts.mapInArrow(_neighbour_sums, kind).repartition("vector").mapInArrow(_totals, kind).toPandas())
    out = np.zeros((VECTORS, SIZE + 1), np.float32)
    out[:, SIZE] = 1  # tokens met later for the first time are as rare as can be
    if len(rows):
        sums = np.frombuffer(b"".join(rows["sums"]), np.int64).reshape(-1, SIZE).astype(np.float64)
        out[rows["vector"], :SIZE] = sums / np.maximum(np.sqrt((sums ** 2).sum(1, keepdims=True)), 1e-12)
        out[rows["vector"], SIZE] = RARE / (RARE + rows["times"] / rows["times"].sum())
    return out


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Each text's ``POOLED`` numbers: weighted mean and spread of its word vectors, likeness of neighbours.

    A text without words has zeros.
    """
    out = np.zeros((len(column), POOLED))
    for block in blocks(column):
        tokens, at = _tokens(block)
        total, sums = np.zeros(len(block)), np.zeros((len(block), POOLED))
        filled = np.flatnonzero(np.diff(at))
        for first in range(0, len(tokens), SLICE):  # a long text has its numbers added up slice by slice
            to = min(first + SLICE, len(tokens))
            own = filled[(at[filled] < to) & (at[filled + 1] > first)]
            begin = np.maximum(at[own], first) - first
            found = vectors[tokens[first:to + 1]]
            alike = np.zeros(to - first)
            alike[:len(found) - 1] = np.einsum("ij,ij->i", found[1:, :SIZE], found[:-1, :SIZE])
            ends = at[own + 1] - 1 - first
            alike[ends[ends < to - first]] = 0  # the last word of a text has no next one
            found = found[:to - first]
            weight = found[:, SIZE:]
            total[own] += np.add.reduceat(weight[:, 0], begin, dtype=np.float64)
            sums[own] += np.hstack([np.add.reduceat(x, begin, dtype=np.float64) for x in
                                    (found[:, :SIZE] * weight, found[:, :SIZE] ** 2 * weight, alike[:, None])])
        mean, square = (sums[filled, k * SIZE:(k + 1) * SIZE] / total[filled, None] for k in (0, 1))
        alike = sums[filled, 2 * SIZE:] / np.diff(at)[filled, None]
        out[block.first + filled] = np.hstack([mean, np.sqrt(np.maximum(square - mean ** 2, 0)), alike])
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling and the weights of a two-layer network."""

    vectors: np.ndarray
    shift: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((pooled - self.shift) / self.scale @ w1 + b1, 0) @ w2 + b2[0]

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, np.where(y == 1, -logits, logits))))


def train_network(vectors: np.ndarray, x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Fit the network on four fifths of the rows, then the temperature that suits the last fifth best."""
    rng = np.random.default_rng(SEED)
    order = rng.permutation(len(y))
    held, used = np.split(order, [len(y) // 5])
    shift, scale = x[used].mean(0), x[used].std(0) + 1e-6
    inputs = (x - shift) / scale
    w = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
         rng.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    batches = max(1, len(used) // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        for part in np.array_split(rng.permutation(used), batches):
            hidden = np.maximum(inputs[part] @ w[0] + w[1], 0)
            error = (_sigmoid(hidden @ w[2] + w[3][0]) - y[part]) / len(part)
            back = np.outer(error, w[2]) * (hidden > 0)
            slopes = [inputs[part].T @ back + 1e-4 * w[0], back.sum(0), hidden.T @ error + 1e-4 * w[2],
                      np.array([error.sum()])]
            step += 1
            for k, g in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] -= 3e-3 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    model = QualityModel(vectors, shift, scale, w, 1.0)
    if len(held):
        logits = model.logits(x[held])
        model.temperature = min(np.geomspace(0.25, 16, 61), key=lambda t: _loss(logits / t, y[held]))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text") -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from those with a ``quality`` of 0 or 1 in ``labels``.

    With labels of one kind only, every text scores near that kind; without any, 0.5.
    """
    texts = docs.select(F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    vectors = docs.sparkSession.sparkContext.broadcast(word_vectors(texts))

    rows = (with_text_columns(labelled_sample(docs, labels, TRAIN_ROWS, SEED, id_column, text_column), "text",
                              {"pooled": BinaryType()},
                              lambda column: [pa.array([x.tobytes() for x in pool(column, vectors.value)], pa.binary())])
            .drop("text").toPandas().sort_values(["pick", "quality", "pooled"]))
    if not len(rows):
        return QualityModel(vectors.value, np.zeros(POOLED), np.ones(POOLED),
                            [np.zeros((POOLED, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    x = np.frombuffer(b"".join(rows["pooled"]), np.float64).reshape(-1, POOLED)
    return train_network(vectors.value, x, rows["quality"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text",
                  score_column: str = "score") -> DataFrame:
    """Add the probability that each whole text is good.

    Null, empty and blank texts pool to zeros and get the score the network
    gives those.  Equal texts get equal scores.  A column of ``docs`` with the
    name ``score_column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, {score_column: DoubleType()},
                             lambda column: [pa.array(shared.value.probability(pool(column, shared.value.vectors)))])
