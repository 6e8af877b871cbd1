"""Find passwords, tokens and keys in texts by fixed patterns and by a small character network.

A candidate is any run of twelve or more characters that keys are written with.  The
network reads each candidate with the text around it: filters over neighbouring
characters, their strongest response, and one weighted sum.  It learns from labelled
findings, which a review or the patterns themselves can supply, and adds what looks
like a secret in a place or form that no pattern names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from aircast.llm.storage import written
from aircast.llm.texts import with_text_columns
from aircast.llm.words import BLOCK_BYTES, binary_buffers

#: Kinds of findings in the order in which those with one start are listed; the last is the network's.
KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
LEAST_VALUE = 12
VALUE = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"))

#: Bytes around a candidate that the network reads.
BEFORE, AFTER = 24, 8
WIDTH, FILTERS = 5, 16
#: Printable ASCII has a code each, everything else shares code 0; codes differ before, in and after the candidate.
CODE = np.where((np.arange(256) >= 32) & (np.arange(256) < 127), np.arange(256) - 31, 0).astype(np.int32)
CODES = 96
#: Positions that are scored at once, which bounds memory for candidates of any length.
POSITIONS = 1 << 18
#: Findings that a task learns from at a time, and the least of the rarer label among them.
BLOCK_FINDINGS, LEAST_RARE = 32_768, 256
#: Passes over the findings where they fill several blocks; a single block is passed over until so many steps are done.
ROUNDS, STEPS = 3, 750
#: Findings of a training step, and the least share of the rarer label.
BATCH, RARE_SHARE = 128, 1 / 8
#: Bytes of a candidate's value that training reads; scores read all.
LEARN_VALUE = 64
#: Share of held-out secrets that the threshold must find.
RECALL = 0.98
SEED = 11

FINDING = StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                      StructField("end", IntegerType()), StructField("score", DoubleType())])
WINDOW = "before binary, value binary, after binary, is_secret boolean"


@dataclass
class SecretModel:
    """Filters over character codes and their weights; a finding counts from ``threshold`` on."""

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.maximum(strongest + self.shift, 0) @ self.weights + self.bias, -50, 50)))


def candidates(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every candidate in a text's bytes."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = VALUE[text]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    long = end - start >= LEAST_VALUE
    return start[long], end[long]


def matches(text: bytes, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int]]:
    """The patterns' findings as start, number of the kind, and end, in bytes; ``start`` and ``end`` are the candidates."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        # A match whose value is too short still uses up its text.
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    for s, e in zip(start.tolist(), end.tolist()):  # hexadecimal digits are characters of a candidate
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text, s, e)]
    return sorted(found)


def touched(found: list[tuple[int, int, int]], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which candidates share a character with a finding."""
    cover = np.zeros(len(start) + 1, np.int64)
    for s, _, e in found:
        cover[np.searchsorted(end, s, "right")] += 1
        cover[np.searchsorted(start, e, "left")] -= 1
    return np.cumsum(cover[:-1]) > 0


def characters(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of characters before each byte position of UTF-8 text."""
    points = np.unique(np.concatenate([[0], at]))
    counts = np.add.reduceat((text & 0xC0) != 0x80, points[points < len(text)], dtype=np.int64)
    return np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(points, at)]


def responses(model: SecretModel, data: np.ndarray, start: np.ndarray, end: np.ndarray, low: np.ndarray,
              high: np.ndarray) -> np.ndarray:
    """Each filter's strongest response to each candidate; its text reaches from ``low`` to ``high``."""
    out = np.full((len(start), FILTERS), -np.inf, np.float32)
    first, last = np.maximum(start - BEFORE, low), np.minimum(end + AFTER, high)
    # Long candidates are cut into pieces that overlap by a filter's width.
    pieces = np.maximum(-(-(last - first - WIDTH + 1) // POSITIONS), 1)
    owner = np.repeat(np.arange(len(start)), pieces)
    a = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * POSITIONS
    b = np.minimum(a + POSITIONS + WIDTH - 1, last[owner])
    ends, at = np.cumsum(b - a), 0
    while at < len(owner):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + POSITIONS, "right")))
        length = b[at:to] - a[at:to]
        begin = np.cumsum(length) - length
        place = np.arange(length.sum()) + np.repeat(a[at:to] - begin, length)
        own = np.repeat(owner[at:to], length)
        code = CODE[data[place]] + CODES * ((place >= start[own]).astype(np.int32) + (place >= end[own]))
        total = np.full((len(code), FILTERS), -np.inf, np.float32)
        n = len(code) - WIDTH + 1
        total[:n] = model.filters[0][code[:n]]
        for k in range(1, WIDTH):
            total[:n] += model.filters[k][code[k:n + k]]
        for k in range(1, WIDTH):  # these would read on into the next piece
            total[begin + length - k] = -np.inf
        np.maximum.at(out, owner[at:to], np.maximum.reduceat(total, begin))
        at = to
    return out


def _blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Neighbouring texts with about ``BLOCK_BYTES`` in all: the first one's row, their bytes and where each begins."""
    data, offsets = binary_buffers(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def _scan(model: SecretModel):
    def make(column: pa.Array) -> list[pa.Array]:
        out = []
        for _, data, offsets in _blocks(column):
            texts = [data[a:b] for a, b in zip(offsets, offsets[1:])]
            spots = [candidates(t) for t in texts]
            counts = [len(s) for s, _ in spots]
            low, high = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
            start, end = (np.concatenate([spot[k] for spot in spots]) + low for k in (0, 1))
            scores = model.probability(responses(model, data, start, end, low, high))
            for text, (start, end), score in zip(texts, spots, np.split(scores, np.cumsum(counts)[:-1])):
                found = matches(text.tobytes(), start, end)
                new = (score >= model.threshold) & ~touched(found, start, end)
                # A finding's score is that of its last candidate, which holds the value.
                rated = [(*f, score[np.searchsorted(start, f[2]) - 1]) for f in found]
                rated += [(s, 3, e, p) for s, e, p in zip(start[new], end[new], score[new])]
                rated.sort()
                places = characters(text, np.array([(f[0], f[2]) for f in rated], np.int64).ravel()).reshape(-1, 2)
                out.append([{"kind": KINDS[f[1]], "start": s, "end": e, "score": float(f[3])}
                            for f, (s, e) in zip(rated, places.tolist())])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return [pa.array(out, pa.list_(kind))]
    return make


def scan_secrets(docs: DataFrame, model: SecretModel, text_column: str = "text") -> DataFrame:
    """Add ``findings`` to each document: kind, start, end (exclusive, in characters) and the network's score.

    Kinds are ``assign`` (a value of twelve or more characters given to a
    password, secret, token or API key), ``access`` (access key ids), ``hex`` (sixteen
    or more hexadecimal digits) and ``learned`` (what the network adds where no
    pattern matches).  Whole texts are read, whatever their length; null and
    empty texts have no findings.  A column named ``findings`` is replaced.
    """
    return with_text_columns(docs, text_column, {"findings": ArrayType(FINDING)}, _scan(model))


def pattern_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Label the candidates of all documents by the patterns.

    Returns the distinct windows ``before``, ``value`` and ``after`` (bytes)
    with ``is_secret``, whether a pattern matches in the value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in _blocks(batch.column(0)):
                windows = []
                for a, b in zip(offsets, offsets[1:]):
                    start, end = candidates(data[a:b])
                    text = data[a:b].tobytes()
                    secret = touched(matches(text, start, end), start, end)
                    windows += [(text[max(s - BEFORE, 0):s], text[s:min(e, s + LEARN_VALUE)], text[e:e + AFTER], bool(y))
                                for s, e, y in zip(start.tolist(), end.tolist(), secret)]
                yield pa.record_batch([pa.array([w[k] for w in windows], pa.binary() if k < 3 else pa.bool_())
                                       for k in range(4)], names=["before", "value", "after", "is_secret"])
    return docs.select(text_column).mapInArrow(run, WINDOW).distinct()


def _window_codes(before: list[bytes], value: list[bytes], after: list[bytes]) -> np.ndarray:
    """Character codes of windows, a row each; code 0 fills them up on both sides."""
    out = np.zeros((len(value), BEFORE + LEARN_VALUE + AFTER), np.uint16)
    for line, b, v, a in zip(out, before, value, after):
        b, v, a = b[-BEFORE:], v[:LEARN_VALUE], a[:AFTER]
        code = CODE[np.frombuffer(b + v + a, np.uint8)]
        code[len(b):] += CODES
        code[len(b) + len(v):] += CODES
        line[BEFORE - len(b):][:len(code)] = code
    return out


def _packed(findings: DataFrame, rare: bool, copies: int, blocks: int) -> DataFrame:
    """Findings in blocks: labels, whether they are held out and count for calibration, and character codes.

    Those with the label ``rare`` go to several blocks, so that none lacks them.
    """
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        codes = _window_codes(*(table[c].to_pylist() for c in ("before", "value", "after")))
        flags = [table[c].to_numpy().astype(bool).tobytes() for c in ("is_secret", "held", "first")]
        return pa.table([table["block"].slice(0, 1), *(pa.array([x], pa.binary()) for x in (*flags, codes.tobytes()))],
                        names=["block", "labels", "held", "first", "codes"])
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("is_secret") == rare, copies - 1).otherwise(0)))
    return (findings.select("*", copy.alias("copy"))
            .withColumn("block", F.pmod(F.col("key") + F.col("copy"), F.lit(blocks)).cast("int"))
            .withColumn("first", F.col("copy") == 0).drop("copy")
            .groupBy("block").applyInArrow(pack, "block int, labels binary, held binary, first binary, codes binary"))


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    labels, held, first = (np.frombuffer(row[k], bool) for k in ("labels", "held", "first"))
    return labels, held, first, np.frombuffer(row["codes"], np.uint16).reshape(len(labels), -1)


def _strongest(filters: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = codes.shape[1] - WIDTH + 1
    total = sum(filters[k][codes[:, k:n + k]] for k in range(WIDTH))
    return total.max(1), total.argmax(1)


def _train(state: list[np.ndarray], codes: np.ndarray, labels: np.ndarray, steps: int, rng: np.random.Generator) -> None:
    """Whole passes of Adam over findings, with ``steps`` steps at least.

    ``state`` holds filters, shift, weights and bias, and is changed in place.
    """
    rare, common = sorted((np.flatnonzero(labels), np.flatnonzero(~labels)), key=len)
    few = round(BATCH * max(RARE_SHARE, len(rare) / len(labels)))
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    step, count = 0, max(len(common) // (BATCH - few), 1)
    while step < steps:
        parts = np.array_split(rng.permutation(common), count)
        # The rarer label comes round as often as it takes to be in every step.
        again = np.resize(rng.permutation(rare), (len(parts), few))
        for part, more in zip(parts, again):
            own = np.concatenate([part, more])
            x, y = codes[own].astype(np.int32), labels[own]
            weight = np.repeat([0.5 / len(part), 0.5 / few], [len(part), few])
            # Half of the time the surroundings are hidden, so that form and place must each do.
            hide = rng.random(len(own)) < 0.5
            x[hide] = np.where((x[hide] >= CODES) & (x[hide] < 2 * CODES), x[hide], 0)
            top, at = _strongest(state[0], x)
            active = np.maximum(top + state[1], 0)
            wrong = ((1 / (1 + np.exp(-np.clip(active @ state[2] + state[3], -50, 50))) - y) * weight).astype(np.float32)
            back = wrong[:, None] * state[2] * (active > 0)
            slopes = [np.zeros_like(state[0]), back.sum(0), active.T @ wrong, wrong.sum(keepdims=True)]
            for k in range(WIDTH):
                np.add.at(slopes[0][k], (x[np.arange(len(x))[:, None], at + k], np.arange(FILTERS)), back)
            step += 1
            for p, g, m, v in zip(state, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _round(shared, number: int, steps: int, apart: bool):
    """Train on each block from the same start; a task returns the sum of its blocks' results by their findings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                labels, held, _, codes = _unpacked(row)
                learn = ~held if apart else np.ones(len(held), bool)
                if labels[learn].all() or not labels[learn].any():
                    continue
                state = [p.copy() for p in shared.value]
                _train(state, codes[learn], labels[learn], steps, np.random.default_rng([SEED, number, row["block"]]))
                # Whole steps add up to the same sum in any order.
                whole = np.rint(np.concatenate([p.ravel() for p in state]) * 2.0 ** 24).astype(np.int64)
                total = total + whole * int(learn.sum())
                n += int(learn.sum())
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([total.tobytes()], pa.binary())], names=["n", "total"])
    return run


def fit_secrets(findings: DataFrame, recall: float = RECALL, block_findings: int = BLOCK_FINDINGS) -> SecretModel:
    """Learn from labelled findings: ``before``, ``value``, ``after`` (bytes) and ``is_secret``.

    All findings are used, in blocks: tasks train on a block each, from the same
    start, and the mean of their results starts the next round.  A fifth of the
    findings calibrates: probabilities are scaled to fit their labels and the
    findings' true frequency, and the threshold finds ``recall`` of their
    secrets with the fewest false alarms.  Without findings of both labels nothing can be
    learned, and the model adds nothing to the patterns.
    """
    key = F.xxhash64("before", "value", "after", F.lit(SEED))
    findings = written(findings.select("before", "value", "after", "is_secret", key.alias("key"))
                       .withColumn("held", F.shiftrightunsigned("key", 40) % 5 == 0), "labelled-findings")
    groups = {(r.is_secret, r.held): r["count"] for r in findings.groupBy("is_secret", "held").count().collect()}
    counts = {y: groups.get((y, False), 0) + groups.get((y, True), 0) for y in (True, False)}
    rng = np.random.default_rng(SEED)
    state = [rng.normal(scale=0.1, size=(WIDTH, 3 * CODES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
             rng.normal(scale=0.3, size=FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    if not all(counts.values()):
        return SecretModel(*state[:3], 0.0, np.inf)
    apart = len(groups) == 4  # else there are too few to hold any out
    blocks, rare = -(-sum(counts.values()) // block_findings), counts[True] < counts[False]
    copies = min(blocks, -(-blocks * LEAST_RARE // counts[rare]))
    packed = written(_packed(findings, rare, copies, blocks), "packed-findings")
    context = findings.sparkSession.sparkContext
    for number in range(ROUNDS if blocks > 1 else 1):
        shared = context.broadcast(state)
        parts = packed.mapInArrow(_round(shared, number, 1 if blocks > 1 else STEPS, apart), "n long, total binary").collect()
        mean = sum(np.frombuffer(r.total, np.int64) for r in parts) / (sum(r.n for r in parts) * 2.0 ** 24)
        ends = np.cumsum([p.size for p in state])[:-1]
        state = [v.reshape(p.shape).astype(np.float32) for p, v in zip(state, np.split(mean, ends))]
    shared = context.broadcast(state)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters, shift, weights, bias = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                labels, held, first, codes = _unpacked(row)
                used = np.flatnonzero(first & (held if apart else True))
                for own in np.array_split(used, len(used) // 1024 + 1):
                    total = np.maximum(_strongest(filters, codes[own])[0] + shift, 0) @ weights + bias
                    yield pa.record_batch([pa.array(labels[own]), pa.array(total.astype(np.float64))], names=["is_secret", "total"])
    sums = (packed.mapInArrow(summed, "is_secret boolean, total double").groupBy(F.round("total", 2).alias("total"))
            .agg(F.count_if("is_secret").alias("secret"), F.count_if(~F.col("is_secret")).alias("other")).toPandas()
            .sort_values("total"))
    return calibrated(state, *(sums[c].to_numpy() for c in ("total", "secret", "other")), counts, recall)


def calibrated(state: list[np.ndarray], total: np.ndarray, secret: np.ndarray, other: np.ndarray, counts: dict[bool, int],
               recall: float) -> SecretModel:
    """The model with its sums scaled so that probabilities fit held-out findings, and its threshold.

    ``secret`` and ``other`` are the numbers of held-out findings for each distinct sum in ``total``.
    """
    def loss(scale: float) -> float:
        return float(secret @ np.logaddexp(0, -total * scale) / secret.sum() + other @ np.logaddexp(0, total * scale) / other.sum())
    scale = min(np.geomspace(0.05, 2, 60), key=loss)
    # Learning gave both labels equal weight; the corpus has far fewer secrets.
    prior = np.log(counts[True] / counts[False])
    odds = total * scale + prior
    least = odds[np.searchsorted(np.cumsum(secret), int(secret.sum() * (1 - recall)), "right")]
    # Where the labels part cleanly, the middle of the gap also finds secrets less plain than those known.
    highest = odds[other > 0].max()
    threshold = float(1 / (1 + np.exp(-np.clip((least + min(least, highest)) / 2, -50, 50))))
    return SecretModel(state[0], state[1], state[2] * np.float32(scale), float(state[3][0] * scale + prior), threshold)
