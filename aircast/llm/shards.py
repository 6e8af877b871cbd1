"""Token ids in training order, in files that a trainer reads from front to back.

Texts are tokenised and joined into sequences of equal length.  Every sequence
has a number, and a keyed permutation of all numbers gives the training order.
Each file holds the next range of that order, one sequence after the other in
equal strides, so a run can stop at any step and go on from there.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircast.llm.files import create
from aircast.llm.storage import written
from aircast.session import run_dir

SEQUENCE = 2048
PER_SHARD = 4096
ROUNDS = 4
#: Numbers are set aside by the byte, of which a token has about so many; it only sets the size of a file.
BYTES_PER_TOKEN = 2
KEY = 83
#: Words kept with their tokens in each task; the table starts anew when it is full.
REMEMBERED = 1_000_000

#: How the vocabulary's byte-pair encoding splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Batches = Iterator[pa.RecordBatch]


def permuted(numbers: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """A keyed permutation of 0 to ``total`` - 1, evaluated at ``numbers``.

    A Feistel network permutes the next power of four; a result beyond the
    range is sent through again until it falls inside.
    """
    half = np.uint64(max(1, -(-max(total - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 63, ROUNDS, dtype=np.uint64)
    out = np.asarray(numbers).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(40)) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


class Tokenizer:
    """Byte-pair encoding by a rank file, fast on texts that repeat words.

    Single spaces always begin a new piece of the encoding, so words are
    encoded one at a time and remembered.  Texts with longer white space are
    encoded whole.
    """

    def __init__(self, path: str) -> None:
        import tiktoken  # only needed here, so that the other operators work without it

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = len(ranks)
        self.kind = np.uint16 if self.end < 1 << 16 else np.uint32
        self.words: dict[str, bytes] = {}

    def tokens(self, text: str) -> bytes:
        """The ids of a text, as ``kind`` numbers in bytes."""
        return np.array(self.encoding.encode_ordinary(text), self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text and the id that ends it."""
        end = np.array([self.end], self.kind).tobytes()
        if re.search(r"\s\s", text):
            return self.tokens(text) + end
        first, *rest = text.split(" ")
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words, out = self.words, [self.tokens(first)]
        for word in rest:
            found = words.get(word)
            if found is None:
                found = words[word] = self.tokens(" " + word)
            out.append(found)
        return b"".join(out) + end


def _streams(batches: Batches, path: str) -> Iterator[tuple[int, bytes, int]]:
    tokenizer = Tokenizer(path)
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            yield doc, tokenizer.encode(text.as_py()), tokenizer.kind().itemsize


def _cut(path: str, sequence: int, first: dict[int, int], total: int, key: int) -> Callable[[Batches], Batches]:
    """The task's tokens in sequences, each with its permuted number; the last one is filled up."""
    def run(batches: Batches) -> Batches:
        part = TaskContext.get().partitionId()
        at, end = first.get(part, 0), first.get(part + 1, total)
        open_, docs, size = bytearray(), [], 0
        rows: list[tuple[int, bytes, list[int]]] = []

        def flushed() -> pa.RecordBatch:
            if rows[-1][0] >= end:
                raise ValueError("a task got other rows than when they were counted; write docs to a table first")
            order = permuted(np.array([r[0] for r in rows], np.int64), total, key)
            batch = pa.record_batch([pa.array(order), pa.array([r[1] for r in rows], pa.binary()),
                                     pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
                                    names=["order", "tokens", "docs"])
            rows.clear()
            return batch

        for doc, data, width in _streams(batches, path):
            size = sequence * width
            open_ += data
            docs.append(doc)
            start = 0
            while len(open_) - start >= size:
                rows.append((at, bytes(open_[start:start + size]), docs))
                at, start = at + 1, start + size
                docs = [doc] if len(open_) > start else []
            del open_[:start]
            if len(rows) >= 1024:
                yield flushed()
        if open_:
            rows.append((at, _filled(bytes(open_), size, size // sequence), docs))
        if rows:
            yield flushed()
    return run


def _filled(data: bytes, size: int, width: int) -> bytes:
    """``data`` up to ``size`` bytes, its last token repeated."""
    return data + data[-width:] * ((size - len(data)) // width)


def _write(folder: str, span: int) -> Callable[[Batches], Batches]:
    """Write a task's sequences, which come in order, to one file for each ``span`` of the permuted numbers."""
    def run(batches: Batches) -> Batches:
        file, shard, path, at = None, -1, "", 0
        for batch in batches:
            data = batch.column("tokens").to_pylist()
            shards, paths, places = (batch.column("order").to_numpy() // span), [], []
            for own, tokens in zip(shards.tolist(), data):
                if own != shard:
                    if file:
                        file.close()
                    # A task that runs twice writes twice; the returned rows name the file that counts.
                    shard, at, path = own, 0, f"{folder}/{own:08d}-{uuid.uuid4().hex[:8]}.bin"
                    file = create(path)
                file.write(tokens)
                paths.append(path)
                places.append(at)
                at += 1
            yield pa.record_batch(
                [pa.array(shards), pa.array(places, pa.int64()), pa.array(paths, pa.string()),
                 pa.array([k * len(x) for k, x in zip(places, data)], pa.int64()),
                 pa.array([zlib.crc32(x) for x in data], pa.int64()), batch.column("docs")],
                names=["shard", "place", "file", "offset", "crc32", "doc_ids"])
        if file:
            file.close()
    return run


def write_shards(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text",
                 sequence: int = SEQUENCE, per_shard: int = PER_SHARD, key: int = KEY,
                 folder: str | None = None) -> DataFrame:
    """Write all texts as token ids in training order and return where each sequence is.

    ``vocabulary`` is a byte-pair rank file that every executor can open, by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    Each text is followed by the first id past the vocabulary; a task's last
    sequence is filled up with it.  Returns a row a sequence: ``slot`` (place in
    the training order, from 0), ``shard``, ``file``, ``offset`` (bytes),
    ``crc32`` and ``doc_ids`` of the documents in it.  A file holds about
    ``per_shard`` sequences.  Null texts are left out, an empty one has just its
    end; other columns are ignored.

    A text has no more tokens than bytes, so a sum of text lengths sets aside
    numbers for each task and every text is tokenised once.  ``docs`` must give
    tasks the same rows again, as a table of files does.
    """
    folder = folder or run_dir(docs.sparkSession, "token-shards")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"),
                                                              F.col(text_column).alias("text"))
    sizes = dict(texts.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("text") + 1)).collect())
    first, total = {}, 0
    for part in range(max(sizes, default=-1) + 1):
        first[part], total = total, total - (-sizes.get(part, 0) // sequence)
    span = BYTES_PER_TOKEN * per_shard
    order = F.floor(F.col("order") / span).cast("int")
    rows = written(texts.mapInArrow(_cut(path, sequence, first, total, key), "order long, tokens binary, docs array<long>")
                   .repartitionById(max(1, -(-total // span)), order).sortWithinPartitions("order")
                   .mapInArrow(_write(folder, span), "shard long, place long, file string, offset long, crc32 long, "
                               "doc_ids array<long>"), "token-sequences")
    # One row a file: where its range of the training order starts.
    starts = (rows.groupBy("shard").agg(F.count("*").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("start")))
    return rows.join(starts, "shard").select((F.col("start") + F.col("place")).alias("slot"), "shard", "file", "offset",
                                             "crc32", "doc_ids")
