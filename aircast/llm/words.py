"""Words and word windows of whole texts as NumPy arrays.

A word is a run of bytes other than ASCII white space, so words of UTF-8 text
are the same as runs of characters outside ``[\\x20\\x09-\\x0D]``.  All work is
vectorised over blocks of neighbouring documents; a block holds about
``BLOCK_BYTES`` of text, or one document if that is longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
#: Hashes are computed over this many bytes at a time; longer words are digested one by one.
HASH_BYTES = 1 << 20
LONG_WORD = 1 << 16

WHITE = np.zeros(256, bool)
WHITE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_CODES = np.random.default_rng(71).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES[FOLD]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, HASH_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), HASH_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of uint64 values over all their bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Neighbouring documents: ``first`` is the row of the first one in its batch.

    ``data[offsets[i]:offsets[i + 1]]`` is document i as UTF-8, and its words
    are ``start[k]:end[k]`` for k from ``words[i]`` to ``words[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    words: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``fold_case`` treats A-Z as a-z."""
        codes = _FOLDED_CODES if fold_case else _CODES
        start, end = self.start, self.end
        out = np.empty(len(start), np.uint64)
        usual = np.flatnonzero(end - start <= LONG_WORD)
        for k in np.flatnonzero(end - start > LONG_WORD):
            word = self.data[start[k]:end[k]]
            word = FOLD[word] if fold_case else word
            out[k] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
        s, e, at = start[usual], end[usual], 0
        while at < len(usual):
            base = s[at]
            to = int(np.searchsorted(e, base + HASH_BYTES, "right"))
            piece = codes[self.data[base:e[to - 1]]]
            piece *= _POWER[:len(piece)]
            total = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece, out=total[1:])
            a, b = s[at:to] - base, e[at:to] - base
            out[usual[at:to]] = (total[b] - total[a]) * _INVERSE[a]
            at = to
        return mix(out)


def binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole documents and find their words."""
    data, offsets = binary_buffers(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        part, own = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not(WHITE[part], out=inside[1:-1])
        starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        cut = own[(own > 0) & (own < len(part))]
        cut = cut[inside[cut] & inside[cut + 1]]  # two documents meet inside what looks like one word
        starts[cut] = ends[cut] = True
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
        yield Block(i, part, own, start, end, np.searchsorted(start, own))
        i = j


def windows(hashes: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a document, and where each document's begin."""
    counts = np.maximum(np.diff(words) - width + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    n = len(hashes) - width + 1
    if n <= 0 or not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += hashes[k:n + k]
    last = (words[1:, None] - np.arange(1, width)).ravel()
    keep = np.ones(n, bool)
    keep[last[(last >= np.repeat(words[:-1], width - 1)) & (last < n)]] = False
    return mix(out[keep]), offsets


def shingles(block: Block, width: int) -> list[np.ndarray]:
    """Each document's distinct ``width``-word runs as sorted hashes, A-Z read as a-z.

    A document with fewer words has its whole word sequence as its one run,
    and one without words has none.
    """
    hashes = block.hashes(fold_case=True)
    runs, at = windows(hashes, block.words, width)
    out = []
    for i, n in enumerate(np.diff(block.words)):
        if n >= width:
            own = np.sort(runs[at[i]:at[i + 1]])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        else:
            own = np.zeros(0, np.uint64)
            if n:
                own = np.array([n], np.uint64)
                for k in range(block.words[i], block.words[i + 1]):
                    own = mix(own * _STEP + hashes[k:k + 1])
        out.append(own)
    return out
