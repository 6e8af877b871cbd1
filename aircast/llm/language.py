"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in a
reference text of a language.  Few long phrases mean that the text is written
like the reference.  A suffix automaton of each reference finds the phrases in
one step a byte, for thousands of text pieces at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from aircast.llm.texts import with_text_columns
from aircast.llm.words import FOLD, binary_buffers

#: Each language's reference text: up to this many bytes, taken evenly from so many documents.
REFERENCE_BYTES = 16_384
REFERENCE_DOCUMENTS = 64
#: A language's texts are ranked in so many slices before their first ones are ranked together.
SLICES = 64
#: Texts are parsed in pieces of this many bytes; a phrase ends where its piece does.
PIECE = 256
PIECES_AT_ONCE = 1 << 14
UNKNOWN = "und"

#: What texts are parsed as: lower-case letters, and a space for every ASCII character that is no letter.  The
#: second bytes of accented capitals are read as those of their small letters.
_LETTERS = FOLD.copy()
_LETTERS[:128][~np.isin(FOLD[:128], np.arange(97, 123))] = 32
_LETTERS[0x80:0xA0] += 0x20


def _automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if longest[q] == longest[p] + 1:
                link[new] = q
            else:
                split = len(moves)
                moves.append(dict(moves[q]))
                longest.append(longest[p] + 1)
                link.append(link[q])
                link[q] = link[new] = split
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = split
                    p = link[p]
        last = new
    return moves


@dataclass
class LanguageModel:
    """One parse table a language; a step is ``table[state + symbol]``, odd where a phrase ended."""

    names: list[str]
    symbols: np.ndarray  # of each byte
    past: int  # the symbol after the end of a text
    tables: list[np.ndarray]
    bits: np.ndarray  # cost of naming a phrase of each reference

    @classmethod
    def build(cls, references: dict[str, bytes]) -> LanguageModel:
        names = sorted(references)
        used = np.unique(_LETTERS[np.frombuffer(b"".join(references.values()), np.uint8)])
        symbols = np.full(256, len(used), np.int32)
        symbols[used] = np.arange(len(used))
        symbols = symbols[_LETTERS]
        width, tables = len(used) + 2, []  # and one symbol for bytes in no reference, one for past the end
        for name in names:
            moves = _automaton(symbols[np.frombuffer(references[name], np.uint8)].astype(np.uint8).tobytes())
            table = np.zeros((len(moves), width), np.int32)
            # Where no phrase goes on, the symbol begins the next one.
            table[:] = 1
            for c, to in moves[0].items():
                table[:, c] = 2 * to * width + 1
            for state, own in enumerate(moves):
                for c, to in own.items():
                    table[state, c] = 2 * to * width
            table[:, -1] = 2 * width * np.arange(len(moves))
            tables.append(table.ravel())
        return cls(names, symbols, width - 1, tables, np.log2([max(2, len(references[x])) for x in names]))

    def entropy(self, column: pa.Array) -> np.ndarray:
        """Bits a byte that each text (row) costs when parsed by each language (column)."""
        data, offsets = binary_buffers(column)
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(len(sizes)), pieces)
        start = offsets[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        phrases = np.zeros((len(self.names), len(sizes)))
        for at in range(0, len(row), PIECES_AT_ONCE):
            own, left = row[at:at + PIECES_AT_ONCE], start[at:at + PIECES_AT_ONCE]
            where = left + np.arange(PIECE)[:, None]
            steps = self.symbols[data[np.minimum(where, len(data) - 1)]]
            steps[where >= offsets[own + 1]] = self.past
            for k, table in enumerate(self.tables):
                state, count = np.zeros(len(own), np.int32), np.ones(len(own), np.int32)
                for step in steps:
                    state >>= 1
                    state += step
                    state = table[state]
                    count += state & 1
                phrases[k] += np.bincount(own, count, len(sizes))
        return (phrases * self.bits[:, None] / np.maximum(sizes, 1)).T


def _share(text: bytes, size: int, pick: int) -> bytes:
    """``size`` bytes of a text from a place that ``pick`` chooses, or all of a shorter one."""
    at = pick % max(1, len(text) - size + 1)
    return text[at:at + size]


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Build a model from labelled texts.

    Each language's reference joins equal shares of ``REFERENCE_DOCUMENTS``
    texts, ``REFERENCE_BYTES`` in all.  A hash of the text picks it and the
    place its share is taken from, so common openings and endings don't stand
    for a language.  Null and blank texts and null languages are left out.
    """
    text, language = F.col(text_column), F.col(language_column).cast("string")
    rows = (labelled.where(text.rlike(r"\p{L}") & language.isNotNull())
            .select(language.alias("language"), F.xxhash64(text).alias("pick"), text.alias("text")))
    # The first of each slice are found before those of a language, so that a common one doesn't fill a task.
    cut = F.pmod(F.xxhash64("pick"), F.lit(SLICES))
    first = F.row_number().over(Window.partitionBy("language", cut).orderBy("pick"))
    order = Window.partitionBy("language").orderBy("pick")
    picks = (rows.select("language", "pick").distinct()
             .withColumn("place", first).where(F.col("place") <= REFERENCE_DOCUMENTS)
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= REFERENCE_DOCUMENTS))
    start = (F.pmod("pick", F.greatest(F.length("text") - REFERENCE_BYTES, F.lit(0)) + 1) + 1).cast("int")
    # Copies of a text count once.  The picks are few for each language, so they can go to every task.
    rows = (rows.join(F.broadcast(picks), ["language", "pick"]).groupBy("language", "pick", "place")
            .agg(F.min(F.substring("text", start, F.lit(REFERENCE_BYTES))).alias("part")).collect())
    texts: dict[str, list[tuple[int, bytes]]] = {}
    for r in sorted(rows, key=lambda r: (r.language, r.place)):
        texts.setdefault(r.language, []).append((r.pick, r.part.encode()))
    references = {}
    for name, parts in texts.items():
        share = max(1, REFERENCE_BYTES // len(parts))
        # Short texts leave room, which the longer ones fill.
        while sum(min(len(p), share) for _, p in parts) < REFERENCE_BYTES and share < REFERENCE_BYTES:
            share *= 2
        references[name] = b"\n".join(_share(p, share, pick) for pick, p in parts)[:REFERENCE_BYTES]
    return LanguageModel.build(references)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    The language with the fewest bits a byte over the whole text wins, ties
    going to the first name.  ``score`` is how far the runner-up lies behind,
    from 0 (level) to 1.  A text that is null or has no letter, and every text
    if no language was learned, is ``und`` with score 0.  Columns of ``docs``
    that have these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def found(column: pa.Array) -> list[pa.Array]:
        names = shared.value.names
        if not names:
            return [pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        cost = shared.value.entropy(column)
        order = np.sort(cost, 1)
        score = 1 - order[:, 0] / np.maximum(order[:, 1], 1e-12) if len(names) > 1 else np.ones(len(column))
        return [pa.array(np.array(names, object)[cost.argmin(1)], pa.string()), pa.array(np.clip(score, 0, 1))]

    sure = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    return (with_text_columns(docs, text_column, {"lang_pred": StringType(), "score": DoubleType()}, found)
            .withColumn("score", F.when(sure, F.col("score")).otherwise(0.0))
            .withColumn("lang_pred", F.when(sure, F.col("lang_pred")).otherwise(UNKNOWN)))
