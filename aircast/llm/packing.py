"""Pack texts into training sequences of several permitted lengths.

Longest pieces go first, each into the open sequence that it fills best.  When
none has room, a new sequence opens at the length that costs the least for each
word it can be expected to hold, given the pieces still to be placed that no
other open sequence is expected to take.  In the end every sequence shrinks to the
shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096)
#: Cost of a sequence: its length, plus the square of it over this number for attention.
ATTENTION = 16_384
#: Pieces are packed in groups of about this many, dealt out by a hash; each group leaves a few sequences part full.
GROUP = 20_000

PACKED = "piece int, start long, length int, sequence long, capacity int, offset int"


def pack(sizes: np.ndarray, lengths: Sequence[int] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number, offset in it and its final length for pieces given longest first.

    No piece may be longer than the longest permitted length.
    """
    lengths = sorted(lengths)
    left = np.bincount(sizes, minlength=lengths[-1] + 1).tolist()
    # Pieces that no open sequence is expected to take: how many of each size, and as bits the sizes that have any.
    spare, some = list(left), sum(1 << int(x) for x in np.unique(sizes))
    rooms: dict[int, list[int]] = {}  # sequences by free room, and as bits the rooms that have any
    free, used, bins, offsets = 0, [], np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)

    def take(size: int, count: int) -> None:
        nonlocal some
        spare[size] -= count
        if not spare[size]:
            some &= ~(1 << size)

    def filling(room: int) -> list[tuple[int, int]]:
        """Sizes and numbers of the spare pieces that would fill ``room``, longest first."""
        out = []
        while sizes_left := some & ((1 << (room + 1)) - 1):
            size = sizes_left.bit_length() - 1
            count = min(spare[size], room // size)
            out.append((size, count))
            room = min(room - size * count, size - 1)
        return out

    def price(length: int, held: int) -> float:
        return length * (1 + length / ATTENTION) / held

    for i, size in enumerate(sizes.tolist()):
        left[size] -= 1
        if spare[size] > left[size]:
            take(size, 1)
        fits = free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = rooms[room].pop()
            if not rooms[room]:
                free ^= 1 << room
        else:
            plans = [(x, filling(x - size)) for x in lengths if x >= size]
            room, more = min(plans, key=lambda x: price(x[0], size + sum(a * b for a, b in x[1])))
            for own in more:
                take(*own)
            own = len(used)
            used.append(0)
        bins[i], offsets[i] = own, used[own]
        used[own] += size
        if room > size:
            rooms.setdefault(room - size, []).append(own)
            free |= 1 << (room - size)
    held = np.array(used, np.int64)
    return bins, offsets, np.array(lengths)[np.searchsorted(lengths, held)][bins]


def pack_documents(docs: DataFrame, size: Column, id_column: str = "doc_id",
                   lengths: Sequence[int] = LENGTHS, group: int = GROUP) -> DataFrame:
    """Place every document in sequences; one row a piece.

    ``size`` is a document's length in words or tokens.  One that is longer
    than the longest permitted length is cut into pieces of that length and a
    rest.  Returns the id, ``piece`` (from 0), ``start`` and ``length`` of the
    piece in its document, and its ``sequence``, that one's ``capacity``, and
    the piece's ``offset`` there.  Documents of size 0 or null take no room and
    are left out; rows that repeat an id are packed separately.
    """
    longest = max(lengths)
    kind = docs.schema[id_column].dataType.simpleString()
    sized = docs.select(F.col(id_column).alias("id"), size.cast("long").alias("size")).where("size > 0")
    pieces = (sized.select("id", "size", F.posexplode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(longest))))
              .select("id", F.col("pos").alias("piece"), F.col("col").cast("long").alias("start"),
                      F.least(F.lit(longest), F.col("size") - F.col("col")).cast("int").alias("length")))
    total = sized.agg(F.sum(F.ceil(F.col("size") / longest))).first()[0] or 0
    groups = max(1, -(-int(total) // group))

    def packed(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "id", "piece"], ascending=[False, True, True], ignore_index=True)
        own, offset, capacity = pack(part["length"].to_numpy(), lengths)
        return part.drop(columns="group").assign(sequence=own * groups + key[0], capacity=capacity, offset=offset)

    return (pieces.withColumn("group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
            .groupBy("group").applyInPandas(packed, f"id {kind}, {PACKED}")
            .withColumnRenamed("id", id_column))
