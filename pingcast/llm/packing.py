"""Packing token sequences by best-fit decreasing.

Only the lengths of pieces matter for a packing, and no length exceeds the
window. So the plan is made for the number of pieces of each length, placing
equal pieces into equal windows in one step. It is the packing that best-fit
decreasing gives over all pieces, and making it takes the same small effort
for any amount of data. Spark then numbers the pieces of each length and looks
up each one's place.
"""

import zlib
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingcast.llm.batches import map_values
from pingcast.llm.storage import Scratch
from pingcast.llm.text import library_ids


class CapacityTree:
    """A segment tree over remaining capacities that finds the tightest open window."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, capacity: int, used: bool) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest capacity of at least ``need`` that a window has, if any."""
        node = need + self.leaves
        while not self.used[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        return node - self.leaves


class Placement(NamedTuple):
    """``count`` pieces of one length, put at one offset of as many sequences in a row."""

    length: int
    first_piece: int
    count: int
    first_sequence: int
    offset: int


def best_fit(lengths: dict[int, int], window: int) -> list[Placement]:
    """Where best-fit decreasing puts the pieces, given how many there are of each length."""
    tree, open_windows = CapacityTree(window), defaultdict(list)
    placements, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        placed, count = 0, lengths[length]
        while placed < count:
            capacity = tree.tightest(length)
            # Equal pieces fill one window before the next, so only so many get any.
            wanted = max(1, (count - placed) // ((capacity or window) // length))
            if capacity is None:
                fresh = wanted
                open_windows[window].append((sequences, fresh))
                sequences += fresh
                tree.mark(window, True)
                capacity = window
            first, free = open_windows[capacity].pop()
            taken = min(free, wanted)
            placements.append(Placement(length, placed, taken, first, window - capacity))
            placed += taken
            if taken < free:
                open_windows[capacity].append((first + taken, free - taken))
            if capacity > length:
                open_windows[capacity - length].append((first, taken))
                tree.mark(capacity - length, True)
            tree.mark(capacity, bool(open_windows[capacity]))
    return placements


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    A document is its text's token ids and ``end_id``. Documents longer than a
    window are cut into full windows and a rest. Returns one row per piece:
    ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and,
    if asked for, ``ids`` (little-endian unsigned 32-bit).

    ``docs`` needs ``doc_id`` and ``text``; other columns are not looked at.
    Every row is packed, also a repeated one or one without an id. A null or
    empty text is the end id alone. No rows give no pieces.
    """
    piece = "start: bigint, length: int, ids_crc32: bigint, doc_tokens: bigint, place: bigint" + ", ids: binary" * with_ids
    end = np.array([end_id], "<u4").tobytes()

    def setup():
        tokens, seen = library_ids(vocabulary), Counter()

        def cut(text: str | None) -> list[dict]:
            ids, pieces = tokens.encode(text or "") + end, []
            for start in range(0, len(ids), 4 * window):
                part = ids[start : start + 4 * window]
                size = len(part) // 4
                row = {"start": start // 4, "length": size, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4, "place": seen[size]}
                pieces.append(row | {"ids": part} if with_ids else row)
                seen[size] += 1
            return pieces

        part = TaskContext.get().partitionId()
        return lambda texts: [[part] * len(texts), list(map(cut, texts))]

    cut_up = map_values(docs, "text", f"part int, pieces array<struct<{piece}>>", setup)
    pieces = Scratch(docs.sparkSession, "packing").keep(cut_up.select("doc_id", "part", F.inline("pieces")), "pieces")

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("here"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"))
    totals = {row.length: row.total for row in counts.groupBy("length").agg(F.sum("here").alias("total")).collect()}
    plan = docs.sparkSession.createDataFrame(
        best_fit(totals, window), "of_length int, first_piece long, count long, first_sequence long, offset long"
    )
    number = F.col("place") + F.col("before")
    within = (number >= F.col("first_piece")) & (number < F.col("first_piece") + F.col("count"))
    return (
        pieces.join(before, ["length", "part"])
        .join(F.broadcast(plan), (F.col("length") == F.col("of_length")) & within)
        .select(
            "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens",
            (F.col("first_sequence") + number - F.col("first_piece")).alias("sequence_id"), "offset",
            *["ids"] * with_ids,
        )
    )
