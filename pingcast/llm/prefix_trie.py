"""The trie of conversations that begin alike, built from sorted shards.

A conversation is the path of its turns. Paths are dealt into ranges and
sorted, so the conversations below a node of the trie lie side by side. A
shard finishes all nodes that lie in it whole. The others are the common
beginnings of neighbouring shards' border paths, the splitters. Their trie is
the skeleton, and it is given by how many turns each two neighbours share:
one number for each border, which every task gets. Each shard adds up its part
of the skeleton's nodes, and a reduction combines the parts.
"""

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingcast.llm.batches import arrow_types
from pingcast.llm.storage import Scratch, shuffle_width
from pingcast.session import ensure_checkpoint_dir

#: A turn in a path: 16 bytes of MD5 over role and text, and the text's length in 4.
_TURN = 20
_ROWS = 20_000
_NO_ENDS = hashlib.sha256().hexdigest()

#: A node, or a shard's part of one that belongs to the skeleton (``home`` is the shard where it begins).
_PARTS = T.StructType(
    [T.StructField("home", T.IntegerType()), T.StructField("depth", T.LongType()), T.StructField("parent_home", T.IntegerType())]
    + [T.StructField(c, T.LongType()) for c in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")]
    + [T.StructField("ends_sha256", T.StringType()), T.StructField("shard", T.IntegerType()), T.StructField("ends", T.BinaryType())]
)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``. A node
    of depth d stands for the first d turns of its members, turns being equal
    in role and text; the root (depth 0) has all conversations. Columns:
    ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (that of
    the node one turn shorter; null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_bytes`` (UTF-8 bytes of text that need no second
    storage or processing if the subtree's nodes are shared) and ``ends_sha256``
    (of the comma-joined ids of members that end here, ascending).

    Turns are ordered by ``turn``, nulls first, ties by a hash of role and text; null roles and
    texts count as empty. Rows without ``conv_id`` are left out. ``conversations``
    may name further ids, which have no turns. No conversations give no rows.
    A task holds one conversation as 20 bytes a turn, and one shard's open nodes.
    """
    spark = turns.sparkSession
    scratch = Scratch(spark, "prefix-trie")
    ensure_checkpoint_dir(spark)
    shards = (
        _paths(turns, conversations)
        .repartitionByRange(shuffle_width(spark), "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .withColumn("shard", F.spark_partition_id())
        .checkpoint()
    )
    parts = scratch.keep(shards.mapInArrow(_scan(_borders(shards)), _PARTS), "parts")
    shared = parts.where("home is not null")
    reduced = shared.groupBy("home", "depth").agg(
        F.max("parent_home").alias("parent_home"),
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")],
    )
    skeleton = scratch.keep(reduced.join(_ends(shared), ["home", "depth"], "left"), "skeleton")
    parents = skeleton.select(
        F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    finished = parts.where("home is null")
    below = finished.where("parent_home is not null").drop("parent_conv_id").join(parents, ["parent_home", "depth"])
    return (
        finished.where("parent_home is null").select(*columns)
        .union(below.select(*columns))
        .union(skeleton.join(parents, ["parent_home", "depth"], "left").select(*columns))
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    )


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path``: every conversation's turns in order, as one binary value."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").alias("turn"), step.alias("step")).alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType)))
    steps = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["step"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("path"))


class _Border(NamedTuple):
    """A shard's place in the skeleton."""

    #: Turns that its first path shares with the last one of the shard before; -1 for the first shard.
    shared: int
    #: Whether that last path goes on after the shared turns.
    went_on: bool
    #: Turns that its own first and last path share.
    whole: int


def _borders(shards: DataFrame) -> dict[int, _Border]:
    """The border of every shard that has rows, in order: three numbers a shard."""
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    pairs = edges.withColumn("before", F.lag("last").over(Window.orderBy("shard")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                shared = -1 if row["before"] is None else _common(row["before"], row["first"])
                went_on = row["before"] is not None and len(row["before"]) > shared * _TURN
                rows.append({"shard": row["shard"], "shared": shared, "went_on": went_on, "whole": _common(row["first"], row["last"])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("shard", pa.int32()), ("shared", pa.int64()), ("went_on", pa.bool_()), ("whole", pa.int64())]))

    found = pairs.mapInArrow(compare, "shard int, shared long, went_on boolean, whole long").collect()
    return {shard: _Border(*border) for shard, *border in sorted(map(tuple, found))}


def _common(left: bytes, right: bytes) -> int:
    """How many turns two paths have in common at their start."""
    low, high = 0, min(len(left), len(right)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if left[low * _TURN : middle * _TURN] == right[low * _TURN : middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _homes(borders: dict[int, _Border], shard: int) -> list[int]:
    """For the turns shared with the shard before, the root first: the shard where each node begins."""
    order = list(borders)
    at, homes = order.index(shard), []
    begins = at - 1
    for depth in range(borders[shard].shared, -1, -1):
        while depth <= min(borders[order[begins]].shared, borders[order[begins]].whole):
            begins -= 1
        homes.append(order[begins])
    return homes[::-1]


class _Node:
    """An open node, with what the shard has added up so far."""

    __slots__ = ("home", "continued", "size", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "parent_of_some", "ends", "waiting")

    def __init__(self, size: int, conv_id: int, home: int | None = None, continued: bool = False, parent_of_some: bool = False):
        self.size, self.conv_id, self.home, self.continued = size, conv_id, home, continued
        self.parent_of_some = parent_of_some
        self.n_convs = self.n_children = 0
        # What the first shard counts for a node, others do not.
        self.n_leaves, self.saved = (0, 0) if continued else (1, -size)
        self.ends = array("q")
        self.waiting: list[tuple] = []

    def add_child(self) -> None:
        self.n_children += 1
        self.n_leaves -= not self.parent_of_some
        self.parent_of_some = True


def _scan(borders: dict[int, _Border]):
    """Walk over sorted paths with the nodes of the current one open."""
    order = list(borders)
    names, types = _PARTS.fieldNames(), arrow_types(_PARTS)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: list[_Node] = []
        done: list[tuple] = []
        before, shard = b"", None

        def close() -> None:
            node, depth = opened.pop(), len(opened)
            node.saved += node.n_convs * node.size
            parent = opened[-1] if opened else None
            sums = (node.n_convs, node.n_children, node.n_leaves, node.saved)
            if parent:
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_leaves += node.n_leaves
                parent.saved += node.saved
            for child_depth, conv_id, *rest in node.waiting:
                done.append((None, child_depth, node.home, conv_id, None if node.home is not None else node.conv_id, *rest))
            ends = ",".join(map(str, node.ends)).encode()
            if node.home is not None:
                done.append((node.home, depth, parent.home if parent else None, node.conv_id, None, *sums, None, shard, ends or None))
            else:
                row = (*sums, hashlib.sha256(ends).hexdigest() if ends else _NO_ENDS, None, None)
                if parent.home is not None:
                    done.append((None, depth, parent.home, node.conv_id, None, *row))
                else:
                    parent.waiting.append((depth, node.conv_id, *row))

        for part in batches:
            for conv_id, path in zip(part.column("conv_id").to_pylist(), part.column("path").to_pylist(), strict=True):
                if shard is None:
                    shard = part.column("shard")[0].as_py()
                    border = borders[shard]
                    homes = _homes(borders, shard) if border.shared >= 0 else []
                    opened = [
                        _Node(_text_size(path, depth), conv_id, home, True, depth < border.shared or border.went_on)
                        for depth, home in enumerate(homes)
                    ] or [_Node(0, conv_id, shard)]
                    shared = len(opened) - 1
                else:
                    shared = _common(before, path)
                while len(opened) > shared + 1:
                    close()
                for depth in range(shared + 1, len(path) // _TURN + 1):
                    opened[-1].add_child()
                    opened.append(_Node(_text_size(path, depth), conv_id))
                opened[-1].n_convs += 1
                opened[-1].conv_id = min(opened[-1].conv_id, conv_id)
                opened[-1].ends.append(conv_id)
                before = path
                if len(done) >= _ROWS:
                    yield batch(done)
                    done.clear()
        if shard is None:
            return
        following = order[order.index(shard) + 1 :]
        for node in opened[: borders[following[0]].shared + 1 if following else 0]:
            node.home = shard if node.home is None else node.home
        while opened:
            close()
        yield batch(done)

    return run


def _text_size(path: bytes, depth: int) -> int:
    """Bytes of text in a path's turn number ``depth``, from 1; the root has none."""
    return int.from_bytes(path[depth * _TURN - 4 : depth * _TURN]) if depth else 0


def _ends(shared: DataFrame) -> DataFrame:
    """The hash over all ids that end at each node of the skeleton, read in order as a stream."""
    pieces = shared.where("ends is not null").select("home", "depth", "shard", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        finished = lambda: pa.RecordBatch.from_pylist([{"home": key[0], "depth": key[1], "ends_sha256": digest.hexdigest()}], schema)
        schema = pa.schema([("home", pa.int32()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
        for part in batches:
            for home, depth, ends in zip(*(part.column(c).to_pylist() for c in ("home", "depth", "ends")), strict=True):
                if key == (home, depth):
                    digest.update(b",")
                else:
                    if key:
                        yield finished()
                    key, digest = (home, depth), hashlib.sha256()
                digest.update(ends)
        if key:
            yield finished()

    placed = pieces.repartition("home", "depth").sortWithinPartitions("home", "depth", "shard")
    return placed.mapInArrow(run, "home int, depth long, ends_sha256 string")
