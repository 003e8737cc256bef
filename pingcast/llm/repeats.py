"""Repeated passages, found by sorting hashed windows instead of building suffix trees.

A suffix starts at every word and matters here only to the depth of one
window, so the node of a tree at that depth stands for a window's words, and
its leaves for the places where they occur. No other nodes are built. Windows
with equal 64-bit hashes count as equal. Suffixes are split by prefixes of
two lengths. First by five words: the five-word run in a window that has the
smallest hash stands for all suffixes whose window holds it, and one that
occurs once in the corpus cannot hold a repeat. Only suffixes below repeated
runs go on to the second split, by a hash of their whole window, into groups
that fit into memory. There, sorting brings the leaves of each deep node
together, and all but the earliest are repeats.

Each batch reports a node once however often it meets it, so a passage that
is in every document loads no task more than others.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import bounded, carrying, map_values, unpacked
from pingcast.llm.storage import Scratch, shuffle_width
from pingcast.llm.text import WordHashes

_WORD = re.compile(r"[^ \t-\r]+")
_RUN = 5
_GROUP_WINDOWS = 4_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)


def _stirred(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _STIR
    return values ^ (values >> np.uint64(29))


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words."""
    count = len(words) - width + 1
    total = np.zeros(max(count, 0), np.uint64)
    for at in range(width if count > 0 else 0):
        total = total * _FACTOR + words[at : at + count]
    return _stirred(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by doubling."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class _Windows:
    """All windows of some texts laid end to end: their hashes, runs and places."""

    def __init__(self, texts: list, hashes: WordHashes, width: int):
        words = [t.encode("utf-8").split() if t else [] for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        stream = hashes.of([w for part in words for w in part])
        ends = sizes.cumsum()
        self.row = np.repeat(np.arange(len(texts)), np.maximum(sizes - width + 1, 0))
        firsts = np.maximum(sizes - width + 1, 0).cumsum() - np.maximum(sizes - width + 1, 0)
        self.place = np.arange(len(self.row)) - firsts[self.row]
        at = self.place + (ends - sizes)[self.row]
        runs = _rolled(stream, _RUN)
        self.run = _smallest(runs, width - _RUN + 1)[at] if len(at) else runs[:0]
        self.node = _rolled(stream, width)[at] if len(at) else runs[:0]


def repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Where windows of ``width`` words start whose words also start earlier.

    Earlier means in a document with a smaller ``doc_id`` or before in the
    same one. Returns ``doc_id, places``: one row for each document with such
    windows, with their first words' positions as 32-bit integers. Rows
    without an id are left out, both as originals and as copies.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    known = docs.select("doc_id", "text")

    runs = scratch.keep(known.where("doc_id is not null").mapInArrow(_runs(width), "doc_id long, run long, seen int, windows int"), "runs")
    repeated = runs.groupBy("run").agg(F.sum("seen").alias("seen")).where("seen > 1").select("run")
    of_doc = runs.join(repeated, "run").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    suspects = known.join(of_doc, "doc_id", "left").select("doc_id", "text", "runs")

    windows = runs.agg(F.sum("windows")).first()[0] or 0
    groups = max(shuffle_width(docs.sparkSession), -(-windows // _GROUP_WINDOWS))
    nodes = suspects.mapInArrow(_nodes(width, groups), "part int, nodes binary, ids binary, places binary")
    later = nodes.groupBy("part").applyInArrow(_later_leaves(groups), "part int, nodes binary, ids binary, places binary")
    return later.groupBy("part").applyInArrow(_by_document, "doc_id long, places binary")


def _runs(width: int):
    """The smallest five-word runs of each document's windows, whether the batch repeats them, and their windows' number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in bounded(batch, "text"):
                windows = _Windows(part.column("text").to_pylist(), hashes, width)
                if not len(windows.run):
                    continue
                order = np.lexsort((windows.node, windows.run))
                run_, node, row = windows.run[order], windows.node[order], windows.row[order]
                new = np.concatenate([[True], run_[1:] != run_[:-1]])
                group = new.cumsum() - 1
                # A run repeats here if two rows have it, or one window occurs twice.
                again = np.zeros(group[-1] + 1, bool)
                again[group[1:][~new[1:] & (node[1:] == node[:-1])]] = True
                low, high = np.full(len(again), len(part)), np.full(len(again), -1)
                np.minimum.at(low, group, row)
                np.maximum.at(high, group, row)
                seen = np.where(again | (low < high), 2, 1).astype(np.int32)
                pairs, count = np.unique(group * len(part) + row, return_counts=True)
                group, row = pairs // len(part), pairs % len(part)
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(run_[new][group].view(np.int64)), pa.array(seen[group]), pa.array(count.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "run", "seen", "windows"])

    return run


def _nodes(width: int, groups: int):
    """The windows below repeated runs, dealt to groups by the hash of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            batch = batch.filter(batch.column("runs").is_valid())
            for part in bounded(batch, "text"):
                windows = _Windows(part.column("text").to_pylist(), hashes, width)
                wanted = part.column("runs").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                below = np.isin(windows.run, wanted)
                node, place = windows.node[below], windows.place[below].astype(np.int32)
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)[windows.row[below]]
                node, ids, place, later = _leaves(node, ids, place)
                yield from _dealt(node[~later], ids[~later], place[~later], (node[~later] >> np.uint64(20)) % np.uint64(groups))
                # Repeats within the batch are settled and go where their document is put together.
                yield from _dealt(None, ids[later], place[later], _home(ids[later], groups))

    return run


def _leaves(node: np.ndarray, ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Leaves in the order of nodes and places, each once, and which are not the first of their node."""
    order = np.lexsort((place, ids, node))
    node, ids, place = node[order], ids[order], place[order]
    same = np.concatenate([np.zeros(min(1, len(node)), bool), node[1:] == node[:-1]])
    again = same.copy()
    again[1:] &= (ids[1:] == ids[:-1]) & (place[1:] == place[:-1])
    return node[~again], ids[~again], place[~again], same[~again]


def _dealt(node, ids: np.ndarray, place: np.ndarray, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = part.argsort(kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    pieces = [np.split(values[order], starts[1:]) if len(starts) else [] for values in (ids, place)]
    nodes = [None] * len(parts) if node is None else np.split(node[order], starts[1:]) if len(starts) else []
    raw = [[v if v is None else v.tobytes() for v in values] for values in (nodes, *pieces)]
    arrays = [pa.array(parts.astype(np.int32), pa.int32()), *(pa.array(values, pa.binary()) for values in raw)]
    yield pa.RecordBatch.from_arrays(arrays, ["part", "nodes", "ids", "places"])


def _home(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group in which a document's places come together."""
    return _stirred(ids.view(np.uint64)) % np.uint64(groups)


def _joined(group: pa.Table, column: str, kind: type, fresh: bool | None = None) -> np.ndarray:
    """The numbers in a binary column; with ``fresh``, those of rows with or without nodes."""
    if fresh is not None:
        group = group.filter(group["nodes"].is_valid() if fresh else group["nodes"].is_null())
    return np.frombuffer(b"".join(group[column].to_pylist()), kind)


def _later_leaves(groups: int):
    """All leaves of each deep node but the earliest, with those settled before, dealt by document."""

    def find(group: pa.Table) -> pa.Table:
        leaves = [_joined(group, name, kind, True) for name, kind in (("nodes", np.uint64), ("ids", np.int64), ("places", np.int32))]
        _, ids, place, later = _leaves(*leaves)
        ids = np.concatenate([ids[later], _joined(group, "ids", np.int64, False)])
        place = np.concatenate([place[later], _joined(group, "places", np.int32, False)])
        return pa.Table.from_batches(_dealt(None, ids, place, _home(ids, groups)))

    return find


def _by_document(group: pa.Table) -> pa.Table:
    ids, place = _joined(group, "ids", np.int64), _joined(group, "places", np.int32)
    order = np.lexsort((place, ids))
    found, starts = np.unique(ids[order], return_index=True)
    places = [p.tobytes() for p in np.split(place[order], starts[1:])] if len(starts) else []
    return pa.table({"doc_id": pa.array(found, pa.int64()), "places": pa.array(places, pa.binary())})


def remove_repeats(docs: DataFrame, width: int = 20, keep_spacing: bool = True) -> DataFrame:
    """Cut repeated passages out of all texts but the first that has them.

    A word goes if a window of ``width`` words that covers it also starts
    earlier (see ``repeated_windows``). All windows are judged on the input.
    Returns the columns ``doc_id, text, n_words, n_removed``. What is kept has its
    own white space, or one space between words without ``keep_spacing``.

    A null text counts as empty. Rows without an id stay whole. Rows that
    share an id count as one document: a place that repeats in one of them is
    cut from all.
    """
    return _without(docs.select("doc_id", "text"), repeated_windows(docs, width), width, keep_spacing, "doc_id")


def cut_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text`` (see ``remove_repeats``). Null texts become empty."""
    return unpacked(_without(carrying(docs), repeated_windows(docs, width), width, True, "row"), docs.columns)


def _without(docs: DataFrame, repeated: DataFrame, width: int, keep_spacing: bool, keep: str) -> DataFrame:
    marked = docs.join(repeated, "doc_id", "left").select(keep, F.struct("text", "places").alias("marked"))

    def cut(row: dict) -> tuple[str, int, int]:
        text, places = row["text"] or "", row["places"]
        words = text.encode("utf-8").split()
        if not places:
            return text if keep_spacing else b" ".join(words).decode("utf-8"), len(words), 0
        edges = np.zeros(len(words) + width + 1, np.int64)
        start = np.frombuffer(places, np.int32)
        start = np.unique(start[start < len(words)])
        edges[start] += 1
        edges[start + width] -= 1
        kept = (edges.cumsum()[: len(words)] == 0).nonzero()[0].tolist()
        if keep_spacing:
            ends = [m.start() for m in _WORD.finditer(text)] + [len(text)]
            return "".join(text[ends[k] : ends[k + 1]] for k in kept), len(words), len(words) - len(kept)
        return b" ".join(words[k] for k in kept).decode("utf-8"), len(words), len(words) - len(kept)

    return map_values(marked, "marked", "text string, n_words long, n_removed long", lambda: lambda rows: list(zip(*map(cut, rows))), keep=(keep,))
