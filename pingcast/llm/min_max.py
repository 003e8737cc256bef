"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each of K permutations gives two values of a document's signature: the
smallest and the greatest hash of its shingles. Both agree between two
documents with a probability equal to their Jaccard similarity, so 2K values
cost K evaluations. Bands of four values put documents into buckets, and there
are so many bands that a pair at the threshold is missed once in a billion.

Buckets only say which documents to compare. Those connected over buckets form
a neighbourhood, and inside it links are confirmed on the full sets.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import map_values
from pingcast.llm.components import components
from pingcast.llm.storage import Scratch, shuffle_width
from pingcast.llm.text import WordHashes

_BAND = 4
_MISSED = 1e-9
#: Shingles that one task compares at once, eight bytes each.
_GROUP_SHINGLES = 2_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STIR = np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """The different runs of ``width`` words, A-Z in lower case, as sorted 64-bit hashes.

    A text of fewer words has one: all its words. One without words has none.
    """
    words = hashes.of((text or "").encode("utf-8").lower().split())
    width = min(width, len(words))
    total = np.full(len(words) - width + 1 if width else 0, width, np.uint64)
    for at in range(width):
        total = total * _FACTOR + words[at : at + len(total)]
    total = (total ^ (total >> np.uint64(32))) * _STIR
    return np.unique(total ^ (total >> np.uint64(29)))


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair with this similarity once in a billion; an even number."""
    return 2 * math.ceil(math.log(_MISSED) / math.log1p(-(similarity**_BAND)) / 2)


def _signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row of band keys for each set; none may be empty."""
    draw = np.random.default_rng(42)
    factors, terms = draw.integers(0, 2**64, (2, bands * _BAND // 2), np.uint64)
    stream = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((2, len(factors), len(sets)), np.uint64)
    for k, (factor, term) in enumerate(zip(factors | np.uint64(1), terms, strict=True)):
        permuted = stream * factor + term
        values[0, k] = np.minimum.reduceat(permuted, starts)
        values[1, k] = np.maximum.reduceat(permuted, starts)
    keys = np.zeros((bands, len(sets)), np.uint64)
    for part in values.reshape(bands, _BAND, len(sets)).swapaxes(0, 1):
        keys = (keys ^ (keys >> np.uint64(31))) * _FACTOR + part
    return keys.T


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, group_shingles: int = _GROUP_SHINGLES) -> DataFrame:
    """Group documents that share most of their shingles: ``doc_id, n_shingles, component_id, kept``.

    A document's set has its different runs of ``words`` words. Two documents link
    when their sets' intersection has at least ``similarity`` (in whole percent)
    of the union. ``component_id`` is the smallest ``doc_id`` that can be reached
    over links, the document itself included, and ``kept`` marks it.

    ``docs`` needs ``doc_id`` (long) and ``text``. Every row gives one row. A
    text that is null or has no words links with nothing. Rows without an id link
    with nothing either and are kept. Rows that share an id count as linked.
    Neighbourhoods of more than ``group_shingles`` shingles are compared in
    parts, without loss.
    """
    scratch = Scratch(docs.sparkSession, "min-max")
    percent = round(100 * similarity)

    def setup():
        hashes, bands = WordHashes(), band_count(similarity)

        def work(texts: list) -> tuple:
            sets = [shingle_set(text, words, hashes) for text in texts]
            filled = [s for s in sets if len(s)]
            keys = iter(_signatures(filled, bands).view(np.int64) if filled else [])
            return (
                [len(s) for s in sets],
                [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                [next(keys) if len(s) else None for s in sets],
            )

        return work

    prints = scratch.keep(map_values(docs, "text", "n_shingles long, set_id binary, bands array<long>", setup), "prints")
    classes = prints.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "bands"), "doc_id").alias("first")
    )
    classes = scratch.keep(classes.select("set_id", "first.*"), "classes")
    members = _neighbourhoods(classes, scratch, group_shingles)
    links = scratch.keep(_confirmed(docs, members, words, percent), "confirmed")
    links = links.union(_rest_confirmed(docs, members, links, words, percent, group_shingles, scratch))
    roots = components(links, scratch)
    named = classes.join(roots, classes.doc_id == roots.node, "left").select("set_id", F.coalesce("root", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return prints.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _neighbourhoods(classes: DataFrame, scratch: Scratch, group_shingles: int) -> DataFrame:
    """Documents that buckets connect: ``doc_id, root, n_shingles``, and the parts to compare.

    A neighbourhood has ``parts`` parts and each document belongs to ``part``.
    ``hub`` is the document that shares its buckets with most others.
    """
    keys = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = keys.groupBy("band", "key").agg(F.min("doc_id").alias("low"), F.count("*").alias("size")).where("size > 1")
    near = scratch.keep(
        keys.join(buckets, ["band", "key"]).groupBy("doc_id").agg(F.collect_set("low").alias("lows"), F.sum("size").alias("crowd")), "near"
    )
    roots = components(near.select("doc_id", F.explode("lows")), scratch.inside("neighbourhoods"))
    members = (
        near.join(classes.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")
        .join(roots, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", F.coalesce("root", "doc_id").alias("root"), "n_shingles", "crowd")
    )
    sizes = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / group_shingles).cast("int").alias("parts"), F.max_by("doc_id", F.struct("crowd", "doc_id")).alias("hub")
    )
    return scratch.keep(members.join(sizes, "root").withColumn("part", _part("parts")), "members")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _confirmed(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each part of a neighbourhood, and between any document and the hub."""
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
    hubs = members.where("doc_id = hub and parts > 1").select("doc_id", "root", F.explode(others).alias("part"))
    dealt = members.select("doc_id", "root", "part").union(hubs).withColumn("against", F.lit(0))
    return _links(docs, dealt, words, percent)


def _rest_confirmed(docs: DataFrame, members: DataFrame, links: DataFrame, words: int, percent: int, group_shingles: int, scratch: Scratch) -> DataFrame:
    """Links between parts, for documents of large neighbourhoods that no link connects with the hub yet."""
    large = members.where("parts > 1")
    if large.isEmpty():
        return links.limit(0)
    found = components(links, scratch.inside("parts"))
    placed = large.join(found, large.doc_id == found.node, "left").select(large["*"], F.coalesce(found.root, "doc_id").alias("component"))
    placed = scratch.keep(placed, "placed")
    hubs = placed.where("doc_id = hub").select("root", F.col("component").alias("main"))
    rest = placed.join(hubs, "root").where("component != main")
    rounds = rest.groupBy("root").agg(F.ceil(F.sum("n_shingles") / group_shingles).cast("int").alias("rounds"))
    rest = rest.join(rounds, "root").withColumn("against", _part("rounds"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asked = rest.select("doc_id", "root", each("parts").alias("part"), "against")
    everyone = placed.join(rounds, "root").select("doc_id", "root", "part", each("rounds").alias("against"))
    return _links(docs, asked.union(everyone).distinct(), words, percent)


def _links(docs: DataFrame, dealt: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect the similar documents of each group: ``low, high``.

    A group has one root, part and against. Tasks read it as a stream, one group at a time.
    """
    group = ["root", "part", "against"]
    # The number of near-duplicates grows with the corpus, so they are never sent to every task.
    texts = docs.select("doc_id", "text").join(dealt.hint("merge"), "doc_id").select(*group, "doc_id", "text")
    placed = texts.repartition(shuffle_width(docs.sparkSession), *group).sortWithinPartitions(*group)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, current, ids, sets = WordHashes(), None, [], []
        for batch in batches:
            for *key, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != current:
                    yield _batch(_connections(ids, sets, percent))
                    current, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text, words, hashes))
        yield _batch(_connections(ids, sets, percent))

    return placed.mapInArrow(run, "low long, high long")


def _batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1, initial=2**63 - 1)), pa.array(pairs.max(axis=1, initial=-(2**63)))], ["low", "high"])


def _connections(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all links between similar sets would connect.

    A document is compared with all others at once, over lists of which sets have
    a shingle. That goes on until all documents that were not compared are connected:
    links among them can add nothing.
    """
    if len(ids) < 2:
        return []
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)[code.argsort(kind="stable")]
    ends = count.cumsum()
    codes = np.split(code, sizes.cumsum()[:-1])
    central = np.array([count[c].mean() if len(c) else 0 for c in codes])
    label, waiting, links = np.arange(len(ids)), np.ones(len(ids), bool), []
    at = int(central.argmax())
    while True:
        waiting[at] = False
        holders = [owner[end - n : end] for end, n in zip(ends[codes[at]].tolist(), count[codes[at]].tolist(), strict=True)]
        both = np.bincount(np.concatenate(holders), minlength=len(ids)) if holders else np.zeros(len(ids), np.int64)
        similar = (both > 0) & (100 * both >= percent * (sizes + sizes[at] - both))
        joined, first = np.unique(label[similar], return_index=True)
        links += [(ids[at], ids[k]) for k in similar.nonzero()[0][first].tolist() if label[k] != label[at]]
        label[np.isin(label, joined)] = label[at]
        # Next comes a document outside the largest group of those that are connected.
        apart = waiting & (label != np.bincount(label).argmax())
        if not apart.any():
            return links
        at = int(np.where(apart, central, -1).argmax())
