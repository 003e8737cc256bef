"""Near-duplicate documents by covering locality-sensitive hashing of SimHashes.

Two fingerprints that differ in at most r bits agree on all bits that one of
2^(r+1) - 1 masks selects. The masks come from a linear code: bit i carries a
non-zero vector of r + 1 bits, and mask v selects the bits whose vector has an
odd inner product with v. Any r vectors leave some v orthogonal to them all,
so no pair within the radius is missed, and each mask still selects half of
the bits.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.batches import map_values
from pingcast.llm.components import components
from pingcast.llm.signatures import distance, hex_text, majority, shingle_hashes, signed
from pingcast.llm.storage import Scratch, shuffle_width


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Masks of which one hides all differences of any pair within ``radius``."""
    vectors = (1 << (radius + 1)) - 1
    return [
        signed(sum(1 << i for i in range(bits) if (i % vectors + 1 & v).bit_count() % 2))
        for v in range(1, vectors + 1)
    ]


def near_duplicates(docs: DataFrame, words: int = 5, radius: int = 3, bucket_limit: int = 20_000) -> DataFrame:
    """Every document's fingerprint and group: ``doc_id, fingerprint, component_id``.

    The fingerprint is the SimHash of the runs of ``words`` words of the whole
    text; without words it is zero. Documents link when their fingerprints
    differ in at most ``radius`` bits, and ``component_id`` is the smallest
    ``doc_id`` that can be reached over links, the document itself included.

    ``docs`` needs ``doc_id`` (long) and ``text``. Every row gives one row. A
    null text counts as empty. Rows without an id take part, but no group is
    named after them: a group of such rows alone has a null ``component_id``.
    Buckets of more than ``bucket_limit`` different fingerprints are split
    further, without loss.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")

    def setup():
        return lambda texts: [[signed(majority(shingle_hashes(t or "", words))) for t in texts]]

    prints = scratch.keep(map_values(docs, "text", "fingerprint long", setup), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(classes.select("fingerprint"), radius, bucket_limit), scratch)
    # These tables grow with the documents, so none of them may go through the driver as a broadcast.
    grouped = classes.join(roots.hint("merge"), classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = grouped.join(named.hint("merge"), "root").select("fingerprint", "component_id")
    return prints.join(of_print.hint("merge"), "fingerprint").select("doc_id", hex_text(F.col("fingerprint")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 5, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without those whose group has a document with a smaller id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, words, radius)
    # Written first, so that Spark knows the size and need not move all texts to drop a few.
    dropped = Scratch(docs.sparkSession, "duplicates").keep(groups.where("doc_id != component_id").select("doc_id"), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def fingerprint_links(prints: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Links that connect different fingerprints within ``radius``: ``low, high``.

    ``prints`` has one column of distinct longs. Within a bucket the links form
    a forest, not all pairs: they connect exactly what pairs would connect.
    """
    masks = covering_masks(radius)
    value = F.col(prints.columns[0])
    tables = prints.select(value.alias("value"), F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))
    buckets = tables.groupBy("table", "key").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("size")
    )
    pairs = buckets.where((F.col("size") == 2) & (distance(F.col("low"), F.col("high")) <= radius)).select("low", "high")
    # Spark takes the rows of an exploded array for one, so it would send far too large tables to every task.
    members = tables.join(buckets.where("size > 2").select("table", "key", "size").hint("merge"), ["table", "key"])
    usual = members.where(F.col("size") <= bucket_limit).select("table", "key", "value")
    placed = usual.repartition(shuffle_width(prints.sparkSession), "table", "key").sortWithinPartitions("table", "key", "value")
    forests = placed.mapInArrow(_forests(radius), "low long, high long")
    return pairs.union(forests).union(_crowded_links(members.where(F.col("size") > bucket_limit), masks, radius)).distinct()


def _forests(radius: int):
    """Connects the members of each run of rows with one table and key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([np.asarray(column, np.int64) for column in batch.columns])
            held = np.concatenate([held, rows], axis=1)
            new = (held[:2, 1:] != held[:2, :-1]).any(axis=0).nonzero()[0] + 1
            if len(new):
                yield _batch([_forest(part, radius) for part in np.split(held[2, : new[-1]], new[:-1])])
                held = held[:, new[-1] :]
        if held.shape[1]:
            yield _batch([_forest(held[2], radius)])

    return run


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    links, rest, reached, root = [], values, [], 0
    while len(rest):
        if not reached:
            root, rest = int(rest[0]), rest[1:]
            reached = [root]
        near = np.bitwise_count((rest ^ reached.pop()).view(np.uint64)) <= radius
        if near.any():
            found = rest[near].tolist()
            links += [(root, value) for value in found]
            reached += found
            rest = rest[~near]
    return links


def _batch(forests: list[list[tuple[int, int]]]) -> pa.RecordBatch:
    links = np.array([link for forest in forests for link in forest], np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["low", "high"])


def _crowded_links(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links within very large buckets, in work proportional to their size.

    Two values within the radius share a midpoint: one lies within half of it
    (rounded down), the other within half (rounded up). All values near a
    midpoint therefore link to the smallest of those that are nearest.
    """
    flips = [(table, signed(flip), flip.bit_count()) for table, mask in enumerate(masks) for flip in _flips(mask, (radius + 1) // 2)]
    table = members.sparkSession.createDataFrame(pd.DataFrame(flips, columns=["table", "flip", "off"]), "table int, flip long, off int")
    points = members.join(F.broadcast(table), "table").select("table", "value", F.col("value").bitwiseXOR(F.col("flip")).alias("point"), "off")
    centres = points.where(F.col("off") <= radius // 2).groupBy("table", "point").agg(F.min("value").alias("low"))
    return points.join(centres.hint("merge"), ["table", "point"]).where("low != value").select("low", F.col("value").alias("high")).distinct()


def _flips(mask: int, most: int) -> list[int]:
    free = [1 << i for i in range(64) if not mask >> i & 1]
    return [sum(bits) for n in range(most + 1) for bits in combinations(free, n)]
