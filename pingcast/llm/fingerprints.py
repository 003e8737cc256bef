"""Document fingerprints whose distance tells how much two texts share.

A fingerprint is the SimHash of a text's terms, words and pairs of words, each
voting with a weight that grows slowly with how often it occurs. To find all
fingerprints within a few bits of given ones, the 64 bits are cut into two
blocks more than the radius. Differing bits touch at most ``radius`` blocks,
so some two blocks agree, and each table compares one choice of two.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingcast.llm.signatures import distance, signed, weighted_majority
from pingcast.llm.storage import shuffle_width
from pingcast.llm.text import WordHashes

_PAIR = np.uint64(0x9E3779B97F4A7C15)


class TermPrints:
    """Fingerprints texts; remembers the hashes of words it has seen."""

    def __init__(self):
        self.hashes = WordHashes()

    def of(self, text: str) -> int:
        words = self.hashes.of(text.encode("utf-8").lower().split())
        pairs = (words[:-1] * _PAIR) ^ words[1:]
        terms, counts = np.unique(np.concatenate([words, pairs * _PAIR]), return_counts=True)
        return signed(weighted_majority(terms, 1 + np.log(counts)))


def likeness(left: Column, right: Column) -> Column:
    """The estimated cosine between two texts' term vectors, from 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(left, right) * F.lit(np.pi / 64)))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows in the order of ``doc_id``, each beside the one that follows it.

    Returns ``part, borrowed, doc_id, text``, placed and sorted so that a task
    reads whole stretches of the order. The last row of a stretch, flagged as
    borrowed, is the first of the next stretch; that of the last stretch is
    the first of all. Rows without an id come first, equal ids in the order of
    their texts.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(place.alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = shuffle_width(docs.sparkSession)
    # More stretches than tasks, so that dealing them by hash comes out even.
    shares = [n / (4 * parts) for n in range(1, 4 * parts)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("place", shares, 40 * parts)).first()[0] or [], np.int64))
    stretch = F.pandas_udf(lambda places: pd.Series(cuts.searchsorted(places).astype(np.int32)), "int")
    placed = rows.withColumn("part", stretch("place"))
    firsts = sorted(placed.groupBy("part").agg(F.min("place").alias("first")).collect())
    lent = [(own["first"], before["part"]) for own, before in zip(firsts, firsts[-1:] + firsts[:-1])]
    # At most one row for each stretch, so this side is always small.
    heads = rows.join(F.broadcast(docs.sparkSession.createDataFrame(lent, "place long, part int")), "place")
    borrowed = heads.groupBy("part").agg(F.min("doc_id").alias("doc_id"), F.min("text").alias("text")).select(
        "part", F.lit(True).alias("borrowed"), "doc_id", "text"
    )
    own = placed.select("part", F.lit(False).alias("borrowed"), "doc_id", "text")
    return own.union(borrowed).repartition(parts, "part").sortWithinPartitions("part", "borrowed", "doc_id", "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of edited copies and of their neighbours.

    The edited copy of a text ends, for the last quarter of its characters, in
    the beginning of the next document's text. Returns ``doc_id, n_chars,
    edited, fingerprint, edited_fingerprint, next_fingerprint``, prints as longs.

    ``docs`` needs ``doc_id`` and ``text``. Every row gives one row; a null
    text counts as empty. For the order see ``with_next``.
    """
    schema = T._parse_datatype_string(
        "doc_id long, n_chars long, edited string, fingerprint long, edited_fingerprint long, next_fingerprint long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, current = TermPrints(), None
        for batch in batches:
            out = []
            for part, borrowed, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                following = (part, borrowed, doc_id, text, prints.of(text))
                if current and not current[1]:
                    out.append(_edited(current, following, prints))
                current = following
            columns = zip(*out) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.fieldNames())

    return with_next(docs).mapInArrow(run, schema)


def _edited(current: tuple, following: tuple, prints: TermPrints) -> tuple:
    _, _, doc_id, text, own = current
    quarter = len(text) // 4
    edited = text[: len(text) - quarter] + following[3][:quarter]
    return doc_id, len(text), edited, own, own if edited == text else prints.of(edited), following[4]


def near_counts(queries: DataFrame, prints: DataFrame, radius: int = 3) -> DataFrame:
    """For each query fingerprint, how many rows lie within ``radius`` bits.

    ``queries`` has distinct fingerprints in ``fingerprint``; ``prints`` has
    all distinct ones with their number of rows in ``rows``. Returns
    ``fingerprint, near``.
    """
    edges = [round(64 * n / (radius + 2)) for n in range(radius + 3)]
    blocks = [signed_range(a, b) for a, b in zip(edges, edges[1:])]
    masks = [signed(a | b) for a, b in combinations(blocks, 2)]

    def tables(df: DataFrame, name: str, *more: str) -> DataFrame:
        value = F.col("fingerprint")
        keys = F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks]))
        return df.select(value.alias(name), *more, keys.alias("table", "key"))

    asked, held = tables(queries, "asked"), tables(prints, "held", "rows")
    differing = F.col("asked").bitwiseXOR(F.col("held"))
    # A pair that agrees in several tables counts in the first.
    first = F.array_position(F.array(*[differing.bitwiseAND(F.lit(m)) == 0 for m in masks]), True) - 1
    near = (F.bit_count(differing) <= radius) & (first == asked["table"])
    pairs = asked.join(held, (asked["table"] == held["table"]) & (asked["key"] == held["key"]) & near)
    return pairs.groupBy(F.col("asked").alias("fingerprint")).agg(F.sum("rows").alias("near"))


def signed_range(low: int, high: int) -> int:
    """The number with the bits from ``low`` up to but without ``high`` set."""
    return (1 << high) - (1 << low)
