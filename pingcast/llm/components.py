"""Connected components of a graph that no single machine has to hold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.llm.storage import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """For every node with a link: ``node, root``, the smallest node it can reach.

    ``links`` has two columns of node numbers, in any order, repeats allowed.
    Each round hangs all larger neighbours of a node onto its smallest one,
    then does the same among the smaller ones. The links so turn into stars
    after a number of rounds that grows with the logarithm of the graph. All
    joins shuffle: links grow with the input, and a broadcast would take them
    through the driver.
    """
    left, right = map(F.col, links.columns)
    stars = scratch.keep(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .where("node != root")
        .distinct(),
        "links-0",
    )
    before, after, round_no = None, _digest(stars), 0
    while before != after and after[0]:
        round_no += 1
        stars = scratch.keep(_small_star(_large_star(stars)), f"links-{round_no}")
        before, after = after, _digest(stars)
    return stars


def _digest(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select(F.col("root"), F.col("node"))).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.join(lowest.hint("merge"), "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("low", "node").alias("root"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    lowest = stars.groupBy("node").agg(F.min("root").alias("low"))
    moved = stars.join(lowest.hint("merge"), "node").where("root != low").select(F.col("root"), F.col("low"))
    return lowest.union(moved).toDF("node", "root").distinct()
