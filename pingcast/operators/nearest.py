"""The k nearest sites of every point, however far away they are.

Sites are cut into blocks of about equal number, so that a block is small
where sites are dense. A point first looks into the block that is closest to
it. The distance to its k-th site there bounds the search: only blocks that
begin within it can hold nearer ones, mostly one to three.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingcast.functions.geo import haversine_m, valid_point, whole_metres
from pingcast.operators.proximity import cartesian
from pingcast.session import new_run_dir

_XYZ = ["x", "y", "z"]
_TOGETHER = 256
_GROUP_POINTS = 20_000
# Sites in the same whole metre tie, and a chord grows no faster than its arc; one more metre absorbs rounding.
_SLACK_M = 2.0


def nearest_sites(points: DataFrame, sites: DataFrame, k: int, block_sites: int = 1000) -> DataFrame:
    """Each point's ``k`` nearest sites: the point's ``key``, ``rank`` (from 1), ``site`` and ``distance``.

    ``points`` has ``key`` (unique), ``lat`` and ``lon``; ``sites`` has
    ``site`` (unique), ``point_lat`` and ``point_lon``. Distances are whole
    metres; ties go to the smallest site. A point has fewer rows only if there
    are fewer sites with a usable position. Points without one give no rows.
    """
    spark, run = points.sparkSession, new_run_dir(points.sparkSession, "nearest_sites")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    blocks = kept(_blocks(_placed(sites.select("site", "point_lat", "point_lon"), "point_lat", "point_lon"), k, block_sites), "blocks")
    boxes = Boxes(blocks)
    asking = kept(_placed(points.select("key", "lat", "lon"), "lat", "lon"), "points")
    closest = F.pandas_udf(lambda x, y, z: pd.Series(boxes.closest(np.stack([x, y, z], axis=1)), dtype="Int64"), "long")
    bounds = _searched(asking.select("key", *_XYZ, closest(*_XYZ).alias("block"), F.lit(math.inf).alias("reach")), blocks, k)
    bounded = asking.join(kept(bounds.select("key", "reach"), "bounds"), "key")
    within = F.pandas_udf(lambda x, y, z, r: pd.Series(boxes.within(np.stack([x, y, z], axis=1), r.to_numpy(), k), dtype=object), "array<long>")
    near = _searched(bounded.select("key", *_XYZ, F.explode(within(*_XYZ, "reach")).alias("block"), "reach"), blocks, None)
    pairs = near.select("key", "site").join(asking.select("key", "lat", "lon"), "key").join(blocks.select("site", "point_lat", "point_lon"), "site")
    distance = whole_metres(haversine_m(F.col("lat"), F.col("lon"), F.col("point_lat"), F.col("point_lon")))
    order = Window.partitionBy("key").orderBy("distance", "site")
    ranked = pairs.withColumn("distance", distance).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("key", "rank", "site", "distance")


def _placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """The rows with a usable position, with their place in space."""
    place = [v.alias(name) for v, name in zip(cartesian(F.col(lat), F.col(lon)), _XYZ)]
    return df.where(valid_point(F.col(lat), F.col(lon))).select("*", *place)


def _blocks(sites: DataFrame, k: int, size: int) -> DataFrame:
    """The sites with their ``block``: strips of longitude, cut by latitude. Of sites at one place, the first ``k`` are enough."""
    place = Window.partitionBy("point_lat", "point_lon").orderBy("site")
    sites = sites.withColumn("nth", F.row_number().over(place)).where(F.col("nth") <= k).drop("nth")
    strips = max(1, round(math.sqrt(sites.count() / size)))
    shares = [n / strips for n in range(1, strips)]
    cuts = (sites.agg(F.percentile_approx("point_lon", shares, 100 * strips)).first()[0] or []) if shares else []
    strip = F.pandas_udf(lambda lon: pd.Series(np.searchsorted(cuts, lon), dtype="int32"), "int")
    along = Window.partitionBy("strip").orderBy("point_lat", "point_lon", "site")
    tile = F.floor((F.row_number().over(along) - 1) / size)
    return sites.withColumn("strip", strip("point_lon")).withColumn("block", F.col("strip") * F.lit(1 << 32) + tile).drop("strip")


class Boxes:
    """The bounds of all blocks in space."""

    def __init__(self, blocks: DataFrame):
        edges = [bound(c) for bound in (F.min, F.max) for c in _XYZ]
        rows = blocks.groupBy("block").agg(F.count("*"), *edges).orderBy("block").collect()
        self.blocks, self.sizes = (np.array([row[n] for row in rows], np.int64) for n in (0, 1))
        self.low, self.high = (np.array([row[n : n + 3] for row in rows], float).reshape(-1, 3) for n in (2, 5))

    def _gaps(self, places: np.ndarray) -> np.ndarray:
        """How far each block is from each place, at least."""
        at = places[:, None]
        return np.linalg.norm(np.maximum(np.maximum(self.low - at, at - self.high), 0), axis=2)

    def closest(self, places: np.ndarray) -> list[int | None]:
        """The block to look into first."""
        if not len(self.blocks):
            return [None] * len(places)
        parts = (places[n : n + _TOGETHER] for n in range(0, len(places), _TOGETHER))
        return [block for part in parts for block in self.blocks[self._gaps(part).argmin(axis=1)].tolist()]

    def within(self, places: np.ndarray, reach: np.ndarray, k: int) -> list[list[int]]:
        """All blocks that can hold one of the ``k`` nearest sites, the k-th being no farther than ``reach``."""
        out = []
        for n in range(0, len(places), _TOGETHER):
            part, most = places[n : n + _TOGETHER], reach[n : n + _TOGETHER].copy()
            for row in np.isinf(most).nonzero()[0]:
                # The first block had too few sites. Those that end first have enough.
                ends = np.linalg.norm(np.maximum(abs(part[row] - self.low), abs(part[row] - self.high)), axis=1)
                order = ends.argsort()
                enough = np.searchsorted(self.sizes[order].cumsum(), k)
                most[row] = ends[order[enough]] if enough < len(order) else math.inf
            out += [self.blocks[near].tolist() for near in self._gaps(part) <= most[:, None] + _SLACK_M]
        return out


def _searched(asking: DataFrame, blocks: DataFrame, k: int | None) -> DataFrame:
    """Look for sites in one block for each row of ``asking`` (``key, x, y, z, block, reach``).

    With ``k``: ``key`` and ``reach``, the distance to the k-th site, infinite if there are fewer.
    Without: ``key, reach, site`` for all sites within ``reach``. Blocks asked
    by many points are copied, so that no task gets them all.
    """
    shares = asking.groupBy("block").agg(F.ceil(F.count("*") / _GROUP_POINTS).cast("int").alias("shares"))
    left = asking.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("key"), "shares").cast("int")).drop("shares")
    right = blocks.join(shares, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "site", *_XYZ)

    def search(points: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
        found, where, names = [], sites[_XYZ].to_numpy(), sites["site"].to_numpy()
        for n in range(0, len(points), _TOGETHER):
            part = points.iloc[n : n + _TOGETHER]
            far = np.linalg.norm(part[_XYZ].to_numpy()[:, None] - where, axis=2)
            if k is None:
                row, site = (far <= part["reach"].to_numpy()[:, None] + _SLACK_M).nonzero()
                found.append(part[["key", "reach"]].iloc[row].assign(site=names[site]))
            else:
                reach = np.partition(far, k - 1, axis=1)[:, k - 1] if len(sites) >= k else math.inf
                found.append(part[["key"]].assign(reach=reach, site=0))
        return pd.concat(found) if found else pd.DataFrame({"key": [], "reach": [], "site": []})

    kind = {field.name: field.dataType.simpleString() for field in [asking.schema["key"], blocks.schema["site"]]}
    return left.groupBy("block", "share").cogroup(right.groupBy("block", "share")).applyInPandas(search, f"key {kind['key']}, reach double, site {kind['site']}")
