"""Busy areas that no campaign serves: dense grid cells grown together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.session import new_run_dir

#: Cells to a degree; a cell is at most 870 m wide and high.
CELLS_PER_DEGREE = 128
_AROUND = 360 * CELLS_PER_DEGREE
_CELL = ["cell_lat", "cell_lon"]


def unserved_pings(pings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pings (one per client and second) that are near no campaign."""
    return pings.join(pairs.select("client_id", "timestamp"), ["client_id", "timestamp"], "left_anti")


def busy_areas(pings: DataFrame, min_clients: int = 5) -> DataFrame:
    """Areas of touching cells with at least ``min_clients`` different clients each.

    Cells touch at edges and corners, across the 180th meridian too. One row
    per area: ``cell_lat, cell_lon`` (its cell with the most clients, ties to
    the smallest), ``cells``, ``clients`` (different ones in the whole area) and
    ``pings``. Pings are counted per cell and client first, so a crowded cell
    or a busy client is spread over many tasks.
    """
    spark, run = pings.sparkSession, new_run_dir(pings.sparkSession, "busy_areas")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    lon = F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))
    cell = [F.floor(v * CELLS_PER_DEGREE).cast("int").alias(n) for v, n in zip((F.col("lat"), lon), _CELL, strict=True)]
    counts = keep(pings.groupBy(*cell, "client_id").agg(F.count("*").alias("pings")), "counts")
    busy = counts.groupBy(*_CELL).agg(F.count("*").alias("clients")).where(F.col("clients") >= min_clients)
    busy = keep(busy.withColumn("area", F.struct(*_CELL)), "busy")
    areas = _grown_together(busy.select(*_CELL, "area"), keep)
    cells = busy.drop("area").join(areas, _CELL)
    centre = F.min_by(F.struct(*_CELL), F.struct(-F.col("clients"), *_CELL)).alias("centre")
    visits = counts.join(areas, _CELL).groupBy("area", "client_id").agg(F.sum("pings").alias("pings"))
    totals = visits.groupBy("area").agg(F.count("*").alias("clients"), F.sum("pings").alias("pings"))
    return cells.groupBy("area").agg(centre, F.count("*").alias("cells")).join(totals, "area").select("centre.*", "cells", "clients", "pings")


def _grown_together(cells: DataFrame, keep) -> DataFrame:
    """Name each cell's area after its smallest cell.

    In each round a cell takes the smallest name around it, and then the name
    that this cell has by now. Names so travel in steps that double.
    """
    steps = F.array(*[F.struct(F.lit(a).alias("up"), F.lit(b).alias("right")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    half = _AROUND // 2
    round_no = 0
    while True:
        spread = cells.select(*_CELL, "area", F.explode(steps).alias("step")).select(
            (F.col("cell_lat") + F.col("step.up")).alias("cell_lat"),
            (F.pmod(F.col("cell_lon") + F.col("step.right") + half, F.lit(_AROUND)) - half).alias("cell_lon"),
            "area",
        )
        nearby = spread.join(cells.select(*_CELL), _CELL, "left_semi").groupBy(*_CELL).agg(F.min("area").alias("near"))
        names = cells.select(F.struct(*_CELL).alias("near"), F.col("area").alias("further"))
        named = nearby.join(names, "near").join(cells, _CELL).select(*_CELL, F.least("near", "further").alias("new"), "area")
        named = keep(named, f"areas-{round_no}")
        cells, round_no = named.select(*_CELL, F.col("new").alias("area")), round_no + 1
        if named.where("new != area").isEmpty():
            return cells
