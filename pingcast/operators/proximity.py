"""Distance join of points to sites, as an equi-join on a 3-D grid.

A theta join on great-circle distance would compare every point with every
site. Instead both sides are mapped to Cartesian coordinates on the sphere
and cut into cubes whose side is twice the search reach. A point lies in
exactly one cube; a site is copied to every cube that its reach touches on
each axis (normally 2 x 2 x 2). A chord is never longer than its arc, so
every pair within reach shares a cube, and since a point has one cube no
pair repeats. The exact haversine test then runs only on the candidates.
Poles and the 180th meridian need no special case.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingcast.functions.geo import EARTH_RADIUS_M, haversine_m, valid_point, whole_metres

CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")


def cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """A position on the sphere as x, y and z in metres from its centre."""
    la, lo = F.radians(lat), F.radians(lon)
    return (
        F.lit(EARTH_RADIUS_M) * F.cos(la) * F.cos(lo),
        F.lit(EARTH_RADIUS_M) * F.cos(la) * F.sin(lo),
        F.lit(EARTH_RADIUS_M) * F.sin(la),
    )


def _reach(radius_m: float) -> float:
    # A whole-metre distance <= radius_m means an arc shorter than
    # radius_m + 1; one more metre absorbs floating-point rounding.
    return float(radius_m) + 2.0


def point_cells(df: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    """Add the grid cube that each point lies in."""
    side = 2.0 * _reach(radius_m)
    xyz = cartesian(F.col(lat), F.col(lon))
    return df.select(
        "*", *[F.floor(v / side).alias(name) for v, name in zip(xyz, CELL_COLUMNS)]
    )


def site_cells(df: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    """Copy each site to every grid cube within reach of it."""
    reach = _reach(radius_m)
    side = 2.0 * reach
    xyz = cartesian(F.col(lat), F.col(lon))
    out = df.select("*", *[v.alias(f"_v{i}") for i, v in enumerate(xyz)])
    for i, name in enumerate(CELL_COLUMNS):
        v = F.col(f"_v{i}")
        out = out.withColumn(name, F.explode(F.sequence(F.floor((v - reach) / side), F.floor((v + reach) / side))))
    return out.drop("_v0", "_v1", "_v2")


def proximity_join(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float = 1000,
    point_lat: str = "lat",
    point_lon: str = "lon",
    site_lat: str = "point_lat",
    site_lon: str = "point_lon",
) -> DataFrame:
    """Every (point, site) pair whose whole-metre distance is at most ``radius_m``.

    Output: all point columns, all site columns, then ``distance`` (int,
    metres, fraction dropped). Points or sites with a null, non-finite or
    out-of-range position never match. Column names of the two sides must
    differ. Both sides shuffle on the cube: Spark sizes the sites without
    their copies, so it would broadcast tables that a driver can't hold.
    Points may be a stream; sites must be a static table.
    """
    pts = point_cells(points.where(valid_point(F.col(point_lat), F.col(point_lon))), point_lat, point_lon, radius_m)
    good_sites = sites.where(valid_point(F.col(site_lat), F.col(site_lon)))
    cells = site_cells(good_sites, site_lat, site_lon, radius_m)
    joined = pts.join(cells.hint("merge"), list(CELL_COLUMNS), "inner")
    distance = whole_metres(haversine_m(F.col(point_lat), F.col(point_lon), F.col(site_lat), F.col(site_lon)))
    out_cols = points.columns + sites.columns
    return joined.select(*out_cols, distance.alias("distance")).where(F.col("distance") <= radius_m)
