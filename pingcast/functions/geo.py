"""Great-circle distance and point checks, in native column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the distance formula.
EARTH_RADIUS_M = 6371000.0


def valid_point(lat: Column, lon: Column) -> Column:
    """True for a finite point with lat in [-90, 90] and lon in [-180, 180]."""
    return F.coalesce(
        ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0),
        F.lit(False),
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``a`` is capped at 1 so that near-antipodal points, where rounding can
    push it above 1, give a finite distance instead of NaN.
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.atan2(F.sqrt(a), F.sqrt(1.0 - a)) * (2.0 * EARTH_RADIUS_M)


def whole_metres(distance: Column) -> Column:
    """Distance with its fraction dropped, as an int; null if not finite."""
    return distance.try_cast("int")


def id_prefix(col: Column, n: int = 6) -> Column:
    """The first ``n`` characters of an id; shorter ids stay whole."""
    return F.substring(col, 1, n)
