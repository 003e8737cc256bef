"""Geo offers: campaigns matched to client pings by distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingcast.functions.geo import id_prefix
from pingcast.functions.time import now
from pingcast.operators.dedup import first_per_key
from pingcast.operators.proximity import proximity_join
from pingcast.schemas import OFFER_COLUMNS

PAIR_COLUMNS = ("client_id", "timestamp", "lat", "lon", "adv_campaign_id", "distance")


def campaign_sites(campaigns: DataFrame, with_validity: bool = False) -> DataFrame:
    """The narrow side of the distance join: campaign id and point.

    With ``with_validity`` the campaign's start and end times come along.
    """
    cols = [F.col("id").alias("adv_campaign_id"), "point_lat", "point_lon"]
    if with_validity:
        cols += [F.col("start_time").alias("_start"), F.col("end_time").alias("_end")]
    return campaigns.select(*cols)


def campaign_pairs(
    pings: DataFrame,
    campaigns: DataFrame,
    radius_m: float = 1000,
    with_validity: bool = False,
) -> DataFrame:
    """Every ping and campaign within ``radius_m``, with the whole-metre distance.

    ``pings`` has client_id, timestamp, lat, lon (batch or stream);
    ``campaigns`` is the geo campaign table. With ``with_validity`` a pair
    counts only when the ping's event time lies strictly inside the
    campaign's start and end; a null bound never holds.
    """
    sites = campaign_sites(campaigns, with_validity)
    pairs = proximity_join(
        pings.select("client_id", "timestamp", "lat", "lon"),
        sites,
        radius_m=radius_m,
    )
    if with_validity:
        inside = (F.col("timestamp") > F.col("_start")) & (F.col("timestamp") < F.col("_end"))
        pairs = pairs.where(F.coalesce(inside, F.lit(False)))
    return pairs.select(*PAIR_COLUMNS)


def campaign_details(campaigns: DataFrame, *keep: Column) -> DataFrame:
    """Campaign columns of an offer, renamed with the ``adv_campaign_`` prefix, and the columns ``keep``."""
    return campaigns.select(
        F.col("id").alias("adv_campaign_id"),
        F.col("name").alias("adv_campaign_name"),
        F.col("description").alias("adv_campaign_description"),
        F.col("start_time").alias("adv_campaign_start_time"),
        F.col("end_time").alias("adv_campaign_end_time"),
        F.col("point_lat").alias("adv_campaign_point_lat"),
        F.col("point_lon").alias("adv_campaign_point_lon"),
        *keep,
    )


def first_matches(pairs: DataFrame, prefix_len: int = 6, expire: bool = False) -> DataFrame:
    """One matching pair per client-id prefix and campaign: ``client_id, adv_campaign_id, timestamp, distance``.

    Batch: the pair with the earliest event time, then the smallest distance.
    Stream: the first pair to arrive; the key's state lives for the life of
    the query, or until the watermark passes it with ``expire``.
    """
    keyed = pairs.select(
        id_prefix(F.col("client_id"), prefix_len).alias("client_id"),
        "adv_campaign_id",
        "timestamp",
        "distance",
    )
    return first_per_key(
        keyed,
        ["client_id", "adv_campaign_id"],
        order_by=[F.col("timestamp"), F.col("distance")],
        expire=expire,
    )


def to_offers(
    pairs: DataFrame,
    campaigns: DataFrame,
    prefix_len: int = 6,
    as_of=None,
    expire: bool = False,
) -> DataFrame:
    """One offer per client-id prefix and campaign, with the offer columns.

    Clients sharing a prefix share one offer, which carries the pair that
    ``first_matches`` picks.
    ``created_at`` is ``as_of``, or the processing time of the query or
    micro-batch.
    """
    details = campaign_details(campaigns)
    offers = first_matches(pairs, prefix_len, expire).join(details, "adv_campaign_id", "inner").withColumn("created_at", now(as_of))
    return offers.select(*OFFER_COLUMNS)


def lost_to_lateness(offers: DataFrame, on_time_pairs: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Offers whose client-id prefix and campaign have no match among the pings that came in time."""
    kept = on_time_pairs.select(id_prefix(F.col("client_id"), prefix_len).alias("client_id"), "adv_campaign_id").distinct()
    return offers.join(kept, ["client_id", "adv_campaign_id"], "left_anti").select(*OFFER_COLUMNS)


def nearest_campaign(pairs: DataFrame) -> DataFrame:
    """Per ping, the campaign at the smallest whole-metre distance, ties to the smallest id."""
    best = F.min(F.struct("distance", "adv_campaign_id")).alias("_best")
    return pairs.groupBy("client_id", "timestamp").agg(best).select(
        "client_id", "timestamp", "_best.adv_campaign_id", "_best.distance"
    )


def offers_per_campaign(offers: DataFrame) -> DataFrame:
    """Per campaign: offers made and the nearest and farthest offer distance."""
    return offers.groupBy("adv_campaign_id").agg(
        F.count("*").alias("offers"),
        F.min("distance").alias("nearest"),
        F.max("distance").alias("farthest"),
    )


def offers_per_client(offers: DataFrame) -> DataFrame:
    """Per client-id prefix: campaigns offered and the nearest offer distance."""
    return offers.groupBy("client_id").agg(
        F.count("*").alias("campaigns"),
        F.min("distance").alias("nearest"),
    )


def campaign_overlap(campaigns: DataFrame, radius_m: float = 1000) -> DataFrame:
    """Unordered pairs of distinct campaigns within ``radius_m`` of each other."""
    a = campaigns.select(F.col("id").alias("id_a"), F.col("point_lat").alias("lat_a"), F.col("point_lon").alias("lon_a"))
    b = campaigns.select(F.col("id").alias("id_b"), F.col("point_lat").alias("lat_b"), F.col("point_lon").alias("lon_b"))
    pairs = proximity_join(a, b, radius_m, point_lat="lat_a", point_lon="lon_a", site_lat="lat_b", site_lon="lon_b")
    return pairs.where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "distance")
