"""Campaigns as they stood at any moment, from their table and its edits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingcast.functions.geo import id_prefix
from pingcast.functions.time import now
from pingcast.operators.dedup import first_per_key, last_per_key
from pingcast.operators.offers import campaign_details
from pingcast.operators.proximity import proximity_join
from pingcast.schemas import OFFER_COLUMNS

CAMPAIGN_COLUMNS = ("id", "name", "description", "start_time", "end_time", "point_lat", "point_lon")


def campaign_versions(campaigns: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state a campaign has been in, with the time for which it held.

    ``changes`` holds one row per edit: ``change_id``, ``changed_at``, ``id``,
    ``deleted`` and the campaign's columns after it. Returns the campaign
    columns, ``change_id`` (null for the row in ``campaigns``), ``valid_from``
    (null: since ever) and ``valid_to`` (exclusive; null: until further notice).
    Edits count by ``changed_at``, in whatever order they were written; of
    several at one instant the greatest ``change_id`` holds. While a campaign
    is withdrawn it has no version.
    """
    edits = last_per_key(changes.select(*CAMPAIGN_COLUMNS, "change_id", "changed_at", "deleted"), ["id", "changed_at"], ["change_id"])
    first = campaigns.select(
        *CAMPAIGN_COLUMNS, F.lit(None).cast("long").alias("change_id"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(False).alias("deleted")
    )
    in_order = Window.partitionBy("id").orderBy(F.col("changed_at").asc_nulls_first())
    states = first.unionByName(edits).withColumn("valid_to", F.lead("changed_at").over(in_order))
    return states.where(~F.col("deleted")).select(*CAMPAIGN_COLUMNS, "change_id", F.col("changed_at").alias("valid_from"), "valid_to")


def offers_by_version(pings: DataFrame, versions: DataFrame, radius_m: float = 1000, prefix_len: int = 6, as_of=None) -> DataFrame:
    """One offer per client-id prefix and campaign, each ping meeting the campaign as it stood then.

    The offer comes from the match with the earliest event time, then the
    smallest distance, and carries that version's columns and ``change_id``.
    A ping at the very instant of an edit meets the edited campaign.
    """
    sites = versions.select(F.col("id").alias("adv_campaign_id"), "point_lat", "point_lon", "change_id", "valid_from", "valid_to")
    holds = F.coalesce(F.col("valid_from") <= F.col("timestamp"), F.lit(True)) & F.coalesce(F.col("timestamp") < F.col("valid_to"), F.lit(True))
    pairs = proximity_join(pings.select("client_id", "timestamp", "lat", "lon"), sites, radius_m).where(holds)
    keyed = pairs.select(id_prefix(F.col("client_id"), prefix_len).alias("client_id"), "adv_campaign_id", "timestamp", "distance", "change_id")
    firsts = first_per_key(keyed, ["client_id", "adv_campaign_id"], order_by=[F.col("timestamp"), F.col("distance")])
    # Null marks the campaign table's own row, and nulls do not join.
    version = [F.col("change_id").isNotNull().alias("_edited"), F.coalesce("change_id", F.lit(0)).alias("_change")]
    details = campaign_details(versions, *version)
    offers = firsts.select("*", *version).join(details, ["adv_campaign_id", "_edited", "_change"]).withColumn("created_at", now(as_of))
    return offers.select(*OFFER_COLUMNS, "change_id")
