"""Campaign reach from stored daily summaries, and clients who come back."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.functions.geo import id_prefix
from pingcast.functions.time import utc_date

#: Log2 of a sketch's buckets: a standard error of 1.1 % in at most 8 KB a campaign and day.
SKETCH_LG_K = 13


def daily_reach(pairs: DataFrame) -> DataFrame:
    """One summary of the clients near each campaign on each UTC day: ``adv_campaign_id, day, clients``.

    ``clients`` is a sketch. Sketches of any days can be merged, and a client
    in several of them counts once.
    """
    return pairs.groupBy("adv_campaign_id", utc_date(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg("client_id", SKETCH_LG_K).alias("clients")
    )


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Approximate distinct clients over each day with a summary and the ``days - 1`` before it."""
    counted = summaries.select("adv_campaign_id", "clients", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"))
    merged = counted.join(summaries.select("adv_campaign_id", "day"), ["adv_campaign_id", "day"], "left_semi")
    return merged.groupBy("adv_campaign_id", "day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("clients")
    )


def offer_returns(pairs: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Per campaign: client-id prefixes offered it, and those that came near it again on a later UTC day.

    The offer is made at the first match, so a prefix has returned exactly
    when its last match is on a later day than its first.
    """
    spans = pairs.groupBy("adv_campaign_id", id_prefix(F.col("client_id"), prefix_len).alias("client_id")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    return spans.groupBy("adv_campaign_id").agg(
        F.count("*").alias("offered"), F.count_if(utc_date(F.col("last")) > utc_date(F.col("first"))).alias("returned")
    )
