"""One message a day for each client, with all new geo offers of that day."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingcast.functions.time import utc_date
from pingcast.operators.campaigns import to_messages
from pingcast.operators.offers import campaign_pairs, first_matches
from pingcast.streaming.runner import BatchSink, fan_out

MATCH_SCHEMA = (
    T.StructType().add("client_id", "string").add("adv_campaign_id", "long").add("timestamp", "timestamp").add("distance", "integer")
)
DIGEST_SCHEMA = (
    T.StructType()
    .add("client_id", "string")
    .add("day", "date")
    .add("offers", "long")
    .add("campaigns", T.ArrayType(T.LongType()))
    .add("nearest", "integer")
)


def first_matches_sink(load_campaigns: Callable[[], DataFrame], path: str, radius_m: float = 1000, prefix_len: int = 6) -> BatchSink:
    """Micro-batch handler appending each client-id prefix's first match with every campaign to a table.

    One more row without client and campaign carries the latest event time of
    the pings, so that readers know how far the stream has come where no
    campaign is near. A repeated micro-batch adds its rows again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            matches = first_matches(campaign_pairs(batch, load_campaigns(), radius_m), prefix_len)
            clock = batch.agg(F.max("timestamp").alias("timestamp")).where("timestamp is not null")
            rows = matches.unionByName(clock, allowMissingColumns=True).select(*MATCH_SCHEMA.names)
            rows.write.mode("append").parquet(path)
        finally:
            batch.unpersist()

    return handle


def daily_digests(matches: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per client-id prefix and UTC day, the campaigns matched for the first time, nearest first.

    ``matches`` is a stream of the table that ``first_matches_sink`` writes.
    A day comes out once, when the watermark has passed its end. Which campaigns
    a prefix has had is kept for the life of the query, in the state store.
    """
    new = matches.withWatermark("timestamp", delay).dropDuplicates(["client_id", "adv_campaign_id"])
    near = F.array_sort(F.collect_list(F.struct("distance", "adv_campaign_id"))).alias("near")
    days = new.groupBy("client_id", F.window("timestamp", "1 day")).agg(F.count("adv_campaign_id").alias("offers"), near)
    return days.where("offers > 0").select(
        "client_id",
        utc_date(F.col("window.start")).alias("day"),
        "offers",
        F.col("near.adv_campaign_id").alias("campaigns"),
        F.col("near")[0]["distance"].alias("nearest"),
    )


def digest_delivery(write_digests: BatchSink, write_messages: BatchSink) -> BatchSink:
    """Micro-batch handler that stores digests and publishes each as a JSON message keyed by client."""
    return fan_out(write_digests, lambda batch, batch_id: write_messages(to_messages(batch, "client_id", exclude=()), batch_id))
