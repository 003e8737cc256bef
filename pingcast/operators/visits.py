"""Visits: how long clients stay near a campaign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def campaign_visits(pairs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Pings near a campaign put together into visits.

    ``pairs`` has ``client_id``, ``timestamp``, ``adv_campaign_id`` and
    ``distance``. A visit goes on while each ping follows the one before by at
    most ``gap_seconds``. One row per visit: ``visit_start``, ``visit_end``,
    ``pings`` and ``nearest``, the smallest distance.

    Pings within one stretch of ``gap_seconds`` on the clock always share a
    visit. They are combined first, in every task, so that even a client with
    a large share of all pings brings only a few rows a day to the step that
    joins the stretches at their edges.
    """
    stretches = pairs.groupBy(
        "client_id", "adv_campaign_id", F.floor(F.unix_seconds("timestamp") / gap_seconds).alias("stretch")
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("pings"), F.min("distance").alias("nearest"))
    history = Window.partitionBy("client_id", "adv_campaign_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(history))
    begins = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True))
    numbered = stretches.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(history))
    return (
        numbered.groupBy("client_id", "adv_campaign_id", "visit")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("pings").alias("pings"),
            F.min("nearest").alias("nearest"),
        )
        .drop("visit")
    )
