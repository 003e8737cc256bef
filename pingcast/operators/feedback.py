"""The feedback table: idempotent appends, merging and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingcast.operators.dedup import descending, first_per_key
from pingcast.schemas import CAMPAIGN_FIELDS, FEEDBACK_COLUMNS

DELIVERY_KEY = ("adv_campaign_id", "client_id")

# Unicode white space at either end of a reply.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def new_deliveries(candidates: DataFrame, feedback: DataFrame) -> DataFrame:
    """Notifications whose (campaign, client) pair the feedback table lacks.

    One row per remaining pair: the greatest ``datetime_created``, then the
    greatest end time, then the smallest other columns in column order.
    Appending the result and running again yields nothing, so a re-run or a
    restart after a partial write never delivers a pair twice.
    """
    seen = feedback.select(*DELIVERY_KEY)
    fresh = candidates.join(seen, list(DELIVERY_KEY), "left_anti")
    order = [
        descending(F.col("datetime_created")),
        descending(F.col("adv_campaign_datetime_end")),
        F.col("restaurant_id"),
        F.col("adv_campaign_content"),
        F.col("adv_campaign_owner"),
        F.col("adv_campaign_owner_contact"),
        F.col("adv_campaign_datetime_start"),
        F.col("trigger_datetime_created"),
    ]
    return first_per_key(fresh, list(DELIVERY_KEY), order_by=order).select(*FEEDBACK_COLUMNS)


def changed_since_delivery(current: DataFrame, subscribers: DataFrame, feedback: DataFrame) -> DataFrame:
    """Campaigns that recipients should hear of again: the campaign fields and ``client_id``.

    ``current`` holds the present version of each running campaign. A client
    who got an older version (by ``datetime_created``) and still follows the
    campaign's restaurant gives one row.
    """
    delivered = feedback.groupBy(*DELIVERY_KEY).agg(F.max("datetime_created").alias("_delivered"))
    newer = current.join(delivered, "adv_campaign_id").where(F.col("datetime_created") > F.col("_delivered"))
    followers = subscribers.select("client_id", "restaurant_id")
    return newer.join(followers, ["client_id", "restaurant_id"], "left_semi").select(*CAMPAIGN_FIELDS, "client_id")


def merge_feedback(feedback: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Existing feedback rows unchanged, plus new rows under fresh ids.

    New ids are distinct and greater than every existing id. They come from
    each row's partition and position, so no task sees more than its own
    rows; write the result once (it is not re-computable bit for bit).
    """
    old = feedback.select("id", *FEEDBACK_COLUMNS).withColumn(
        "trigger_datetime_created", F.col("trigger_datetime_created").cast("long")
    )
    top = feedback.agg(F.max("id")).first()[0] or 0
    fresh = new_rows.select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("id"), *FEEDBACK_COLUMNS
    )
    return old.unionByName(fresh)


def duplicate_deliveries(feedback: DataFrame) -> DataFrame:
    """(campaign, client) pairs held more than once, with their ids ascending."""
    return (
        feedback.groupBy(*DELIVERY_KEY)
        .agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def replied(col: Column) -> Column:
    """True when a reply has text after removing white space at both ends."""
    return F.coalesce(F.length(F.regexp_replace(col, _EDGE_SPACE, "")) > 0, F.lit(False))


def opted_out(feedback: Column) -> Column:
    """True when a reply is the word unsubscribe, in any case, with white space around it allowed."""
    return F.coalesce(F.regexp_replace(feedback, _EDGE_SPACE, "").rlike("^(?i:unsubscribe)\\z"), F.lit(False))


def feedback_summary(feedback: DataFrame) -> DataFrame:
    """Per campaign: deliveries, distinct recipients, and recipients who replied."""
    return feedback.groupBy("adv_campaign_id").agg(
        F.count("*").alias("deliveries"),
        F.countDistinct("client_id").alias("recipients"),
        F.countDistinct(F.when(replied(F.col("feedback")), F.col("client_id"))).alias("responded"),
    )


def notification_fanout(notifications: DataFrame) -> DataFrame:
    """Per campaign: notifications in one delivery run and distinct recipients."""
    return notifications.groupBy("adv_campaign_id").agg(
        F.count("*").alias("notifications"),
        F.countDistinct("client_id").alias("recipients"),
    )
