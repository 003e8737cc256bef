"""The subscriber table: distinct subscriptions and audience sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.operators.feedback import opted_out


def current_subscriptions(subscribers: DataFrame) -> DataFrame:
    """One row per exact (client_id, restaurant_id), under its smallest id."""
    return (
        subscribers.where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .groupBy("client_id", "restaurant_id")
        .agg(F.min("id").alias("id"))
        .select("id", "client_id", "restaurant_id")
    )


def restaurant_audience(subscribers: DataFrame) -> DataFrame:
    """Per restaurant: distinct subscribed clients and subscription rows.

    The distinct count is planned as a two-level aggregation (restaurant and
    client first), so a restaurant holding a large share of subscriptions
    is spread over many tasks.
    """
    return (
        subscribers.where(F.col("client_id").isNotNull() & F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.countDistinct("client_id").alias("subscribers"), F.count("*").alias("subscriber_rows"))
    )


def without_opt_outs(subscribers: DataFrame, feedback: DataFrame) -> DataFrame:
    """Subscriptions of clients who never answered that restaurant with "unsubscribe".

    One opt-out removes all of the client's rows for the restaurant. Rows
    without a client or restaurant stay.
    """
    leavers = feedback.where(opted_out(F.col("feedback"))).select("client_id", "restaurant_id").distinct()
    return subscribers.join(leavers, ["client_id", "restaurant_id"], "left_anti").select("id", "client_id", "restaurant_id")
