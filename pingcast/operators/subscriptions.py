"""Subscription plans from the plan topic: catalog, quarantine and versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.functions.json import is_json_object
from pingcast.functions.text import utf8_text
from pingcast.operators.dedup import last_per_key
from pingcast.operators.messages import PAYLOAD, parse_messages, with_payload
from pingcast.operators.ordered import next_in_group
from pingcast.schemas import ENVELOPE_COLUMNS, PLAN_FIELDS, PLAN_SCHEMA


def subscription_catalog(messages: DataFrame) -> DataFrame:
    """Typed plan fields followed by the text-decoded envelope, one row per message."""
    return parse_messages(messages, PLAN_SCHEMA, keep_envelope=True)


def preview(df: DataFrame, n: int = 10, order_by=("partition", "offset", "topic")) -> DataFrame:
    """A repeatable first page: the ``n`` smallest rows in ``order_by``.

    Planned as a distributed top-k: each task keeps its own ``n`` best rows.
    """
    return df.orderBy(*order_by).limit(n)


def plan_quarantine(messages: DataFrame) -> DataFrame:
    """Plan messages without a usable plan id or price, with the first reason."""
    parsed = with_payload(messages.select("partition", "offset", "value"), PLAN_SCHEMA)
    text = utf8_text(F.col("value"))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_json_object(text), "malformed")
        .when(F.col(f"{PAYLOAD}.subscription_id").isNull(), "subscription_id")
        .when(F.col(f"{PAYLOAD}.price").isNull(), "price")
    )
    return (
        parsed.select("partition", "offset", reason.alias("reason"), text.alias("value"))
        .where(F.col("reason").isNotNull())
    )


def _versions(messages: DataFrame) -> DataFrame:
    return (
        subscription_catalog(messages)
        .where(F.col("subscription_id").isNotNull())
        .select(*PLAN_FIELDS, *ENVELOPE_COLUMNS[2:])
    )


#: Which version of a plan is the newest.
NEWEST_PLAN = ("timestamp", "partition", "offset")


def subscription_latest(messages: DataFrame) -> DataFrame:
    """The latest version of each plan: greatest producer timestamp, then partition, offset.

    Columns: the plan fields and those of ``NEWEST_PLAN``.
    """
    rows = _versions(messages).select(*PLAN_FIELDS, *NEWEST_PLAN)
    return last_per_key(rows, ["subscription_id"], NEWEST_PLAN)


def subscription_history(messages: DataFrame) -> DataFrame:
    """Every plan version with its validity interval.

    Versions of a plan are ordered by producer timestamp, partition and
    offset; ``valid_to`` is the next version's producer timestamp, null for
    the current one.
    """
    rows = _versions(messages).select(
        "partition",
        "offset",
        *PLAN_FIELDS,
        F.unix_micros("timestamp").alias("_from"),
    )
    scanned = next_in_group(rows, "subscription_id", ["_from", "partition", "offset"], "_from", "_to")
    return scanned.select(
        "partition",
        "offset",
        *PLAN_FIELDS,
        F.timestamp_micros("_from").alias("valid_from"),
        F.timestamp_micros("_to").alias("valid_to"),
    )
