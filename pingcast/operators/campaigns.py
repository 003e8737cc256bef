"""Restaurant campaigns: decoding, activity, subscriber matching and feedback rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingcast.functions.json import is_json_object, to_json_text
from pingcast.functions.text import utf8_text
from pingcast.functions.time import now_epoch
from pingcast.operators.dedup import last_per_key
from pingcast.operators.messages import PAYLOAD, parse_messages, split_line, with_payload
from pingcast.schemas import CAMPAIGN_FIELDS, CAMPAIGN_SCHEMA, FEEDBACK_COLUMNS, FEEDBACK_REQUIRED


# So that the campaign texts of one task fit a file's dictionary.
_CAMPAIGN_PARTS = 4


def campaign_payloads(messages: DataFrame) -> DataFrame:
    """The eight typed payload fields of each campaign message, repeats kept."""
    return parse_messages(messages, CAMPAIGN_SCHEMA)


def active_at(
    df: DataFrame,
    start: str = "adv_campaign_datetime_start",
    end: str = "adv_campaign_datetime_end",
    as_of=None,
) -> DataFrame:
    """Rows with ``start < now < end``, both strict; a null bound drops the row.

    ``as_of`` (epoch seconds or datetime) freezes the clock; without it each
    query, or each micro-batch of a stream, uses its own processing time.
    """
    t = now_epoch(as_of)
    return df.where((F.col(start) < t) & (F.col(end) > t))


def match_subscribers(campaigns: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Pair each campaign with the subscribers of its own restaurant.

    Exact equality on ``restaurant_id``; null matches nothing. Output: the
    campaign columns, then the subscriber's ``client_id``. Spark picks
    the join by the sides' sizes in bytes.
    """
    subs = subscribers.select("restaurant_id", "client_id")
    return campaigns.join(subs, "restaurant_id", "inner").select(*campaigns.columns, "client_id")


def match_everyone(campaigns: DataFrame, subscribers: DataFrame, block: int = 1000) -> DataFrame:
    """Pair each campaign with every subscriber row, whatever its restaurant.

    The result is by definition the product of both sides, so its size is
    campaigns x subscribers. Each task pairs some of the campaigns with some
    blocks of subscribers, one block after the other. So values repeat at
    short distance, and columnar files of the result stay small.
    """
    tasks = int(campaigns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = subscribers.select(F.floor(F.monotonically_increasing_id() / block).alias("_block"), F.struct("client_id").alias("_client"))
    blocks = numbered.groupBy("_block").agg(F.collect_list("_client").alias("_clients")).select("_clients").repartition(tasks)
    pairs = blocks.hint("shuffle_replicate_nl").crossJoin(campaigns.repartition(_CAMPAIGN_PARTS))
    return pairs.select(*campaigns.columns, F.explode("_clients").alias("_client")).select(*campaigns.columns, "_client.client_id")


def _null_columns(cols) -> Column:
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
    return F.concat_ws(",", *names)


COMPLETE = "_complete"


def shape_feedback(pairs: DataFrame, as_of=None) -> DataFrame:
    """Campaign-subscriber pairs in feedback table layout, with a ``_complete`` flag.

    Columns: the 8 campaign fields, ``client_id``, ``trigger_datetime_created``
    (the delivery time as epoch seconds), a null ``feedback``, and whether
    every NOT NULL column is filled. The table generates ``id``.
    """
    complete = F.lit(True)
    for c in FEEDBACK_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    shaped = pairs.select(
        *CAMPAIGN_FIELDS,
        "client_id",
        now_epoch(as_of).alias("trigger_datetime_created"),
        F.lit(None).cast("string").alias("feedback"),
    )
    return shaped.withColumn(COMPLETE, complete)


def split_feedback(shaped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split shaped rows into (valid, rejected).

    Rejected rows keep the NOT NULL columns and add ``reason``: the names of
    the null columns, in column order, joined by commas.
    """
    valid = shaped.where(F.col(COMPLETE)).select(*FEEDBACK_COLUMNS)
    rejected = shaped.where(~F.col(COMPLETE)).select(
        *FEEDBACK_REQUIRED, _null_columns(CAMPAIGN_FIELDS + ("client_id",)).alias("reason")
    )
    return valid, rejected


def feedback_rows(pairs: DataFrame, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Shape campaign-subscriber pairs into (valid, rejected) feedback rows."""
    return split_feedback(shape_feedback(pairs, as_of))


def pair_subscribers(payloads: DataFrame, subscribers: DataFrame, as_of=None, match: str = "restaurant") -> DataFrame:
    """Active campaigns paired with subscribers.

    ``match="restaurant"`` pairs a campaign with its own restaurant's
    subscribers; ``match="all"`` with every subscriber row.
    """
    active = active_at(payloads, as_of=as_of)
    if match == "restaurant":
        return match_subscribers(active, subscribers)
    if match == "all":
        return match_everyone(active, subscribers)
    raise ValueError(f"match must be 'restaurant' or 'all', not {match!r}")


def deliver(
    payloads: DataFrame,
    subscribers: DataFrame,
    as_of=None,
    match: str = "restaurant",
) -> tuple[DataFrame, DataFrame]:
    """Active campaigns delivered to subscribers, as (valid, rejected) feedback rows."""
    return feedback_rows(pair_subscribers(payloads, subscribers, as_of, match), as_of)


def to_messages(df: DataFrame, key: str, exclude=("feedback",)) -> DataFrame:
    """Keyed JSON messages: ``key`` column's text and a JSON object of the
    other columns, leaving out those in ``exclude``."""
    cols = [c for c in df.columns if c not in set(exclude)]
    return df.select(F.col(key).cast("string").alias("key"), to_json_text(cols).alias("value"))


def campaign_quarantine(messages: DataFrame) -> DataFrame:
    """Campaign messages with a null payload field, with the first reason.

    Reasons: ``null_value``, ``malformed``, else the first null field name
    in payload order.
    """
    parsed = with_payload(messages.select("partition", "offset", "value"), CAMPAIGN_SCHEMA)
    text = utf8_text(F.col("value"))
    reason = F.when(F.col("value").isNull(), "null_value").when(~is_json_object(text), "malformed")
    for c in CAMPAIGN_FIELDS:
        reason = reason.when(F.col(f"{PAYLOAD}.{c}").isNull(), c)
    incomplete = F.lit(False)
    for c in CAMPAIGN_FIELDS:
        incomplete = incomplete | F.col(f"{PAYLOAD}.{c}").isNull()
    return parsed.where(incomplete).select("partition", "offset", reason.alias("reason"), text.alias("value"))


#: Which version of a campaign is the newest; null ranks lowest.
NEWEST_CAMPAIGN = ("datetime_created", "timestamp", "partition", "offset")


def campaign_latest(messages: DataFrame) -> DataFrame:
    """The current version of each campaign, keyed by ``adv_campaign_id``.

    Columns: the payload fields and those of ``NEWEST_CAMPAIGN``.
    The greatest ``datetime_created`` wins (null ranks lowest), then the
    greatest producer timestamp, partition and offset, so an older version
    never replaces a newer one whatever the arrival order.
    """
    parsed = with_payload(messages.select("value", "timestamp", "partition", "offset"), CAMPAIGN_SCHEMA)
    rows = parsed.select(
        *[F.col(f"{PAYLOAD}.{c}").alias(c) for c in CAMPAIGN_FIELDS], "timestamp", "partition", "offset"
    ).where(F.col("adv_campaign_id").isNotNull())
    return last_per_key(rows, ["adv_campaign_id"], NEWEST_CAMPAIGN)


def keyed_line_rejects(lines: DataFrame, column: str = "line", delimiter: str = ":") -> DataFrame:
    """Producer lines that would make unusable messages, with the first reason.

    ``no_key``: no delimiter, or nothing before it. ``malformed``: the value,
    white space around it ignored, is not one complete JSON object.
    """
    key, value = split_line(F.col(column), delimiter)
    reason = F.when(F.coalesce(key == "", F.lit(True)), "no_key").when(~is_json_object(value), "malformed")
    return lines.select(column, reason.alias("reason")).where(F.col("reason").isNotNull())
