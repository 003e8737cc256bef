"""Client GPS pings: decoding, validity, dedup and quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingcast.functions.geo import valid_point
from pingcast.functions.json import is_json_object
from pingcast.functions.text import utf8_text
from pingcast.functions.time import event_time
from pingcast.operators.dedup import first_per_key, with_lateness
from pingcast.operators.messages import PAYLOAD, with_payload
from pingcast.schemas import PING_SCHEMA

POSITION_COLUMNS = ("client_id", "timestamp", "lat", "lon")


def parse_pings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode ping messages.

    Returns ``client_id``, ``epoch`` (the raw epoch seconds as sent),
    ``timestamp`` (event time with the fraction dropped), ``lat`` and
    ``lon``, followed by the envelope columns named in ``keep``. One row per
    message; nothing is validated or dropped.
    """
    extra = [c for c in keep if c != "value"]
    parsed = with_payload(messages.select("value", *extra), PING_SCHEMA)
    epoch = F.col(f"{PAYLOAD}.timestamp")
    return parsed.select(
        F.col(f"{PAYLOAD}.client_id").alias("client_id"),
        epoch.alias("epoch"),
        event_time(epoch).alias("timestamp"),
        F.col(f"{PAYLOAD}.lat").alias("lat"),
        F.col(f"{PAYLOAD}.lon").alias("lon"),
        *keep,
    )


def client_positions(messages: DataFrame) -> DataFrame:
    """Typed positions, one row per message, repeats and bad rows included."""
    return parse_pings(messages).select(*POSITION_COLUMNS)


def is_valid_ping():
    """A usable ping has a client id, an event time and an in-range point."""
    return (
        F.col("client_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & valid_point(F.col("lat"), F.col("lon"))
    )


def valid_pings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded pings that pass the validity check; the rest are left out."""
    pings = parse_pings(messages, keep)
    return pings.where(is_valid_ping())


def dedup_pings(messages: DataFrame, delay: str | None = "10 minutes", settle: bool = False) -> DataFrame:
    """One ping per client and whole second.

    Batch: the survivor has the smallest raw timestamp, then the smallest
    lat, then lon. Stream: the watermark on event time is declared first,
    so dedup state older than ``delay`` is evicted, and the first ping to
    arrive survives and is emitted at once. With ``settle`` a stream keeps
    the batch survivor instead, emitting each second once the watermark has
    passed it.
    """
    return one_per_second(with_lateness(valid_pings(messages), "timestamp", delay), settle)


def one_per_second(pings: DataFrame, settle: bool = False) -> DataFrame:
    """One of the valid ``pings`` per client and whole second, as in ``dedup_pings``."""
    deduped = first_per_key(
        pings,
        ["client_id", "timestamp"],
        order_by=[F.col("epoch"), F.col("lat"), F.col("lon")],
        settle=settle,
    )
    return deduped.select(*POSITION_COLUMNS)


def ping_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not valid pings, each with the first reason that applies.

    Reasons: ``null_value``, ``malformed`` (not one complete JSON object),
    ``client_id``, ``timestamp``, ``coordinates``. A message is set aside
    exactly when it is not a valid ping, so valid and rejected sets never
    overlap.
    """
    pings = parse_pings(messages, keep=("partition", "offset", "value"))
    text = utf8_text(F.col("value"))
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_json_object(text), "malformed")
        .when(F.col("client_id").isNull(), "client_id")
        .when(F.col("timestamp").isNull(), "timestamp")
        .otherwise("coordinates")
    )
    return pings.where(~is_valid_ping()).select(
        "partition", "offset", reason.alias("reason"), text.alias("value")
    )
