"""Keeping one row per key, on batch tables and on streams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_lateness(df: DataFrame, event_time: str, delay: str | None) -> DataFrame:
    """Declare event-time lateness on a stream; batch input is returned as is.

    Declare it once, before the first stateful operator, so that every
    later dedup and window evicts state against the same watermark.
    """
    if delay is None or not df.isStreaming:
        return df
    return df.withWatermark(event_time, delay)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
    expire: bool = False,
    settle: bool = False,
) -> DataFrame:
    """One row per key.

    Batch input keeps, per key, the row that is smallest in ``order_by``
    (compared as a struct, left to right), through a partial aggregation
    that combines map-side, so a hot key never reaches one task whole.
    Stream input keeps the first row to arrive: with ``expire`` the key's
    state is dropped once the watermark passes it, otherwise it lives for
    the life of the query. With ``settle`` a stream keeps the batch survivor
    instead: the key is aggregated until the watermark passes it (the keys
    must include the watermarked event time) and emitted once, settled.
    """
    keys = list(keys)
    if df.isStreaming and not settle:
        if expire:
            return df.dropDuplicatesWithinWatermark(keys)
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.groupBy(*keys).agg()
    order = F.struct(*order_by) if order_by else F.struct(*[F.col(c) for c in others])
    best = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the greatest in ``order_by``, columns or SQL expressions (batch input only).

    Null fields of the ordering struct rank below any value.
    """
    keys = list(keys)
    order = [F.expr(c) if isinstance(c, str) else c for c in order_by]
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def descending(col: Column) -> Column:
    """An order-reversing image of an integer column, for use inside an
    ascending struct ordering. Bitwise NOT maps x to -x-1, so it never
    overflows the way negation does at the minimum value."""
    return F.bitwise_not(col)
