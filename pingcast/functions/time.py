"""Event time and the processing clock."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the range
# of instants that a timestamp column can represent.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300800


def event_time(epoch: Column) -> Column:
    """Timestamp of fractional epoch seconds, with the fraction dropped.

    The conversion is numeric, so no session time zone affects it. Null,
    NaN, infinite or out-of-range values give null instead of an error.
    """
    usable = (
        epoch.isNotNull()
        & ~F.isnan(epoch)
        & (epoch >= F.lit(MIN_EPOCH_SECONDS))
        & (epoch < F.lit(MAX_EPOCH_SECONDS))
    )
    return F.when(usable, F.timestamp_seconds(epoch.try_cast("long")))


def _as_epoch(as_of) -> int:
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=timezone.utc)
        return int(as_of.timestamp())
    return int(as_of)


def now(as_of=None) -> Column:
    """The processing moment as a timestamp.

    With ``as_of`` (epoch seconds or a datetime, naive meaning UTC) the clock
    is frozen; without it each query, or each micro-batch of a stream, reads
    its own time.
    """
    if as_of is None:
        return F.current_timestamp()
    return F.timestamp_seconds(F.lit(_as_epoch(as_of)).cast("long"))


def now_epoch(as_of=None) -> Column:
    """The processing moment as whole epoch seconds (bigint)."""
    if as_of is None:
        return F.unix_seconds(F.current_timestamp())
    return F.lit(_as_epoch(as_of)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Fractional epoch seconds of a timestamp column."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_hour(timestamp: Column) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def utc_date(timestamp: Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
