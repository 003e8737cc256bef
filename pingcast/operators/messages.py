"""Message envelopes: decoding, payload parsing and keyed text lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingcast.functions.json import parse_json
from pingcast.functions.text import utf8_text
from pingcast.schemas import ENVELOPE_COLUMNS

PAYLOAD = "payload"
_TEXT = "_payload_text"


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text; the other envelope columns unchanged."""
    return messages.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        *[c for c in ENVELOPE_COLUMNS[2:]],
    )


def with_payload(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add a struct column ``payload``: the value parsed against ``schema``.

    The value may be binary or text.
    """
    text = F.col("value")
    if dict(messages.dtypes)["value"] == "binary":
        text = utf8_text(text)
    # The text is a column of its own, so that it is decoded once and not wherever parsing looks at it.
    decoded = messages.select("*", text.alias(_TEXT))
    parsed = parse_json(F.col(_TEXT), schema)
    # The payload is produced by a one-element explode rather than a plain
    # projection: filters on payload fields cannot be pushed below a
    # generator, so each message is parsed once instead of once per field
    # that a later filter tests.
    others = [F.col(c) for c in messages.columns]
    return decoded.select(*others, F.explode(F.array(parsed)).alias(PAYLOAD))


def parse_messages(
    messages: DataFrame,
    schema: StructType,
    keep_envelope: bool = False,
) -> DataFrame:
    """Flatten parsed payloads to top-level columns.

    With ``keep_envelope`` the seven envelope columns follow the payload
    fields, key and value as text. A payload field that shares a name with
    an envelope column raises ``ValueError``, since the output could not
    hold both.
    """
    fields = [f.name for f in schema.fields]
    if keep_envelope:
        clash = sorted(set(fields) & set(ENVELOPE_COLUMNS))
        if clash:
            raise ValueError(f"payload fields clash with envelope columns: {', '.join(clash)}")
        decoded = decode_envelope(messages)
        parsed = with_payload(decoded, schema)
        return parsed.select(*[F.col(f"{PAYLOAD}.{f}").alias(f) for f in fields], *ENVELOPE_COLUMNS)
    parsed = with_payload(messages.select("value"), schema)
    return parsed.select(*[F.col(f"{PAYLOAD}.{f}").alias(f) for f in fields])


def split_line(line: Column, delimiter: str = ":") -> tuple[Column, Column]:
    """Key and value of a ``key<delimiter>payload`` line.

    Only the first delimiter splits, since JSON payloads contain colons.
    Nothing is trimmed. Without the delimiter the key is null and the value
    is the whole line.
    """
    pos = F.instr(line, delimiter)
    found = pos > 0
    key = F.when(found, line.substr(F.lit(1), pos - 1))
    value = F.when(found, line.substr(pos + len(delimiter), F.length(line) + 1)).otherwise(line)
    return key, value


def keyed_lines(lines: DataFrame, column: str = "line", delimiter: str = ":") -> DataFrame:
    """Text lines as keyed messages (``key``, ``value``), split as in ``split_line``."""
    key, value = split_line(F.col(column), delimiter)
    return lines.select(key.alias("key"), value.alias("value"))
