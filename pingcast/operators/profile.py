"""What topics really carry: fields and JSON types, without a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    found = F.lit("number")
    for variant, known in _TYPES.items():
        found = F.when(name == variant, known).otherwise(found)
    return found


def field_profile(messages: DataFrame) -> DataFrame:
    """Per topic, top-level field and JSON type: messages that hold it, and when they came.

    Messages count when their value is one complete JSON object in valid
    UTF-8; others are skipped, as are objects that repeat a name. Returns
    ``topic, field, type, messages, first_seen, last_seen``, with repeated
    messages counted each time.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    # As a second array element, a hash that no text can know shows that the first was all there is.
    mark = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    elements = F.try_variant_get(parsed, "$", "array<variant>")

    def fields(found: Column) -> Column:
        whole = (F.size(found) == 2) & (F.try_variant_get(found[1], "$", "bigint") == mark)
        return F.when(whole, F.try_variant_get(found[0], "$", "map<string,variant>"))

    objects = messages.select("topic", "timestamp", F.transform(F.array(elements), fields)[0].alias("fields"))
    held = objects.select("topic", "timestamp", F.explode("fields").alias("field", "value"))
    return held.groupBy("topic", "field", json_type(F.col("value")).alias("type")).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
