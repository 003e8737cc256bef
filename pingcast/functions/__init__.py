"""Column expressions: JSON, text, time and geography.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's native functions, so they stay inside whole-stage code generation.
"""

from pingcast.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    id_prefix,
    valid_point,
    whole_metres,
)
from pingcast.functions.json import is_json_object, parse_json, to_json_text
from pingcast.functions.text import utf8_text
from pingcast.functions.time import epoch_seconds, event_time, now, now_epoch

__all__ = [
    "EARTH_RADIUS_M",
    "epoch_seconds",
    "event_time",
    "haversine_m",
    "id_prefix",
    "is_json_object",
    "now",
    "now_epoch",
    "parse_json",
    "to_json_text",
    "utf8_text",
    "valid_point",
    "whole_metres",
]
