"""JSON parsing and serialisation of message payloads."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType

_MARK = "_end"
_FAULT = "_fault"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(col: Column, schema: StructType | MapType) -> Column:
    """Parse text that is one JSON object against a fixed schema.

    Broken, empty, null or non-object text gives null, and so does an object
    with anything but white space around it. A field of the wrong JSON type is
    null while the others survive; names are case-sensitive and extra
    fields are ignored. Bad input never raises, so one broken message cannot
    stop a stream.
    """
    if not isinstance(schema, StructType):
        return _parse_marked(col, schema)
    # If the only closing brace is the last character, no object can end before it. Such a text
    # needs no second look, unless Spark finds a fault.
    flat = F.when(col.startswith("{") & (F.instr(col, "}") == F.length(col)), col)
    checked = StructType([*schema.fields, StructField(_FAULT, StringType())])
    parsed = F.from_json(flat, checked, _STRICT | {"columnNameOfCorruptRecord": _FAULT})

    def settled(first: Column) -> Column:
        clean = first.isNotNull() & first[_FAULT].isNull()
        return F.when(clean, first.dropFields(_FAULT)).otherwise(_parse_marked(col, schema))

    return F.transform(F.array(parsed), settled)[0]


def _parse_marked(col: Column, schema: StructType | MapType) -> Column:
    """As ``parse_json``, for any text, at about twice the cost."""
    # Spark stops reading where the first array closes. Only if the text is one whole
    # object does the array go on to a second one, which holds a hash that no text can know.
    mark = F.xxhash64(col)
    text = F.concat(F.lit("["), col, F.lit(f',{{"{_MARK}":'), mark.cast("string"), F.lit("}]"))
    marked = StructType([*schema.fields, StructField(_MARK, LongType())]) if isinstance(schema, StructType) else schema

    def whole(parsed: Column) -> Column:
        first = parsed[0].dropFields(_MARK) if isinstance(schema, StructType) else parsed[0]
        return F.when((F.size(parsed) == 2) & (parsed[1][_MARK].cast("string") == mark.cast("string")), first)

    # The lambda names the parsed array, so that each text is parsed once.
    return F.transform(F.array(F.from_json(text, ArrayType(marked), _STRICT)), whole)[0]


def is_json_object(col: Column) -> Column:
    """True when the text is one complete JSON object.

    White space around the object is allowed. Null text gives false.
    """
    return parse_json(col, MapType(StringType(), StringType())).isNotNull()


def to_json_text(cols: Iterable[str], time_zone: str = "UTC") -> Column:
    """One JSON object holding the named columns under their names.

    Numbers stay JSON numbers, timestamps become ISO-8601 text in the given
    zone, and null columns are left out.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"timeZone": time_zone})
