"""Text decoding of message bytes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column) -> Column:
    """UTF-8 text of a binary column.

    Null stays null and empty stays empty; invalid byte sequences become
    U+FFFD, so the result is always valid text for downstream sinks.
    """
    return F.make_valid_utf8(col.cast("string"))
