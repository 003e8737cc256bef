"""Column-wise Python work on DataFrames, in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

_BATCH_BYTES = 8 << 20

#: From a column's values to the new columns, one sequence for each.
Work = Callable[[list], Sequence]


def bounded(batch: pa.RecordBatch, column: str, limit: int = _BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the values of ``column`` in each part take about ``limit`` bytes.

    Of a struct, the first field counts. Values of other types are small, and
    their batches stay whole.
    """
    values = batch.column(column)
    if pa.types.is_struct(values.type):
        values = values.field(0)
    sized = pa.types.is_string(values.type) or pa.types.is_binary(values.type)
    sizes, start, total = pc.binary_length(values).to_pylist() if sized else [0] * len(values), 0, 0
    for row, size in enumerate(sizes):
        total += size or 0
        if total >= limit:
            yield batch.slice(start, row + 1 - start)
            start, total = row + 1, 0
    if start < len(sizes):
        yield batch.slice(start)


def arrow_types(schema: T.StructType) -> list[pa.DataType]:
    return [to_arrow_type(field.dataType) for field in schema]


def map_values(df: DataFrame, column: str, new: str, setup: Callable[[], Work], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and those of the DDL schema ``new``, made from ``column``.

    ``setup`` runs once in each task and returns the function that turns a
    list of values (null: None) into the new columns. Kept columns pass
    through unchanged.
    """
    narrow = df.select(*dict.fromkeys([*keep, column]))
    made = T._parse_datatype_string(new)
    schema = T.StructType([narrow.schema[k] for k in keep] + made.fields)
    names, types = schema.fieldNames(), arrow_types(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = setup()
        for batch in batches:
            for part in bounded(batch, column):
                values = work(part.column(column).to_pylist())
                arrays = [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(k) for k in keep] + arrays, names)
        # The process waits for its next task beside the executor, which needs the memory.
        pa.default_memory_pool().release_unused()

    return narrow.mapInArrow(run, schema)


def carrying(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and all columns but the text together as ``row``, so that no name can clash with new ones."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))


def unpacked(df: DataFrame, columns: Sequence[str], text: str = "text") -> DataFrame:
    """The columns that ``carrying`` packed, with the column ``text`` as their text."""
    return df.select(*[F.col(text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns])


def replace_text(docs: DataFrame, setup: Callable[[], Work]) -> DataFrame:
    """``docs`` with each text replaced by what ``setup``'s function makes of it."""
    return unpacked(map_values(carrying(docs), "text", "new string", setup, keep=("row",)), docs.columns, "new")
