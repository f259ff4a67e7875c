"""Running a per-text function over a table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rsvpflow.session import materialize

#: The column that ``numbered`` adds.
ROW = "_row"

#: Texts are handed to the function in slices of about this many bytes, so a
#: batch of very long texts does not multiply in a worker's memory.
SLICE_BYTES = 4 << 20


def utf8(column: Column) -> Column:
    """The text as UTF-8 bytes; null becomes the empty text."""
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def numbered(df: DataFrame, job: str) -> DataFrame:
    """The rows of ``df`` with a number of their own in ``ROW``, written out so that each keeps it."""
    return materialize(df.withColumn(ROW, F.monotonically_increasing_id()), job)


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        value = text.as_py() or b""
        part.append(value)
        size += len(value)
        if size >= SLICE_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    function: Callable[[list[bytes]], list[tuple]],
    fields: list[StructField],
) -> DataFrame:
    """One row per row of ``df``: its id and what ``function`` makes of its text.

    Only the two named columns are read, so other columns cannot clash with
    ``fields``. ``function`` gets a list of UTF-8 texts and returns one tuple
    per text, in order.
    """
    kinds = to_arrow_schema(StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices(batch.column(1)):
                rows = function(part)
                columns = [batch.column(0).slice(at, len(part))]
                columns += [pa.array(values, kind.type) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                at += len(part)
                yield pa.RecordBatch.from_arrays(columns, [id_col, *kinds.names])

    schema = StructType([df.schema[id_col], *fields])
    return df.select(F.col(id_col), utf8(F.col(text_col)).alias("_text")).mapInArrow(run, schema)



def keep_texts(df: DataFrame, text_col: str, function: Callable[[list[bytes]], list[bool]]) -> DataFrame:
    """The rows of ``df`` for whose UTF-8 text ``function`` says true, with their own columns. Null counts as empty."""
    place = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in _slices(batch.column(place).cast(pa.binary())):
                yield batch.slice(at, len(part)).filter(pa.array(function(part), pa.bool_()))
                at += len(part)

    return df.mapInArrow(run, df.schema)
