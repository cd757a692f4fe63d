"""Running text functions over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters handed to a text function at once.  One text longer than this is a slice
#: of its own, so a batch with many long texts never has all its results in memory.
SLICE_CHARS = 500_000


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut a batch into consecutive slices of about ``limit`` characters, with their texts.

    A null text is read as an empty one.
    """
    texts: list[str] = []
    size = start = 0
    for row, value in enumerate(batch.column(column)):
        text = value.as_py() or ""
        if texts and size + len(text) > limit:
            yield batch.slice(start, row - start), texts
            texts, size, start = [], 0, row
        texts.append(text)
        size += len(text)
    if texts:
        yield batch.slice(start), texts


def map_texts(
    df: DataFrame, text: str, keep: list[str], added: T.StructType, make: Callable[[], Callable[[list[str], pa.RecordBatch], list[pa.Array]]]
) -> DataFrame:
    """Columns ``keep`` of every row, and ``added`` ones computed from its text.

    ``make`` runs once per task and returns a function of (texts, slice) that gives one
    Arrow array per added column.  The slice's columns are the text, then ``keep``.
    Rows keep their order and are handled within their partition: no shuffle.
    """
    schema = T.StructType([df.schema[name] for name in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part, texts in text_slices(batch, 0):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *function(texts, part)], names=schema.names)

    renamed = df.select(df[text].alias("_text"), *[df[name].alias(f"_{i}") for i, name in enumerate(keep)])
    return renamed.mapInArrow(run, schema)


def once(value: Column) -> Column:
    """The value itself, which the optimizer then computes in one place.

    Otherwise a filter on what follows from it repeats its expression, even for every
    element of an array.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)
