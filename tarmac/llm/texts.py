"""Run a function of whole texts over a documents table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handed to a text function at a time, so that Python holds few texts at once.
ROWS_AT_ONCE = 1000
# Texts that are worked on together as arrays have up to about this many characters.
GROUP_LETTERS = 1 << 18


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def groups(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about GROUP_LETTERS characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= GROUP_LETTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def map_texts(docs: DataFrame, columns: Callable[[list[str]], dict], schema: str,
              keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns, then what ``columns`` returns for its text.

    ``columns`` gets a list of texts and returns a list per column of
    ``schema``.  A null text is passed on as an empty one.  Other columns of
    ``docs`` are not read.
    """
    result = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(schema).fields])
    arrow = to_arrow_schema(result)

    def run(batches):
        for batch in slices(batches):
            made = columns([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(field.name) if field.name in keep else pa.array(made[field.name], field.type)
                 for field in arrow], names=arrow.names)

    return docs.select(*keep, *(["text"] if "text" not in keep else [])).mapInArrow(run, result)
