"""Compute a column from whole texts in Arrow batches, keeping every other column."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def unused(frame: DataFrame, name: str) -> str:
    """``name``, with underscores behind it if ``frame`` has such a column, in any letter case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(documents: DataFrame, added: dict[str, DataType],
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``documents`` with the columns ``added``, which ``compute`` makes from the texts.

    Columns that already have one of these names are replaced.
    """
    documents = documents.drop(*added)
    schema = StructType([*documents.schema.fields,
                         *(StructField(name, kind) for name, kind in added.items())])
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns, *compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return documents.mapInArrow(run, schema)
