"""Vocabularies of string columns, ordered by code point.

A vocabulary is the distinct non-null values of a column exactly as stored (case,
spaces and accents matter), sorted ascending by code point; a value's index is its
position. Null and unseen values get the vocabulary size, the reserved last slot.
Only the distinct values travel to the driver; their number is bounded by the
column's cardinality, not by the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.feature import StringIndexerModel


def distinct_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value)`` for every distinct value of each column, null included."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value"))
        for name in columns
    ]))
    return frame.select(pairs.alias("pair")).select("pair.*").distinct()


def fit_vocabularies(frame: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Code-point-sorted vocabulary of each column, learnt in one distributed pass."""
    rows = distinct_values(frame, columns).where(F.col("value").isNotNull()).collect()
    vocabularies: dict[str, list[str]] = {name: [] for name in columns}
    for row in rows:
        vocabularies[row["column_name"]].append(row["value"])
    return {name: sorted(values) for name, values in vocabularies.items()}


def indexer(vocabulary: Sequence[str], input_col: str, output_col: str,
            handle_invalid: str = "keep") -> StringIndexerModel:
    """An indexer for a fixed vocabulary. ``keep`` gives unseen and null the last index;
    ``skip`` drops such rows and ``error`` fails on them."""
    return StringIndexerModel.from_labels(list(vocabulary), inputCol=input_col,
                                          outputCol=output_col, handleInvalid=handle_invalid)


def vocabulary_rows(spark: SparkSession, vocabularies: dict[str, list[str]]) -> DataFrame:
    """``(column_name, value, value_index)`` rows, plus the null slot of each column."""
    rows = []
    for name, values in vocabularies.items():
        rows += [(name, value, position) for position, value in enumerate(values)]
        rows.append((name, None, len(values)))
    return spark.createDataFrame(rows, "column_name STRING, value STRING, value_index INT")
