"""Bounded samples of labelled texts, for fitting small classifiers.

A classifier learns from at most ``rows`` documents. They are those whose key hashes lowest, so
the same tables give the same sample on every run, wherever rows are stored.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: CRC-32 of its key as text falls in ``fold``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                   rare: object = None) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` documents with a non-null label.

    ``labels`` has the columns ``doc_id`` and ``label``. A ``rare`` value gets up to half of the
    rows to itself. Only the chosen keys, at most ``rows``, are broadcast. Null texts give no
    example; of documents that share a ``doc_id``, the smallest text gives one.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    known = known.select("doc_id", F.col(label).alias("label"))

    def lowest(part: DataFrame, count: int) -> DataFrame:
        return part.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(count)

    if rare is None:
        chosen = lowest(known, rows)
    else:
        chosen = lowest(known.where(F.col("label") == rare), rows // 2).union(
            lowest(known.where(F.col("label") != rare), rows - rows // 2))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    found = texts.join(F.broadcast(chosen.distinct()), "doc_id")
    return found.groupBy("doc_id", "label").agg(F.min("text").alias("text")).select("text", "label")


def fit_in_one_task(examples: DataFrame,
                    fit: Callable[[pa.Array, list], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """Run ``fit`` on a bounded sample in one task and return the arrays of the fitted model.

    ``fit`` gets the texts and labels, sorted so that a rerun fits the same model. Without any
    example, ``fit`` still runs, on empty input.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("text", pa.string()), ("label", pa.string())])
        table = pa.concat_tables(
            [schema.empty_table(), *(pa.Table.from_batches([b]).cast(schema) for b in batches)])
        table = table.sort_by([("label", "ascending"), ("text", "ascending")]).combine_chunks()
        out = io.BytesIO()
        np.savez(out, **fit(table["text"].combine_chunks(), table["label"].to_pylist()))
        yield pa.RecordBatch.from_pydict({"model": pa.array([out.getvalue()], pa.binary())})

    columns = examples.select("text", F.col("label").cast("string").alias("label"))
    saved = columns.repartition(1).mapInArrow(run, "model binary").first()
    if saved is None:
        saved = next(run(iter(()))).to_pylist()[0]
    with np.load(io.BytesIO(bytes(saved["model"]))) as arrays:
        return {name: arrays[name] for name in arrays.files}
