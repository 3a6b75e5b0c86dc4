"""Quality of texts by learned subword embeddings (see ``subword_model``)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.llm import subword_model
from marquee.llm.columns import unused, with_text_columns
from marquee.llm.samples import fit_in_one_task, held_out, labelled_texts
from marquee.llm.tables import read_table

TRAINING_TEXTS = 4_000
ACCEPTED = 0.3


def fit_quality(documents: DataFrame, labels: DataFrame,
                rows: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1), with at most ``rows`` texts.

    Upper and lower case differ, as shouting tells poor texts. Rows with a null key, label or
    text are left out.
    """
    examples = labelled_texts(documents, labels, "quality", rows)
    return fit_in_one_task(
        examples, lambda texts, found: subword_model.fit(texts, found, lower=False))


def score_quality(documents: DataFrame, model: dict[str, np.ndarray],
                  column: str = "quality_score") -> DataFrame:
    """Add ``column``, the probability of good quality, judged by the whole text.

    A null text scores like an empty one; an existing column of that name is replaced. A model
    that never saw a good text gives 0 everywhere, unless it saw no text at all: then 1.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        shares = subword_model.probabilities(texts, sent.value, lower=False)
        good = np.isin(sent.value["classes"], ["1", ""])
        return [pa.array(shares[:, good].sum(1), pa.float64())]

    return with_text_columns(documents, {column: DoubleType()}, score)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality classifier accepts, with their own columns."""
    score = unused(documents, "quality_score")
    scored = score_quality(documents, fit_quality(documents, labels), score)
    return scored.where(F.col(score) >= ACCEPTED).drop(score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels.

    Documents whose key's CRC-32 is divisible by 5 are held out from learning.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return score_quality(documents, model).select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED).cast("int").alias("predicted"),
    )
