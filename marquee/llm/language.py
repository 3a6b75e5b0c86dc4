"""Language of texts by learned subword embeddings (see ``subword_model``), with rejection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from marquee.llm import subword_model
from marquee.llm.columns import with_text_columns
from marquee.llm.samples import fit_in_one_task, held_out, labelled_texts
from marquee.llm.tables import read_table

TRAINING_TEXTS = 4_000
CALIBRATION_SHARE = 5
LOST = 0.01
UNKNOWN = "und"


def fit_languages(documents: DataFrame, languages: DataFrame,
                  rows: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Learn from ``languages`` (``doc_id``, ``lang``), with at most ``rows`` texts.

    One text in ``CALIBRATION_SHARE`` sets ``least`` instead: the probability that all but the
    share ``LOST`` of the texts told rightly reach. Less sure answers are to be rejected.
    """
    def fit(texts: pa.Array, found: list[str]) -> dict[str, np.ndarray]:
        aside = np.arange(len(texts)) % CALIBRATION_SHARE == CALIBRATION_SHARE - 1
        names = np.array(found, dtype=object)
        model = subword_model.fit(texts.filter(pa.array(~aside, pa.bool_())),
                                  names[~aside].tolist(), lower=True)
        shares = subword_model.probabilities(
            texts.filter(pa.array(aside, pa.bool_())), model, lower=True)
        right = model["classes"][shares.argmax(1)] == names[aside].astype(str)
        sure = shares.max(1)[right]
        return model | {"least": np.array(np.quantile(sure, LOST) if len(sure) else 0.0)}

    return fit_in_one_task(labelled_texts(documents, languages, "lang", rows), fit)


def identify_language(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Add the likeliest language of each whole text, its probability, and whether it is sure.

    ``language`` is ``und`` and ``language_probability`` 0 for a text that is null or has no
    letter, or if the model has learned no language. ``language_sure`` is false for these and
    for answers below the calibrated probability. Existing columns of these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> list[pa.Array]:
        shares = subword_model.probabilities(texts, sent.value, lower=True)
        best, classes = shares.argmax(1), sent.value["classes"]
        letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}")
        told = letters.to_numpy(zero_copy_only=False) & (classes[best] != "")
        sure = np.where(told, shares.max(1), 0.0)
        return [pa.array(np.where(told, classes[best], UNKNOWN), pa.string()),
                pa.array(sure, pa.float64()),
                pa.array(told & (sure >= sent.value["least"]), pa.bool_())]

    return with_text_columns(documents, {
        "language": StringType(), "language_probability": DoubleType(),
        "language_sure": BooleanType()}, identify)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the known ones.

    Documents whose key's CRC-32 leaves 2 when divided by 4 are held out from learning.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents, documents.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_probability").alias("score"),
        F.col("language_sure").alias("accepted"),
    )
