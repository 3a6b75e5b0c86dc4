"""Tables of a text collection, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources import tables

CORPUS_DDLS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the collection in ``data_dir``."""
    return tables.read_table(spark, data_dir, name, CORPUS_DDLS[name])
