"""Prepare a collection of documents for training, stage by stage.

Poor documents go first, then near duplicates, then documents that hold benchmark items. What is
left is mixed to the sources' target weights and written as token ids. Each stage gets all that
the one before it kept, read back from a table, and decides about it by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontamination import without_benchmark_passages
from marquee.llm.mixing import mix_documents
from marquee.llm.near_duplicates import keep_one_of_each_group
from marquee.llm.quality import keep_good_documents
from marquee.llm.storage import stored
from marquee.llm.tables import read_table
from marquee.llm.token_files import tokenized


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all documents as token ids; returns the place of each in the token files."""
    return tokenized(docs)


STAGES = [
    ("quality", accept_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the table ``documents``; returns what the last one gives."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
