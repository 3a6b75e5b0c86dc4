"""Mix sources of documents to target weights by systematic sampling.

Each source gets a target in words; target divided by size is the number of copies to expect of
each of its documents. Summing these up along the source, from one random offset, a document is
taken once for every whole number that its sum passes. Totals thus hardly stray from the target.
Documents are lined up by size, so that no size is taken more often than another.

A source may hold a large share of all documents. It is therefore numbered in parts: by size
class, and by key within large classes. Small tables of counts tell where each part begins.
Everything is done with DataFrame functions; reruns take the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
PART_ROWS = 2_000
SEED = 17


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in ascending order, null last, get ``weights`` in turn and share ``share`` times all
    sizes by weight. No target exceeds ``most`` times its source's size; what is left over goes
    to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    # With sources by rising limit per weight, the level that all others reach peaks where the
    # first ones are full.
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(limit).over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("source_size").over(everything) * F.lit(share) - full
    weight_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    leveled = weighted.withColumn("level", left / weight_left)
    level = F.max("level").over(everything)
    return leveled.withColumn("target", F.least(limit, level * F.col("weight"))).select(
        "source", "source_size", "target")


def sampled_copies(documents: DataFrame, size: Column, weights: Sequence[int] = WEIGHTS,
                   share: float = SHARE, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Columns ``row`` (the document's own), ``size``, ``source_size``, ``target`` and ``copies``.

    ``documents`` has ``doc_id`` and ``source``. Null sources form a source of their own; of a
    source without words nothing is expected, and its documents get no copy.
    """
    rows = documents.select(
        F.struct("*").alias("row"), size.alias("size"), F.col("source").isNull().alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"), F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
    ).withColumn("grade", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    source = ["unnamed", "name"]
    grades = rows.groupBy(*source, "grade").agg(
        F.count("*").alias("count"), F.sum("size").alias("words"))
    targets = source_targets(
        grades.groupBy(*source).agg(F.sum("words").alias("source_size")).select(
            F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size"),
        weights, share, most)
    targets = targets.select(
        F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
        "source_size", "target")
    before = Window.partitionBy(*source).orderBy("grade").rowsBetween(Window.unboundedPreceding, -1)
    grades = grades.select(
        *source, "grade", F.ceil(F.col("count") / PART_ROWS).alias("parts"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("grade_start"))
    rows = rows.join(grades.join(targets, source), [*source, "grade"])
    rows = rows.withColumn("part", F.pmod("draw", "parts"))
    part = [*source, "grade", "part"]
    before = Window.partitionBy(*source, "grade").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = rows.groupBy(*part).agg(F.count("*").alias("count")).select(
        *part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("part_start"))
    ties = [F.xxhash64("row.text")] if "text" in documents.columns else []
    within = Window.partitionBy(*part).orderBy("size", "draw", "row.doc_id", *ties)
    number = F.row_number().over(within) + F.col("grade_start") + F.col("part_start")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(*source, F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    copies = F.floor(F.col("number") * expected + offset) - F.floor(
        (F.col("number") - 1) * expected + offset)
    return rows.join(parts, part).withColumn("number", number).select(
        "row", "size", "source_size", "target",
        F.least(copies, F.ceil(expected)).cast("long").alias("copies"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed collection: each document as often as it is taken, with its own columns."""
    taken = sampled_copies(documents, count_words(F.col("text"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, and the target of its source."""
    documents = read_table(spark, data_dir, "documents")
    sized = stored(documents.select("doc_id", "source", count_words(F.col("text")).alias("size")),
                   "sizes")
    return sampled_copies(sized, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))
