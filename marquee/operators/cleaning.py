"""Repair spellings of catalog values, so that case and space variants are one value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed(text: Column) -> Column:
    """``text`` without white space of any Unicode kind around it; null if nothing is left."""
    bare = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+", ""), r"(?U)\s+\z", "")
    return F.when(bare != "", bare)


def common_spellings(values: DataFrame) -> DataFrame:
    """``folded, spelling``: for texts equal but for letter case, the most frequent one.

    ``values`` has one column of trimmed texts. Ties go to the smallest by code point.
    """
    counts = values.toDF("spelling").where("spelling IS NOT NULL").groupBy("spelling").count()
    best = F.min(F.struct((-F.col("count")).alias("order"), "spelling"))
    return counts.groupBy(F.lower("spelling").alias("folded")).agg(best.alias("best")).select(
        "folded", "best.spelling")


def cleaned_catalog(shows: DataFrame, codes: DataFrame) -> DataFrame:
    """``show_id, category, rating, repaired`` for every show.

    A category gets its most frequent spelling. A rating becomes the code of ``codes`` that it
    equals but for letter case and outer white space, else null. ``repaired`` marks shows of
    which a value changed. Cleaning the result again changes nothing.
    """
    folded = shows.select("show_id", F.col("category").alias("old_category"),
                          F.col("rating").alias("old_rating"),
                          F.lower(trimmed(F.col("category"))).alias("folded"),
                          F.lower(trimmed(F.col("rating"))).alias("code"))
    spellings = common_spellings(shows.select(trimmed(F.col("category")))).withColumnRenamed(
        "spelling", "category")
    listed = codes.groupBy(F.lower("rating").alias("code")).agg(F.min("rating").alias("rating"))
    repaired = ~(F.col("category").eqNullSafe(F.col("old_category"))
                 & F.col("rating").eqNullSafe(F.col("old_rating")))
    return folded.join(spellings, "folded", "left").join(listed, "code", "left").select(
        "show_id", "category", "rating", repaired.alias("repaired"))
