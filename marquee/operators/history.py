"""The periods in which each key had the same values, from a snapshot and its change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.changes import CHANGE_VALUES, is_delete

# Stands for the day of snapshot rows, which come before every change.
_FIRST_DAY = "0001-01-01"


def value_history(snapshot: DataFrame, changes: DataFrame, key: str = "show_id",
                  values: Sequence[str] = CHANGE_VALUES) -> DataFrame:
    """One row per key and unbroken period with equal ``values``: ``valid_from`` to ``valid_to``.

    ``valid_from`` is null if the period began with the snapshot's values, ``valid_to`` is null
    while it lasts. Of a key's changes at one time, the one with the greatest ``change_id``
    counts. Changes are put in order within a key and day, so a key with very many changes is
    spread over its days; what holds between days comes from one row per key and day.
    """
    absent = F.struct(F.lit(True).alias("deleted"), *[
        F.lit(None).cast(snapshot.schema[value].dataType).alias(value) for value in values])
    given = F.struct(F.lit(False).alias("deleted"), *values)
    winners = changes.groupBy(key, F.col("changed_at").alias("time")).agg(F.max_by(
        F.when(is_delete(F.col("op")), absent).otherwise(given), "change_id").alias("state"))
    rows = snapshot.select(key, F.lit(None).cast("timestamp").alias("time"), given.alias("state"))
    rows = rows.unionByName(winners).withColumn(
        "day", F.coalesce(F.to_date("time"), F.lit(_FIRST_DAY).cast("date")))

    days, day = Window.partitionBy(key).orderBy("day"), Window.partitionBy(key, "day").orderBy("time")
    before = rows.groupBy(key, "day").agg(F.max(F.struct("time", "state"))["state"].alias("last"))
    before = before.select(key, "day", F.lag("last").over(days).alias("before"))
    starts = rows.withColumn("previous", F.lag("state").over(day)).join(before, [key, "day"]).where(
        ~F.col("state").eqNullSafe(F.coalesce("previous", "before", absent)))
    after = starts.groupBy(key, "day").agg(F.min("time").alias("first"))
    after = after.select(key, "day", F.lead("first").over(days).alias("after"))
    periods = starts.withColumn("next", F.lead("time").over(day)).join(after, [key, "day"])
    return periods.where("NOT state.deleted").select(
        key, *[f"state.{value}" for value in values], F.col("time").alias("valid_from"),
        F.coalesce("next", "after").alias("valid_to"))
