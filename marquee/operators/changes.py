"""Apply a catalog change feed (upserts and deletes) to a keyed catalog snapshot.

Per show the winning change has the latest ``changed_at``, then the greatest
``change_id``; arrival order does not matter and identical redeliveries cannot
change a maximum, so they count once. The winner is found with a grouped maximum
of a struct, combined map-side, so a show with many changes is not a hot spot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE_VALUES = ("category", "rating")


def is_delete(op: Column) -> Column:
    """``op`` names a delete, ignoring letter case."""
    return F.lower(op) == F.lit("delete")


def winning_changes(changes: DataFrame, key: str = "show_id",
                    values: Sequence[str] = CHANGE_VALUES,
                    as_of: datetime | None = None) -> DataFrame:
    """One row per changed key: ``key, changed_at, change_id, deleted`` and the values.

    With ``as_of``, only changes that took effect at or before that time count,
    whenever they arrived.
    """
    if as_of is not None:
        changes = changes.where(F.col("changed_at") <= F.lit(as_of))
    winner = F.max(F.struct(F.col("changed_at"), F.col("change_id"),
                            is_delete(F.col("op")).alias("deleted"),
                            *[F.col(v) for v in values]))
    return changes.groupBy(key).agg(winner.alias("_win")).select(key, "_win.*")


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str = "show_id",
                  values: Sequence[str] = CHANGE_VALUES, carried: Sequence[str] = (),
                  as_of: datetime | None = None) -> DataFrame:
    """The snapshot after its winning changes.

    A winning delete removes the key. A winning upsert keeps or adds it with the
    change's values exactly as given (nulls included) and ``updated_at`` set to
    its ``changed_at``; ``carried`` columns come from the snapshot, null for new
    keys. Keys without changes are unchanged. Returns ``key, *carried, *values,
    updated_at``.
    """
    wins = winning_changes(changes, key, values, as_of).select(
        key, "deleted", "changed_at", *[F.col(v).alias(f"_new_{v}") for v in values])
    base = snapshot.select(key, *carried, *values, "updated_at")
    merged = base.join(wins, on=key, how="full_outer")
    changed = F.col("changed_at").isNotNull()
    return merged.where(~F.coalesce(F.col("deleted"), F.lit(False))).select(
        key,
        *[F.col(c) for c in carried],
        *[F.when(changed, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(changed, F.col("changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def changed_keys(changes: DataFrame, key: str = "show_id") -> DataFrame:
    """Each key with at least one change, and whether its winning change deletes it."""
    return winning_changes(changes, key, values=()).select(key, "deleted")


def values_at_event_time(events: DataFrame, snapshot: DataFrame, changes: DataFrame, at: str,
                         key: str = "show_id",
                         values: Sequence[str] = CHANGE_VALUES) -> DataFrame:
    """Each distinct event with its key's values as they stood at the event's time ``at``.

    The snapshot's values hold until the first change, and each change until the next. Events
    whose key is null, absent or deleted at that time give no row. Adds ``values`` and the
    ``change_id`` of the deciding change, null while the snapshot's values hold.

    Events and changes are put in order within a key and hour, so a key with very many events
    is spread over its hours. What held at the start of an hour comes from a table of one row
    per key and hour.
    """
    hour = F.date_trunc("hour", F.col("time")).alias("hour")
    change = F.struct("changed_at", "change_id", is_delete(F.col("op")).alias("deleted"), *values)
    rows = changes.select(key, F.col("changed_at").alias("time"), change.alias("change")).unionByName(
        events.select(key, F.col(at).alias("time"), F.struct("*").alias("event")),
        allowMissingColumns=True).where(F.col(key).isNotNull()).select("*", hour)

    initial = F.struct(F.lit(None).cast("timestamp").alias("changed_at"),
                       F.lit(None).cast("bigint").alias("change_id"),
                       F.lit(False).alias("deleted"), *values)
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(key, "hour").agg(F.max("change").alias("change")).select(
        key, "hour", F.last("change", ignorenulls=True).over(earlier).alias("before"))
    hours = hours.join(snapshot.select(key, initial.alias("initial")), key, "left").select(
        key, "hour", F.coalesce("before", "initial").alias("before"))

    so_far = Window.partitionBy(key, "hour").orderBy(
        "time", F.col("event").isNotNull(), "change").rowsBetween(Window.unboundedPreceding, 0)
    dated = rows.repartition(key, "hour").distinct().withColumn(
        "within", F.last("change", ignorenulls=True).over(so_far)).where("event IS NOT NULL")
    return dated.join(hours, [key, "hour"]).select(
        "event", F.coalesce("within", "before").alias("state")).where("NOT state.deleted").select(
        "event.*", *[f"state.{value}" for value in values], "state.change_id")
