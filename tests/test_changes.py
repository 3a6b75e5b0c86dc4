"""Change-feed merges: winners by time then id, case-blind ops, deletes, inserts, as-of."""

from __future__ import annotations

import datetime as dt

from marquee.operators.changes import apply_changes

T = dt.datetime(2026, 3, 10)
CATALOG = [(1, "A", "G", T - dt.timedelta(days=30)), (2, "B", "PG", T - dt.timedelta(days=30)),
           (3, "C", "R", T - dt.timedelta(days=30))]


def at(hours):
    return T + dt.timedelta(hours=hours)


CHANGES = [
    (10, 1, "upsert", "A2", None, at(1), at(50)),     # arrives late but takes effect first
    (11, 1, "UPSERT", "A3", "TV-Y", at(2), at(2)),
    (11, 1, "UPSERT", "A3", "TV-Y", at(2), at(2)),    # redelivered copy
    (12, 2, "delete", None, None, at(1), at(1)),
    (13, 2, "upsert", "B2", "PG-13", at(1), at(3)),   # same time as the delete, greater id wins
    (14, 3, "Delete", None, None, at(5), at(5)),
    (15, 4, "upsert", "D", None, at(1), at(1)),       # a new show
    (16, 5, "upsert", "E", "G", at(1), at(1)),
    (17, 5, "delete", None, None, at(9), at(9)),
]


def frames(spark):
    snapshot = spark.createDataFrame(
        CATALOG, "show_id BIGINT, category STRING, rating STRING, updated_at TIMESTAMP")
    changes = spark.createDataFrame(
        CHANGES, "change_id BIGINT, show_id BIGINT, op STRING, category STRING, rating STRING, "
                 "changed_at TIMESTAMP, ingested_at TIMESTAMP")
    return snapshot, changes


def test_apply_all_changes(spark):
    snapshot, changes = frames(spark)
    got = {r.show_id: tuple(r)[1:] for r in apply_changes(snapshot, changes).collect()}
    assert got == {1: ("A3", "TV-Y", at(2)), 2: ("B2", "PG-13", at(1)), 4: ("D", None, at(1))}


def test_as_of_a_time(spark):
    snapshot, changes = frames(spark)
    got = {r.show_id: tuple(r)[1:] for r in apply_changes(snapshot, changes, as_of=at(1)).collect()}
    assert got == {1: ("A2", None, at(1)), 2: ("B2", "PG-13", at(1)),
                   3: ("C", "R", T - dt.timedelta(days=30)), 4: ("D", None, at(1)),
                   5: ("E", "G", at(1))}
