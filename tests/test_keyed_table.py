"""Keyed table save modes, upserts, deletions and replays."""

from __future__ import annotations

import pytest

from marquee.operators.keyed import KeyedTable
from marquee.session import run_folder
from marquee.sources.tables import child_names, created_new

DDL = "show_id BIGINT, category STRING, prediction DOUBLE"


def table(spark) -> KeyedTable:
    return KeyedTable(spark, f"{run_folder(spark, 'keyed-test')}/t", ddl=DDL)


def rows(spark, data):
    return spark.createDataFrame(data, DDL)


def content(t: KeyedTable):
    return sorted(tuple(r) for r in t.read().collect())


A = [(1, "Kids' TV", 0.9), (2, "Café Cinema", None), (3, None, -9.175785295154684e-4)]
B = [(2, "Dramas", 0.1), (4, "Westerns", 0.2)]


def test_ignore_skips_the_whole_second_write(spark):
    t = table(spark)
    t.write(rows(spark, A), "ignore", 1)
    t.write(rows(spark, B), "ignore", 2)
    assert content(t) == sorted(A)


def test_ignore_after_an_empty_first_write(spark):
    t = table(spark)
    t.write(rows(spark, []), "ignore", 1)
    t.write(rows(spark, B), "ignore", 2)
    assert content(t) == []


def test_append_is_an_upsert_and_repeats_change_nothing(spark):
    t = table(spark)
    t.write(rows(spark, A), "append", 1)
    t.write(rows(spark, B), "append", 2)
    expected = sorted([A[0], A[2]] + B)
    assert content(t) == expected
    t.write(rows(spark, B), "append", 2)
    assert content(t) == expected


def test_overwrite_replaces_the_table(spark):
    t = table(spark)
    t.write(rows(spark, A), "overwrite", 1)
    t.write(rows(spark, B), "overwrite", 2)
    assert content(t) == sorted(B)


def test_error_mode_raises_and_leaves_the_table(spark):
    t = table(spark)
    t.write(rows(spark, A), "error", 1)
    with pytest.raises(Exception):
        t.write(rows(spark, B), "error", 2)
    assert content(t) == sorted(A)


def test_deletions_and_empty_writes(spark):
    t = table(spark)
    t.upsert(rows(spark, []), 0)
    assert content(t) == []
    t.upsert(rows(spark, A), 1)
    gone = spark.createDataFrame([(1,), (9,)], "show_id BIGINT")
    t.upsert(rows(spark, B), 2, deleted_keys=gone)
    assert content(t) == sorted([A[2]] + B)
    t.upsert(rows(spark, [A[0]]), 3)
    assert content(t) == sorted(A[2:] + B + [A[0]])


def test_unknown_mode_is_rejected(spark):
    with pytest.raises(ValueError):
        table(spark).write(rows(spark, A), "merge", 1)


def test_compaction_keeps_the_live_rows_and_ignores_replays(spark):
    t = table(spark)
    t.upsert(rows(spark, A), 1)
    gone = spark.createDataFrame([(3,)], "show_id BIGINT")
    t.upsert(rows(spark, B), 2, deleted_keys=gone)
    before = content(t)
    t.compact(2)
    assert t.latest_base() == 2 and content(t) == before
    t.compact(2)
    t.upsert(rows(spark, A), 1)
    assert content(t) == before
    t.upsert(rows(spark, [(2, "Later", 0.7)]), 3)
    assert content(t) == sorted([A[0], (2, "Later", 0.7), B[1]])
    t.compact(3)
    t.upsert(rows(spark, [(5, None, None)]), 4)
    assert content(t) == sorted([A[0], (2, "Later", 0.7), B[1], (5, None, None)])


def test_reads_open_only_the_base_and_later_writes(spark):
    t = table(spark)
    for write_id in range(4):
        t.upsert(rows(spark, [(write_id, "x", float(write_id))]), write_id)
    t.compact(3)
    t.upsert(rows(spark, [(9, "y", 9.0)]), 4)
    opened = {path.rsplit("/", 2)[1] for path in t.read().inputFiles()}
    assert opened == {"base-3-0", "write-4-0"}
    assert content(t) == [(i, "x", float(i)) for i in range(4)] + [(9, "y", 9.0)]


def test_a_replay_stands_for_the_earlier_attempt(spark):
    t = table(spark)
    t.upsert(rows(spark, A), 1)
    t.upsert(rows(spark, [(2, "Westerns", 0.9)]), 2)
    t.upsert(rows(spark, [(2, "Dramas", 0.1)]), 2)
    assert content(t) == sorted([A[0], (2, "Dramas", 0.1), A[2]])
    t.upsert(rows(spark, []), 2)
    assert content(t) == sorted(A)


def test_overwrite_under_dynamic_partition_mode(spark):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        t = table(spark)
        t.write(rows(spark, A), "append", 5)
        t.write(rows(spark, B), "overwrite", 1)
        assert content(t) == sorted(B)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_first_write_of_a_key_can_win(spark):
    t = table(spark)
    t.upsert(rows(spark, A), 1)
    t.upsert(rows(spark, B), 2)
    first = KeyedTable(spark, t.path, ddl=DDL, keep="first")
    assert content(first) == sorted(A + B[1:])


def test_many_writes_in_one_go(spark):
    t = table(spark)
    many = spark.createDataFrame(
        [(*row, number) for number, part in ((3, A), (5, B)) for row in part], f"{DDL}, batch INT")
    t.upsert_writes(many, "batch")
    assert content(t) == sorted([A[0], A[2]] + B)
    assert sorted(tuple(r) for r in t.read(through=4).collect()) == sorted(A)
    t.upsert(rows(spark, [(1, "Later", 1.0)]), 4)
    t.compact(4)
    assert content(t) == sorted([(1, "Later", 1.0), A[2]] + B)


def test_streams_take_turns_without_losing_scores(spark):
    t = table(spark)

    def deliver(stream, batch, show, value):
        t.upsert(rows(spark, [(show, stream, value)]), t.write_id_of(stream, batch))

    deliver("a", 0, 1, 0.1)
    deliver("b", 0, 2, 0.2)
    deliver("a", 1, 3, 0.3)
    deliver("b", 1, 3, 0.4)
    expected = [(1, "a", 0.1), (2, "b", 0.2), (3, "b", 0.4)]
    assert content(t) == expected
    deliver("a", 1, 3, 0.3)
    assert content(t) == expected
    t.compact(3)
    deliver("b", 1, 3, 0.4)
    deliver("a", 1, 3, 0.3)
    assert t.latest_base() == 3 and content(t) == expected
    deliver("a", 2, 2, 0.5)
    assert content(t) == [expected[0], (2, "a", 0.5), expected[2]]


def test_compaction_waits_for_writes_that_have_begun(spark):
    t = table(spark)
    t.upsert(rows(spark, A), t.write_id_of("a", 0))
    begun = t.write_id_of("a", 1)
    t.upsert(rows(spark, B), t.write_id_of("b", 0))
    t.compact(2)
    assert t.latest_base() == begun - 1
    t.upsert(rows(spark, [(7, "Late", 0.7)]), t.write_id_of("a", 1))
    assert (7, "Late", 0.7) in content(t)
    given_up = t.write_id_of("a", 2)
    t.compact(given_up, past_unfinished=True)
    assert t.latest_base() == given_up
    t.upsert(rows(spark, [(8, "Back", 0.8)]), t.write_id_of("a", 2))
    assert (8, "Back", 0.8) in content(t)


def test_streams_that_take_turns_keep_their_write_ids(spark):
    t = table(spark)
    context = spark.sparkContext

    def deliver(stream, start, batch, show):
        context.setLocalProperty("sql.streaming.queryId", stream)
        context.setLocalProperty("spark.jobGroup.id", start)
        try:
            write_id = t.sole_write_id(batch)
        finally:
            context.setLocalProperty("sql.streaming.queryId", None)
            context.setLocalProperty("spark.jobGroup.id", None)
        t.upsert(rows(spark, [(show, stream, 0.5)]), write_id)
        return write_id

    assert [deliver("a", "a1", batch, 1) for batch in range(3)] == [0, 1, 2]
    assert [deliver("a", "a2", batch, 2) for batch in (2, 3)] == [2, 3]
    assert [deliver("b", "b1", batch, 3) for batch in range(2)] == [4, 5]
    assert [deliver("a", "a3", batch, 4) for batch in (3, 4, 5)] == [3, 6, 7]


def test_looking_up_keys_reads_only_their_parts(spark):
    from marquee.operators.split import SplitTable

    shows = spark.range(1000).selectExpr("id AS show_id", "id * 2 AS double")
    stored = SplitTable.write(shows, f"{run_folder(spark, 'split-test')}/t", part_rows=50)
    found = stored.of(spark.createDataFrame([(7,), (7000,)], "show_id BIGINT"))
    assert [tuple(r) for r in found.collect()] == [(7, 14)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_part" in plan and len(stored.rows().inputFiles()) == 20
    assert stored.rows().count() == 1000


def test_compact_command(spark):
    import json
    import os
    import subprocess
    import sys

    t = table(spark)
    t.upsert(rows(spark, A), 1)
    t.upsert(rows(spark, B), 2)
    done = subprocess.run(
        [sys.executable, "-m", "marquee", "--master", "local[1]", "compact", "--table", t.path,
         "--through", "2", "--ddl", DDL],
        capture_output=True, text=True, timeout=300, check=True, cwd=os.getcwd())
    assert json.loads(done.stdout.strip().splitlines()[-1])["base"] == 2
    assert t.latest_base() == 2
    assert content(t) == sorted([A[0], A[2]] + B)


def test_listing_a_large_folder_takes_no_more_calls(spark, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []

    def counted(command, *args, **kwargs):
        if not command.startswith("m\n"):  # Python also tells the JVM which objects it let go.
            calls.append(command)
        return send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", counted)
    needed = []
    for size in (3, 40):
        folder = run_folder(spark, "listed")
        names = {f"claim-{number}" for number in range(size)}
        for name in names:
            assert created_new(spark, f"{folder}/{name}")
        calls.clear()
        assert set(child_names(spark, folder)) >= names
        needed.append(len(calls))
    assert needed[0] == needed[1]
