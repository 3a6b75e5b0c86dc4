"""Requests matched to later scores: limits, ties, either stream ahead, restarts, small state."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from marquee.plans.store import SCORES_TABLE
from marquee.session import run_folder
from marquee.streaming.matching import ASKED_DDL, scores_after_requests
from marquee.streaming.scoring import request_stream

START = datetime(2026, 3, 2)
DAY = 86_400


def at(seconds):
    return START + timedelta(seconds=seconds)


def record(show, seconds, batch=1, prediction="0.5", category="Dramas"):
    fields = [("category", category)] + ([("prediction", prediction)] if prediction else [])
    return (f"{SCORES_TABLE}:{show}", fields, batch, at(seconds))


REQUESTS = [
    [(1, 10, at(0)), (2, 10, at(5)), (2, 10, at(5)), (3, None, at(6)), (4, 11, at(7))],
    [(5, 12, at(8)), (6, 10, at(20.000001)), (1, 10, at(0))],
    [(7, 13, at(2 * DAY)), (8, 10, at(3 * DAY))],
]
RECORDS = [
    [record(10, 5, batch=2), record(10, 5, batch=2), record(10, 5, batch=3, prediction="0.9"),
     record(11, 6), record(12, 8 + DAY, prediction=None)],
    [record(10, 20, batch=4), record(11, 7.000001 + DAY)],
    [record(13, 2 * DAY + 1.5, prediction="0.1"), record(13, 2 * DAY + 1.5, prediction="0.7"),
     record(13, 2 * DAY + 1.5, prediction=None)],
]
# Request, batch, prediction and seconds waited.
EXPECTED = [(1, 2, 0.5, 5.0), (2, 2, 0.5, 0.0), (4, None, None, None), (5, 1, None, float(DAY)),
            (6, None, None, None), (7, 1, 0.7, 1.5), (8, None, None, None)]


def test_old_requests_leave_the_state(spark):
    folder = run_folder(spark, "waits-state")
    for day in range(5):
        spark.createDataFrame([(day, 10, at(day * DAY))], ASKED_DDL).coalesce(1).write.mode(
            "append").parquet(f"{folder}/requests")
        spark.createDataFrame([(10, day, at(day * DAY + 1), 0.5, "Dramas", "G")],
                              "show_id BIGINT, batch_id BIGINT, written_at TIMESTAMP, "
                              "prediction DOUBLE, category STRING, rating STRING").coalesce(
            1).write.mode("append").parquet(f"{folder}/scores")
    requests = request_stream(spark, f"{folder}/requests", ddl=ASKED_DDL, max_files_per_trigger=1)
    scores = request_stream(spark, f"{folder}/scores", max_files_per_trigger=1,
                            ddl=spark.read.parquet(f"{folder}/scores").schema)
    pairs = scores_after_requests(requests, scores, within_seconds=60, lateness="1 second", slices=1)
    query = pairs.writeStream.format("parquet").option("path", f"{folder}/pairs").option(
        "checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.read.parquet(f"{folder}/pairs").count() == 5
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3


def test_stored_requests_are_not_paired_with_every_score(spark):
    requests = spark.createDataFrame([(n, 10, at(n)) for n in range(300)], ASKED_DDL)
    scores = spark.createDataFrame(
        [(10, n, at(n + 0.5), 0.5, "Dramas", "G") for n in range(300)],
        "show_id BIGINT, batch_id BIGINT, written_at TIMESTAMP, prediction DOUBLE, "
        "category STRING, rating STRING")
    found = scores_after_requests(requests, scores)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.request_id: -r.score.lower_batch for r in found.collect()} == {n: n for n in range(300)}
