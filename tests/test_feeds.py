"""Feeds into keyed tables: redeliveries, broken lines, restarts and late rows."""

from __future__ import annotations

import json
from marquee.plans.requests import demand_from_stream, ingest_request_feed
from marquee.plans.store import SCORES_TABLE, first_scores_from_stream
from marquee.session import run_folder
from marquee.sources.tables import RECORDS_DDL, child_names
from marquee.streaming.scoring import request_stream

DEMAND = "request_id BIGINT, show_id BIGINT, requested_at TIMESTAMP"


def land(spark, folder, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def stream(spark, folder, ddl):
    return request_stream(spark, f"{folder}/landing", ddl=ddl, max_files_per_trigger=1)


def test_json_feed_holds_each_request_once(spark):
    def request(number):
        return json.dumps({"request_id": number, "entry_id": "1-0", "client": "tv   é\n",
                           "requested_at": "2026-03-02T00:00:00.123456Z"})

    folder = run_folder(spark, "feed-test")

    def landed(*lines):
        spark.createDataFrame([(line,) for line in lines], "value STRING").coalesce(1).write.mode(
            "append").text(f"{folder}/landing")

    # Lines made up for this test: one is cut off, one has no request id.
    landed(request(1), request(1), request(2), '{"request_id": 7, "entry')
    landed(request(2), request(3), '{"entry_id": "5-5"}', '{"request_id": 7, "entry')
    for more in (None, request(3), request(4)):
        if more:
            landed(more)
        requests, unreadable = ingest_request_feed(spark, f"{folder}/landing", folder)
    rows = sorted(requests.collect())
    assert [r.request_id for r in rows] == [1, 2, 3, 4]
    assert {(r.client, r.show_id, r.requested_at.microsecond) for r in rows} == {
        ("tv   é\n", None, 123456)}
    assert sorted(r.line for r in unreadable.collect()) == [
        '{"entry_id":"5-5"}', '{"request_id": 7, "entry']


def test_first_scores_win_over_restarts_and_empty_batches(spark):
    from datetime import datetime

    def record(show, batch, prediction, second):
        fields = [("category", "Dramas")] + ([("prediction", prediction)] if prediction else [])
        return (f"{SCORES_TABLE}:{show}", fields, batch, datetime(2026, 3, 2, 0, 0, second))

    folder = run_folder(spark, "first-test")
    land(spark, folder, [record(1, 3, "0.5", 1), record(1, 3, None, 2)], RECORDS_DDL)
    land(spark, folder, [], RECORDS_DDL)
    first_scores_from_stream(stream(spark, folder, RECORDS_DDL), folder)
    land(spark, folder, [record(1, 5, "0.9", 3), record(2, 5, "0.2", 3)], RECORDS_DDL)
    for _ in range(2):
        rows = first_scores_from_stream(stream(spark, folder, RECORDS_DDL), folder).collect()
        assert sorted((r.show_id, r.prediction, r.write_id) for r in rows) == [(1, None, 3), (2, 0.2, 5)]


def test_demand_counts_late_and_repeated_requests_once(spark):
    from datetime import datetime

    shows = spark.createDataFrame([(1, "Dramas"), (2, None)], "show_id BIGINT, category STRING")
    early, late = datetime(2026, 3, 2, 10, 59, 59, 999999), datetime(2026, 3, 5, 0, 0)
    folder = run_folder(spark, "demand-test")
    land(spark, folder, [(1, 1, late), (1, 1, late), (2, 2, late), (3, None, late), (4, 9, late)], DEMAND)
    demand_from_stream(stream(spark, folder, DEMAND), shows, folder)
    land(spark, folder, [(1, 1, late), (5, 1, early), (6, 1, late), (7, 2, late)], DEMAND)
    for _ in range(2):
        found = demand_from_stream(stream(spark, folder, DEMAND), shows, folder).collect()
        assert {(r.hour_start.day, r.hour_start.hour, r.category, r.n_requests) for r in found} == {
            (2, 10, "Dramas", 1), (5, 0, "Dramas", 2), (5, 0, None, 2)}


def test_a_stream_of_first_scores_claims_one_write_id(spark):
    from datetime import datetime

    folder = run_folder(spark, "first-claims")
    for batch in range(4):
        land(spark, folder, [(f"{SCORES_TABLE}:{batch}", [], batch, datetime(2026, 3, 2))], RECORDS_DDL)
    assert first_scores_from_stream(stream(spark, folder, RECORDS_DDL), folder).count() == 4
    names = [name.partition("-")[0] for name in child_names(spark, f"{folder}/scores")]
    assert (names.count("write"), names.count("claim")) == (4, 1)
