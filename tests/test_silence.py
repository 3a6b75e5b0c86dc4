"""Alerts for silent shows: late requests, borders of micro-batches, restarts, limits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from marquee.plans.alerts import TIMED_REQUESTS_DDL, silences_from_stream
from marquee.session import run_folder
from marquee.streaming.scoring import request_stream
from marquee.streaming.silence import SilenceAlerts

START = datetime(2026, 3, 2)
HOUR = 3_600_000_000


def at(micros):
    return START + timedelta(microseconds=micros)


def plain_alerts(requests, quiet=6, busy=24, least=10):
    """The same alerts from a plain list of (request, show, microseconds)."""
    latest = max(time for _, _, time in requests)
    times = {}
    for _, show, time in sorted(set(requests), key=lambda request: request[2]):
        if show is not None:
            times.setdefault(show, []).append(time)
    found = []
    for show, asked in times.items():
        for time in sorted(set(asked)):
            later = [other for other in asked if other > time]
            n = sum(time - busy * HOUR < other <= time for other in asked)
            if n >= least and time + quiet * HOUR < (later[0] if later else latest):
                found.append((show, at(time), n, at(later[0]) if later else None))
    return sorted(found, key=str)


def land(spark, folder, rows):
    spark.createDataFrame([(number, show, at(time)) for number, show, time in rows],
                          TIMED_REQUESTS_DDL).coalesce(1).write.mode("append").parquet(folder)


def alerts_of(spark, folder, **limits):
    requests = request_stream(spark, f"{folder}/landing", ddl=TIMED_REQUESTS_DDL,
                              max_files_per_trigger=1)
    return sorted(map(tuple, silences_from_stream(requests, folder, **limits).collect()), key=str)


def test_limits_are_exact_and_late_requests_withdraw_alerts(spark):
    folder = run_folder(spark, "silence-test")
    # Show 1: the first of ten requests is just within the day before the last one; show 2: just
    # outside. Show 3 comes back after exactly six hours, show 4 a microsecond later.
    busy = [(0, 1, 1), *((n, 1, 24 * HOUR - n) for n in range(1, 9)), (9, 1, 24 * HOUR),
            (10, 2, 0), *((10 + n, 2, 24 * HOUR - n) for n in range(1, 9)), (19, 2, 24 * HOUR)]
    busy += [(100 * show + n, show, 24 * HOUR) for show in (3, 4) for n in range(10)]
    busy += [(390, 3, 30 * HOUR), (490, 4, 30 * HOUR + 1)]
    land(spark, f"{folder}/landing", busy)
    back = (4, at(24 * HOUR), 10, at(30 * HOUR + 1))
    assert alerts_of(spark, folder) == [(1, at(24 * HOUR), 10, None), back]
    # The clock moves on with a request that names no show.
    land(spark, f"{folder}/landing", [(500, None, 40 * HOUR)])
    assert alerts_of(spark, folder) == [
        (1, at(24 * HOUR), 10, None), (3, at(30 * HOUR), 11, None), back,
        (4, at(30 * HOUR + 1), 11, None)]
    # Late requests: show 1 fell silent later than it seemed, and show 2 was popular after all.
    land(spark, f"{folder}/landing", [(501, 1, 29 * HOUR), (502, 2, 20 * HOUR), (500, None, 40 * HOUR)])
    assert alerts_of(spark, folder) == [
        (1, at(29 * HOUR), 10, None), (2, at(24 * HOUR), 10, None), (3, at(30 * HOUR), 11, None), back,
        (4, at(30 * HOUR + 1), 11, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_alerts_in_any_order_of_arrival(spark, seed):
    draw = random.Random(seed)
    requests = []
    for number in range(400):
        burst = draw.choice([0, 9, 11, 30, 34, 60]) * HOUR
        requests.append((number, draw.choice([1, 1, 2, 3, None]), burst + draw.randrange(8) * HOUR // 2))
    requests += draw.sample(requests, 40)
    draw.shuffle(requests)
    limits = {"quiet_hours": 2, "busy_hours": 5, "least": 12}
    folder = run_folder(spark, "silence-random")
    for part in range(4):
        land(spark, f"{folder}/landing", requests[part::4])
    found = alerts_of(spark, folder, compact_every=2, **limits)
    assert found and found == plain_alerts(requests, 2, 5, 12)


def test_a_repeated_batch_changes_nothing(spark):
    alerts = SilenceAlerts(spark, run_folder(spark, "silence-replay"), least=2)
    batches = [[(1, 1, at(0)), (2, 1, at(5)), (3, 2, at(0))], [(4, 2, at(1)), (5, 3, at(9 * HOUR))]]
    write = alerts.writer()
    for number in (0, 1, 1):
        write(spark.createDataFrame(batches[number], TIMED_REQUESTS_DDL), number)
        if number:
            assert sorted(map(tuple, alerts.read().collect())) == [
                (1, at(5), 2, None), (2, at(1), 2, None)]


def test_silences_are_worked_out_once(spark, monkeypatch):
    alerts = SilenceAlerts(spark, run_folder(spark, "silence-once"), least=2)
    plans, upsert = [], alerts.silences.upsert

    def noted(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        upsert(rows, *args, **kwargs)

    monkeypatch.setattr(alerts.silences, "upsert", noted)
    alerts.writer()(spark.createDataFrame([(1, 1, at(0)), (2, 1, at(5))], TIMED_REQUESTS_DDL), 0)
    assert plans and plans[0].startswith("InMemoryRelation")


def test_no_requests(spark):
    folder = run_folder(spark, "silence-empty")
    land(spark, f"{folder}/landing", [])
    assert alerts_of(spark, folder) == []
    with pytest.raises(ValueError):
        SilenceAlerts(spark, folder, quiet_hours=0)
