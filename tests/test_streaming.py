"""The scoring stream over landed request files: several micro-batches, an empty one,
restarts, the in-memory preview, and a catalog read fresh for every batch."""

from __future__ import annotations

import pytest

from marquee.features.kid_safe import feature_frame, fit_feature_stages
from marquee.operators.keyed import KeyedTable
from marquee.session import run_folder
from marquee.streaming.scoring import (
    SCORE_TABLE_DDL,
    keyed_batch_writer,
    request_stream,
    score_shows,
    start_scoring_stream,
)
from marquee.training.models import served_regression

CATALOG = [(1, "Kids' TV", "TV-Y"), (2, "Dramas", "TV-MA"), (3, None, "PG"), (4, "Café", None),
           (5, "Dramas", "G"), (6, "Kids' TV", "tv-y")]
# Request files in landing order; the first is empty, ids 99 and null are unknown.
BATCHES = [[], [1, 1, 2, None, 99], [2, 3, 3], [1, 6]]


@pytest.fixture(scope="module")
def setup(spark):
    catalog = spark.createDataFrame(CATALOG, "show_id BIGINT, category STRING, rating STRING")
    stages = fit_feature_stages(catalog)
    model = served_regression().fit(feature_frame(stages, catalog))
    scored = score_shows(stages, model, catalog)
    expected = {r.show_id: tuple(r) for r in scored.collect()}
    return catalog, stages, model, scored, expected


def land(spark, batches):
    folder = run_folder(spark, "landing-test")
    for ids in batches:
        spark.createDataFrame([(i,) for i in ids], "show_id BIGINT").coalesce(1).write.mode(
            "append").parquet(f"{folder}/landing")
    return folder


def run(spark, folder, scored, stop_after=None):
    table = KeyedTable(spark, f"{folder}/scores", ddl=SCORE_TABLE_DDL)
    query = start_scoring_stream(
        request_stream(spark, f"{folder}/landing", max_files_per_trigger=1),
        keyed_batch_writer(table, scored=scored), checkpoint=f"{folder}/checkpoint",
        query_name=None if stop_after else "predictions_test", processing_time=None)
    try:
        if stop_after is None:
            query.processAllAvailable()
        else:
            while query.isActive and (query.lastProgress or {}).get("batchId", -1) < stop_after:
                query.awaitTermination(0.05)
        batches = [p["batchId"] for p in query.recentProgress]
    finally:
        query.stop()
    return table, batches


def test_stream_keeps_one_score_per_known_show(spark, setup):
    _, _, _, scored, expected = setup
    folder = land(spark, BATCHES)
    table, batches = run(spark, folder, scored)
    assert len(set(batches)) >= 3
    got = {r.show_id: tuple(r) for r in table.read().collect()}
    assert got == {k: expected[k] for k in (1, 2, 3, 6)}


def test_restart_resumes_without_loss_or_repeat(spark, setup):
    _, _, _, scored, expected = setup
    folder = land(spark, BATCHES)
    run(spark, folder, scored, stop_after=1)
    table, _ = run(spark, folder, scored)
    table, again = run(spark, folder, scored)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == sorted(expected[k] for k in (1, 2, 3, 6))


def test_streamed_join_holds_every_scored_request(spark, setup):
    from marquee.streaming.scoring import enrich, start_file_sink

    _, _, _, scored, expected = setup
    folder = land(spark, BATCHES)
    joined = enrich(request_stream(spark, f"{folder}/landing"), scored)
    start_file_sink(joined, f"{folder}/rows", f"{folder}/sink").awaitTermination()
    got = sorted((tuple(r) for r in spark.read.parquet(f"{folder}/rows").collect()), key=str)
    assert got == sorted((expected[i] for ids in BATCHES for i in ids if i in expected), key=str)


def test_a_new_checkpoint_writes_after_earlier_scores(spark, setup):
    _, _, _, scored, expected = setup
    folder = land(spark, BATCHES)
    table, _ = run(spark, folder, scored)
    changed = scored.withColumn("prediction", scored.prediction + 1)
    for compacted in (False, True):
        query = start_scoring_stream(
            request_stream(spark, f"{folder}/landing"),
            keyed_batch_writer(table, scored=changed), checkpoint=f"{folder}/new-{compacted}",
            query_name=None, available_now=True)
        query.awaitTermination()
        got = {r.show_id: r.prediction for r in table.read().collect()}
        assert got == {k: expected[k][3] + 1 + compacted for k in (1, 2, 3, 6)}
        table.compact(max(number for number, _ in table._folders("write-")))
        changed = changed.withColumn("prediction", changed.prediction + 1)


def test_fresh_catalog_reaches_later_batches(spark, setup):
    catalog, stages, model, _, _ = setup
    folder = run_folder(spark, "fresh-test")
    catalog.write.parquet(f"{folder}/catalog/v1")

    def load(ids):
        return spark.read.parquet(f"{folder}/catalog/current").join(ids, "show_id", "left_semi")

    catalog.write.parquet(f"{folder}/catalog/current")
    table = KeyedTable(spark, f"{folder}/scores", ddl=SCORE_TABLE_DDL)
    write = keyed_batch_writer(table, load_catalog=load, stages=stages, model=model)
    ids = spark.createDataFrame([(2,), (2,)], "show_id BIGINT")
    write(ids, 0)
    before = table.read().collect()[0]
    changed = spark.createDataFrame([(2, "Dramas", "G")], "show_id BIGINT, category STRING, rating STRING")
    changed.write.mode("overwrite").parquet(f"{folder}/catalog/current")
    write(ids, 1)
    after = table.read().collect()[0]
    assert before.rating == "TV-MA" and after.rating == "G"
    assert before.prediction < 0.5 < after.prediction


def test_stream_location_for_file_and_folder_tables(spark):
    from marquee.sources.tables import stream_location

    root = run_folder(spark, "layout-test")
    spark.createDataFrame([(1,)], "show_id BIGINT").coalesce(1).write.parquet(
        f"{root}/folder_layout/show_requests.parquet")
    assert stream_location(spark, f"{root}/folder_layout", "show_requests") == (
        f"{root}/folder_layout/show_requests.parquet", None)
    assert stream_location(spark, f"{root}/file_layout", "show_requests") == (
        f"{root}/file_layout", "show_requests.parquet")


def test_service_scores_landed_files_until_stopped(spark, setup):
    from marquee.streaming.service import start_service

    catalog, stages, model, _, expected = setup
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import TrainValidationSplitModel

    folder = land(spark, BATCHES)
    catalog.write.parquet(f"{folder}/catalog")
    stages.write().overwrite().save(f"{folder}/stages")
    tuned = TrainValidationSplitModel(model, validationMetrics=[0.0])
    estimator = served_regression()
    tuned.set(tuned.estimator, estimator)
    tuned.set(tuned.estimatorParamMaps, [{estimator.regParam: 0.01}])
    tuned.set(tuned.evaluator, RegressionEvaluator())
    tuned.write().overwrite().save(f"{folder}/model")
    query = start_service(spark, requests_folder=f"{folder}/landing",
                          catalog_path=f"{folder}/catalog", stages_path=f"{folder}/stages",
                          model_path=f"{folder}/model", table_path=f"{folder}/scores",
                          work_folder=f"{folder}/work", query_name="service_test",
                          trigger="0 seconds", max_files_per_trigger=1, compact_every=2)
    assert query.isActive and query.name == "service_test"
    query.processAllAvailable()
    query.stop()
    stored = KeyedTable(spark, f"{folder}/scores", ddl=SCORE_TABLE_DDL)
    assert stored.latest_base() == 3
    got = {r.show_id: tuple(r) for r in stored.read().collect()}
    assert got == {k: expected[k] for k in (1, 2, 3, 6)}
