"""Scoring jobs: the streaming flagship, its batch twin, previews and rescoring.

All of them load the saved feature stages and tuned model from the shared folder
before any stream starts, and score each show once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import apply_changes, changed_keys
from marquee.operators.keyed import KeyedTable
from marquee.plans.artifacts import catalog, saved_scoring, scored_catalog
from marquee.plans.store import stored_scores
from marquee.session import run_folder
from marquee.sources.tables import read_table, stream_location
from marquee.streaming.scoring import (
    SCORE_COLUMNS,
    SCORE_TABLE_DDL,
    enrich,
    keyed_batch_writer,
    request_stream,
    score_shows,
    start_file_sink,
    start_scoring_stream,
)


def requests_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log as a stream with the declared ``show_id BIGINT`` schema."""
    folder, file_glob = stream_location(spark, data_dir, "show_requests")
    return request_stream(spark, folder, file_glob=file_glob)


def stream_kid_safe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: stream requests, score them, keep one score per show in a keyed table.

    The named query runs on a 2-second trigger until stopped; here it is stopped
    once everything present has been processed, and the keyed table is returned.
    """
    folder = run_folder(spark, "stream-scores")
    scored = scored_catalog(spark, data_dir)
    table = KeyedTable(spark, f"{folder}/scores", key="show_id", ddl=SCORE_TABLE_DDL)
    query = start_scoring_stream(requests_as_stream(spark, data_dir),
                                 keyed_batch_writer(table, scored=scored),
                                 checkpoint=f"{folder}/checkpoint", query_name="predictions")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def batch_kid_safe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request row for a catalog show, scored in one batch run."""
    scored = scored_catalog(spark, data_dir).rows()
    requests = read_table(spark, data_dir, "show_requests").select(
        "request_id", "entry_id", "show_id")
    return enrich(requests, scored).select(
        "request_id", "entry_id", "show_id", "category", "rating", "prediction")


def _drain_to_files(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    folder = run_folder(spark, name)
    query = start_file_sink(stream, f"{folder}/rows", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/rows")


def read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request stream read with its declared schema, drained to files and read back."""
    return _drain_to_files(spark, requests_as_stream(spark, data_dir), "request-stream")


def enrich_requests_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-static join of requests and the catalog snapshot on show id."""
    folder, file_glob = stream_location(spark, data_dir, "show_requests")
    requests = request_stream(spark, folder, file_glob=file_glob,
                              ddl="request_id BIGINT, show_id BIGINT")
    enriched = enrich(requests, catalog(spark, data_dir)).select(
        "request_id", "show_id", "category", "rating")
    return _drain_to_files(spark, enriched, "enriched-requests")


def preview_scores_memory_table(spark: SparkSession, data_dir: str,
                                table_name: str = "scored_requests_preview") -> DataFrame:
    """Every scored request, streamed into a table with this name in the session.

    The rows lie in files of the shared folder; the name is a view of them.
    """
    scored = enrich(requests_as_stream(spark, data_dir),
                    scored_catalog(spark, data_dir).rows())
    rows = _drain_to_files(spark, scored.select(*SCORE_COLUMNS), "preview")
    rows.createOrReplaceTempView(table_name)
    return spark.table(table_name)


def score_with_fresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scoring that reads the catalog again for every micro-batch.

    The catalog read here is the snapshot with the change feed applied, as a
    catalog store that receives the changes would serve it. Each batch reads only
    the rows of the shows it asks for (a semi-join with its distinct ids, broadcast
    by Spark when their size is under the threshold) and featurizes and scores only
    those.
    """
    folder = run_folder(spark, "fresh-scores")
    stages, model = saved_scoring(spark, data_dir)
    table = KeyedTable(spark, f"{folder}/scores", key="show_id", ddl=SCORE_TABLE_DDL)

    def load_catalog(ids: DataFrame) -> DataFrame:
        wanted = ids
        snapshot = read_table(spark, data_dir, "show_catalog").select(
            "show_id", "category", "rating", "updated_at").join(wanted, "show_id", "left_semi")
        changes = read_table(spark, data_dir, "catalog_changes").join(
            wanted, "show_id", "left_semi")
        return apply_changes(snapshot, changes).select("show_id", "category", "rating")

    writer = keyed_batch_writer(table, load_catalog=load_catalog, stages=stages, model=model)
    query = start_scoring_stream(requests_as_stream(spark, data_dir), writer,
                                 checkpoint=f"{folder}/checkpoint",
                                 query_name="fresh_predictions")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def rescore_changed_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore shows touched by the change feed and update the stored score table.

    The stored scores (decoded from the score records) seed a keyed table; changed
    shows present after the merge are rescored and upserted, and deleted shows are
    removed, in one write. Returns the rescored rows.
    """
    folder = run_folder(spark, "rescore")
    stages, model = saved_scoring(spark, data_dir)
    snapshot = read_table(spark, data_dir, "show_catalog").select(
        "show_id", "category", "rating", "updated_at")
    changes = read_table(spark, data_dir, "catalog_changes")
    touched = changed_keys(changes)
    present = apply_changes(snapshot.join(touched.select("show_id"), "show_id", "left_semi"),
                            changes).select("show_id", "category", "rating")
    rescored = score_shows(stages, model, present)
    rescored.write.parquet(f"{folder}/rescored")
    rescored = spark.read.parquet(f"{folder}/rescored")
    removed = touched.where(F.col("deleted")).select("show_id")

    table = KeyedTable(spark, f"{folder}/scores", key="show_id", ddl=SCORE_TABLE_DDL)
    table.write(stored_scores(spark, data_dir).select(*SCORE_COLUMNS), mode="overwrite",
                write_id=0)
    table.upsert(rescored, write_id=1, deleted_keys=removed)
    return rescored


def stale_stored_scores(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Stored scores that no longer hold, with the first reason found.

    Each stored show is compared with the current catalog (snapshot plus change
    feed) and with the saved model's score of its current row: ``deleted`` when the
    show is gone, ``values_changed`` when the stored category or rating differs
    from the current one (nulls compare equal), ``score_drift`` when the stored
    prediction is missing or more than ``tolerance`` from the fresh score. These are
    the shows a rescoring run must write or remove.
    """
    stages, model = saved_scoring(spark, data_dir)
    stored = stored_scores(spark, data_dir).select(
        "show_id", F.col("category").alias("stored_category"),
        F.col("rating").alias("stored_rating"), F.col("prediction").alias("stored_prediction"))
    snapshot = read_table(spark, data_dir, "show_catalog").select(
        "show_id", "category", "rating", "updated_at").join(stored, "show_id", "left_semi")
    changes = read_table(spark, data_dir, "catalog_changes").join(stored, "show_id", "left_semi")
    current = apply_changes(snapshot, changes).select("show_id", "category", "rating")
    fresh = score_shows(stages, model, current).select(
        "show_id", F.col("category").alias("current_category"),
        F.col("rating").alias("current_rating"), F.col("prediction").alias("fresh_prediction"))
    compared = stored.join(fresh, "show_id", "left")
    reason = (F.when(F.col("fresh_prediction").isNull(), F.lit("deleted"))
              .when(~F.col("stored_category").eqNullSafe(F.col("current_category"))
                    | ~F.col("stored_rating").eqNullSafe(F.col("current_rating")),
                    F.lit("values_changed"))
              .when(F.col("stored_prediction").isNull()
                    | (F.abs(F.col("stored_prediction") - F.col("fresh_prediction"))
                       > F.lit(tolerance)), F.lit("score_drift")))
    return (compared.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("show_id", "stored_category", "stored_rating", "current_category",
                    "current_rating", "stored_prediction", "fresh_prediction", "reason"))


# --- reference SQL: the same results stated over the tables -------------------------

# Every request's show id.
REQUEST_SHOW_IDS_SQL = "SELECT show_id FROM show_requests"

# Requests joined to the catalog.
ENRICHED_REQUESTS_SQL = """
SELECT r.request_id, r.show_id, c.category, c.rating
FROM show_requests r JOIN show_catalog c ON r.show_id = c.show_id
"""
