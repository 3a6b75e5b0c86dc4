"""Jobs over the request log: hygiene, counts and the kid-safe share of traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.ratings import KIDS_RATINGS, kid_safe_label
from marquee.operators import requests as ops
from marquee.operators.keyed import KeyedTable
from marquee.session import run_folder
from marquee.sources.tables import REQUESTS_DDL, read_table, stream_location
from marquee.streaming.feeds import (DEMAND_DDL, UNREADABLE, UNREADABLE_DDL, catalog_demand,
                                     demand_writer, once_per_key_writer, start_batches)
from marquee.streaming.scoring import request_stream


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "show_requests")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "show_catalog").select("show_id", "category", "rating")


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with redeliveries removed: one row per request id."""
    return ops.dedupe_requests(_requests(spark, data_dir))


def requests_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct requests per requested show, and whether the catalog holds it."""
    return ops.requests_per_show(_requests(spark, data_dir), _catalog(spark, data_dir))


def unmatched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests the scoring join drops (null or unknown show id), written to a side table."""
    unmatched = ops.unmatched_requests(_requests(spark, data_dir), _catalog(spark, data_dir))
    path = f"{run_folder(spark, 'unmatched')}/requests"
    unmatched.write.parquet(path)
    return spark.read.parquet(path)


def approx_distinct_requested_shows(spark: SparkSession, data_dir: str,
                                    relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null requested show ids (mergeable per task)."""
    return _requests(spark, data_dir).agg(
        F.approx_count_distinct("show_id", rsd=relative_sd).cast("double")
        .alias("approx_distinct_shows"))


def kid_safe_requests_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct requests for kid-safe catalog shows, per client app.

    Requests are first reduced to counts per (show, client), so the join with the
    catalog sees one row per pair instead of one per request.
    """
    per_pair = (_requests(spark, data_dir).where(F.col("show_id").isNotNull())
                .select("request_id", "show_id", "client").distinct()
                .groupBy("show_id", "client").agg(F.count(F.lit(1)).alias("n")))
    rated = _catalog(spark, data_dir).select(
        "show_id", kid_safe_label(F.col("rating")).alias("kid_safe"))
    joined = per_pair.join(rated, on="show_id", how="inner")
    totals = joined.groupBy("client").agg(
        F.sum("n").alias("n_requests"),
        F.sum(F.col("n") * F.col("kid_safe")).cast("bigint").alias("n_kid_safe"))
    return totals.select("client", "n_requests", "n_kid_safe",
                         (F.col("n_kid_safe") / F.col("n_requests")).alias("kid_safe_share"))


def top_requested_kid_safe_shows(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The most requested kid-safe catalog shows by distinct requests, ranked 1..top."""
    counts = ops.distinct_requests_per_show(_requests(spark, data_dir))
    kid_shows = _catalog(spark, data_dir).where(F.col("rating").isin(list(KIDS_RATINGS)))
    ranked = (counts.join(kid_shows, on="show_id", how="inner")
              .orderBy(F.col("n_requests").desc(), F.col("show_id").asc()).limit(top))
    order = Window.orderBy(F.col("n_requests").desc(), F.col("show_id").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"),
                         "show_id", "category", "rating", "n_requests")


def late_requests_by_client(spark: SparkSession, data_dir: str,
                            late_after_seconds: float = 3600.0) -> DataFrame:
    """Arrival lag per client app: distinct requests, those received more than
    ``late_after_seconds`` after they were made, their share, and the longest lag.

    Redeliveries are identical rows, so requests are first reduced per (client,
    request id), then per client; both steps combine map-side.
    """
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("requested_at"))) / 1e6
    per_request = _requests(spark, data_dir).groupBy("client", "request_id").agg(
        F.max(lag).alias("lag"))
    late = F.col("lag") > F.lit(late_after_seconds)
    return per_request.groupBy("client").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(late, 1)).alias("n_late"),
        (F.count(F.when(late, 1)) / F.count(F.lit(1))).alias("late_share"),
        F.max("lag").alias("max_lag_seconds"))


def demand_from_stream(requests: DataFrame, shows: DataFrame, folder: str) -> DataFrame:
    """Requests per hour and category, counted by a stream whose table and checkpoint lie in
    ``folder``. Calling it again with the same folder counts what has arrived since."""
    table = KeyedTable(requests.sparkSession, f"{folder}/demand", key="cell", ddl=DEMAND_DDL)
    start_batches(catalog_demand(requests, shows), demand_writer(table),
                  f"{folder}/checkpoint").awaitTermination()
    return table.read().select("cell.*", "n_requests")


def stream_hourly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per hour they were made in and category, kept up by a stream."""
    folder, file_glob = stream_location(spark, data_dir, "show_requests")
    requests = request_stream(spark, folder, file_glob=file_glob,
                              ddl="request_id BIGINT, show_id BIGINT, requested_at TIMESTAMP")
    return demand_from_stream(requests, _catalog(spark, data_dir), run_folder(spark, "demand"))


def ingest_request_feed(spark: SparkSession, landing: str, folder: str, source_format: str = "json",
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Load request files from ``landing`` into a table that holds each request once.

    Returns the request table and the lines that couldn't be read. Both lie in ``folder`` with
    the checkpoint; calling it again with the same folder loads what has landed since.
    """
    feed = request_stream(spark, landing, ddl=f"{REQUESTS_DDL}, {UNREADABLE} STRING",
                          max_files_per_trigger=max_files_per_trigger, source_format=source_format,
                          mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE)
    table = KeyedTable(spark, f"{folder}/requests", key="request_id", ddl=REQUESTS_DDL, keep="first")
    unreadable = KeyedTable(spark, f"{folder}/unreadable", key="line", ddl=UNREADABLE_DDL)
    start_batches(feed, once_per_key_writer(table, unreadable),
                  f"{folder}/checkpoint").awaitTermination()
    return table.read(), unreadable.read()


# --- reference SQL: the same results stated over the tables -------------------------

# One row per request id.
DEDUPED_REQUESTS_SQL = """
SELECT request_id, entry_id, show_id, requested_at, received_at, client
FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM show_requests)
WHERE rn = 1
"""

# Rows and distinct requests per requested show.
REQUESTS_PER_SHOW_SQL = """
SELECT r.show_id, count(*) AS n_rows, count(DISTINCT r.request_id) AS n_requests,
       r.show_id IN (SELECT show_id FROM show_catalog) AS in_catalog
FROM show_requests r WHERE r.show_id IS NOT NULL GROUP BY r.show_id
"""

# Requests the scoring join drops.
UNMATCHED_REQUESTS_SQL = """
SELECT request_id, entry_id, show_id,
       CASE WHEN show_id IS NULL THEN 'null_id' ELSE 'unknown_id' END AS reason
FROM show_requests
WHERE show_id IS NULL OR show_id NOT IN (SELECT show_id FROM show_catalog)
"""

# Kid-safe share of distinct requests per client.
KID_SAFE_BY_CLIENT_SQL = """
WITH counted AS (
  SELECT DISTINCT r.request_id, r.client,
         CASE WHEN c.rating IN ('G', 'TV-G', 'TV-Y', 'TV-Y7', 'TV-Y7-FV') THEN 1 ELSE 0 END AS kid_safe
  FROM show_requests r JOIN show_catalog c ON r.show_id = c.show_id
)
SELECT client, count(*) AS n_requests, CAST(sum(kid_safe) AS BIGINT) AS n_kid_safe,
       sum(kid_safe) / count(*) AS kid_safe_share
FROM counted GROUP BY client
"""

# The ten most requested kid-safe catalog shows.
TOP_KID_SAFE_SHOWS_SQL = """
WITH counts AS (
  SELECT c.show_id, c.category, c.rating, count(DISTINCT r.request_id) AS n_requests
  FROM show_catalog c JOIN show_requests r ON r.show_id = c.show_id
  WHERE c.rating IN ('G', 'TV-G', 'TV-Y', 'TV-Y7', 'TV-Y7-FV')
  GROUP BY c.show_id, c.category, c.rating
)
SELECT CAST(row_number() OVER (ORDER BY n_requests DESC, show_id) AS INTEGER) AS rank,
       show_id, category, rating, n_requests
FROM counts ORDER BY n_requests DESC, show_id LIMIT 10
"""

# Arrival lag per client: requests received more than an hour after they were made.
LATE_REQUESTS_BY_CLIENT_SQL = """
WITH per_request AS (
  SELECT client, request_id,
         max((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS lag
  FROM show_requests GROUP BY client, request_id
)
SELECT client, count(*) AS n_requests, count(*) FILTER (WHERE lag > 3600) AS n_late,
       (count(*) FILTER (WHERE lag > 3600)) / count(*) AS late_share,
       max(lag) AS max_lag_seconds
FROM per_request GROUP BY client
"""

# Distinct requests for catalog shows per hour they were made in and category.
HOURLY_CATEGORY_DEMAND_SQL = """
SELECT date_trunc('hour', r.requested_at) AS hour_start, c.category,
       count(DISTINCT r.request_id) AS n_requests
FROM show_requests r JOIN show_catalog c ON c.show_id = r.show_id
GROUP BY ALL
"""
