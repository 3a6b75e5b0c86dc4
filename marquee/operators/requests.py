"""Request-log operators: redelivery removal, per-show counts and join audits.

A request delivered more than once appears as identical rows with the same
``request_id``. Counting distinct requests per group uses two aggregation levels
(first by group and request id, then by group), both combined map-side, so a show
holding a third of all requests is spread over many tasks instead of landing in
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request, columns unchanged.

    A redelivered request is an identical row, so whole-row ``distinct`` removes the
    copies. It runs as a hash aggregation on the row itself, which is faster than
    keeping the first row per id (a sort-based aggregation over every column).
    """
    return requests.distinct()


def requests_per_show(requests: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per non-null show id: rows, distinct requests, and whether the catalog holds it.

    ``catalog_ids`` must hold each show id once, as a keyed catalog does.
    """
    per_request = (requests.where(F.col("show_id").isNotNull())
                   .groupBy("show_id", "request_id").agg(F.count(F.lit(1)).alias("copies")))
    per_show = per_request.groupBy("show_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"))
    known = catalog_ids.select("show_id").withColumn("in_catalog", F.lit(True))
    return (per_show.join(known, on="show_id", how="left")
            .select("show_id", "n_rows", "n_requests",
                    F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")))


def unmatched_requests(requests: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Request rows the scoring join drops, with reason ``null_id`` or ``unknown_id``.

    A null id equals no catalog id, so one anti join over one scan finds both kinds.
    """
    reason = F.when(F.col("show_id").isNull(), F.lit("null_id")).otherwise(F.lit("unknown_id"))
    return requests.join(catalog_ids.select("show_id"), on="show_id", how="left_anti").select(
        "request_id", "entry_id", "show_id", reason.alias("reason"))


def distinct_requests_per_show(requests: DataFrame) -> DataFrame:
    """``show_id, n_requests``: distinct request ids per non-null show."""
    return (requests.where(F.col("show_id").isNotNull())
            .select("show_id", "request_id").distinct()
            .groupBy("show_id").agg(F.count(F.lit(1)).alias("n_requests")))
