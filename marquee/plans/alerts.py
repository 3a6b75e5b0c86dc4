"""Alerts on the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import run_folder
from marquee.sources.tables import stream_location
from marquee.streaming.feeds import start_batches
from marquee.streaming.scoring import request_stream
from marquee.streaming.silence import SilenceAlerts

TIMED_REQUESTS_DDL = "request_id BIGINT, show_id BIGINT, requested_at TIMESTAMP"


def silences_from_stream(requests: DataFrame, folder: str, **limits: int) -> DataFrame:
    """Alerts after all requests that have arrived; ``limits`` are those of ``SilenceAlerts``.

    Calling it again with the same folder goes on with what has arrived since.
    """
    alerts = SilenceAlerts(requests.sparkSession, f"{folder}/alerts", **limits)
    start_batches(alerts.each_request_once(requests), alerts.writer(),
                  f"{folder}/checkpoint").awaitTermination()
    return alerts.read()


def alert_silent_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular shows that went without a request for six hours: titles that may have broken."""
    folder, file_glob = stream_location(spark, data_dir, "show_requests")
    requests = request_stream(spark, folder, file_glob=file_glob, ddl=TIMED_REQUESTS_DDL)
    return silences_from_stream(requests, run_folder(spark, "silences"))


# --- reference SQL: the same results stated over the tables -------------------------

# Requests with none of their show in the six hours after, and ten or more in the day before.
SILENT_SHOWS_SQL = """
WITH counted AS (SELECT DISTINCT request_id, show_id, requested_at FROM show_requests
                 WHERE show_id IS NOT NULL),
followed AS (
  SELECT show_id, requested_at AS silent_since,
         count(*) OVER (PARTITION BY show_id ORDER BY requested_at
                        RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING
                        AND CURRENT ROW) AS n_last_day,
         lead(requested_at) OVER (PARTITION BY show_id ORDER BY requested_at) AS resumed_at
  FROM counted)
SELECT show_id, silent_since, n_last_day, resumed_at FROM followed
WHERE n_last_day >= 10
  AND (resumed_at IS NULL OR resumed_at > silent_since + INTERVAL 6 HOURS)
  AND silent_since + INTERVAL 6 HOURS < (SELECT max(requested_at) FROM show_requests)
"""
