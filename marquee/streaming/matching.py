"""Requests matched to the score stored for their show soon afterwards, from two streams.

Each stream fills a keyed table. Requests meet their scores when the tables are read, so it doesn't
matter which stream runs ahead or how late a row comes. Requests and scores of a show are put in one
order of time, in which the score that counts is the next one. So the work grows with the rows, not
with the pairs, which are many for a show that is requested and scored all day.

Two streams can also be joined directly, which gives all pairs as they come up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.keyed import KeyedTable
from marquee.streaming.feeds import BatchWriter

ASKED_DDL = "request_id BIGINT, show_id BIGINT, received_at TIMESTAMP"
STORED_DDL = ("stored STRUCT<show_id: BIGINT, written_at: TIMESTAMP, batch_id: BIGINT, "
              "prediction: DOUBLE, category: STRING, rating: STRING>")


def _ranked_score() -> Column:
    """A score such that the greatest counts: its time and batch are negated."""
    return F.struct((-F.unix_micros("written_at")).alias("sooner"),
                    (-F.col("batch_id")).alias("lower_batch"), "prediction", "category", "rating")


def scores_after_requests(requests: DataFrame, scores: DataFrame, within_seconds: int = 86_400,
                          lateness: str = "1 day", slices: int = 8) -> DataFrame:
    """``request_id`` and ``score`` of each request with each score of its show that was written
    from the request's arrival to ``within_seconds`` later, both ends included.

    Stored tables give every request once instead, with all its columns and the first such score,
    or null. The rest holds for streams.

    Each stream must be in order of its time but for ``lateness``; rows that come later still can
    be missed. The requests of a show are dealt to ``slices`` tasks, each of which gets all of the
    show's scores, so that a show with much of the traffic doesn't land in one task. Rows meet only
    within periods of ``within_seconds``: a score goes to its own period and the one before.
    """
    if not requests.isStreaming and not scores.isStreaming:
        return _with_next_score(requests, scores, within_seconds)

    def period(time: str) -> Column:
        return F.floor(F.unix_micros(time) / (max(within_seconds, 1) * 1_000_000))

    asked = requests.where("show_id IS NOT NULL AND received_at IS NOT NULL").select(
        "request_id", "received_at", F.col("show_id").alias("asked_show"),
        F.pmod(F.xxhash64("request_id"), F.lit(slices)).cast("int").alias("asked_slice"),
        period("received_at").alias("asked_period")).withWatermark("received_at", lateness)
    stored = scores.where("written_at IS NOT NULL").withWatermark("written_at", lateness).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")).select(
        "*", F.explode(F.array(period("written_at"), period("written_at") - 1)).alias("period"))
    pairs = asked.join(stored, (F.col("asked_show") == F.col("show_id"))
                       & (F.col("asked_slice") == F.col("slice"))
                       & (F.col("asked_period") == F.col("period"))
                       & (F.col("written_at") >= F.col("received_at"))
                       & (F.col("written_at") <= F.col("received_at")
                          + F.expr(f"INTERVAL {int(within_seconds)} SECONDS")))
    return pairs.select("request_id", _ranked_score().alias("score"))


def _with_next_score(requests: DataFrame, scores: DataFrame, within_seconds: int) -> DataFrame:
    """``requests`` with the first ``score`` of their show in time, or null.

    A score stands in its own period of ``within_seconds`` and in the one before, so each period of
    a show can be read by itself, from its end to its start.
    """
    length = max(within_seconds, 1) * 1_000_000
    start = F.col("at") - F.pmod("at", F.lit(length))
    asked = requests.select("*", F.unix_micros("received_at").alias("at")).withColumn("start", start)
    stored = scores.where("written_at IS NOT NULL").select(
        "show_id", F.unix_micros("written_at").alias("at"), _ranked_score().alias("score")).select(
        "*", F.explode(F.array(start, start - length)).alias("start"))
    backwards = Window.partitionBy("show_id", "start").orderBy(
        F.desc("at"), F.asc_nulls_last("score")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last("score", ignorenulls=True).over(backwards)
    return asked.unionByName(stored, allowMissingColumns=True).select(
        "*", following.alias("next")).where("score IS NULL").select(
        *requests.columns,
        F.when(-F.col("next.sooner") - F.col("at") <= within_seconds * 1_000_000,
               F.col("next")).alias("score"))


def stored_writer(stored: KeyedTable) -> BatchWriter:
    """Store the scores of each micro-batch; copies count once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored.upsert(batch.select(F.struct(
            "show_id", "written_at", "batch_id", "prediction", "category", "rating").alias("stored")),
            stored.batch_write_id(batch_id))

    return write_batch


def asked_writer(asked: KeyedTable) -> BatchWriter:
    """Store the requests that name a show, each once however often it is delivered."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        named = batch.where("show_id IS NOT NULL").select("request_id", "show_id", "received_at")
        asked.upsert(named, asked.batch_write_id(batch_id))

    return write_batch


def requests_with_scores(asked: KeyedTable, stored: KeyedTable,
                         within_seconds: int = 86_400) -> DataFrame:
    """Every stored request with its first score, or nulls if it has none so far."""
    written = F.timestamp_micros(-F.col("score.sooner"))
    wait = (F.unix_micros(written) - F.unix_micros("received_at")) / 1e6
    return scores_after_requests(asked.read(), stored.read().select("stored.*"), within_seconds).select(
        "request_id", "show_id", "received_at", written.alias("written_at"),
        (-F.col("score.lower_batch")).alias("batch_id"), "score.prediction",
        wait.alias("wait_seconds"))
