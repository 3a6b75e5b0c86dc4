"""Alerts for popular shows that stop being requested, kept up to date by a stream.

Requests are summed up by show and hour. A silence of an hour or more starts with the last request
of such a cell, so cells tell where silences are; single requests are only looked up for the hour in
which the day before a silence began. A micro-batch revises the cells that its requests can affect,
however late these are. So an alert can be withdrawn or get another count later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.keyed import KeyedTable
from marquee.streaming.feeds import BatchWriter

HOUR = 3_600_000_000
CELL = "cell STRUCT<show_id: BIGINT, hour: BIGINT>"
#: Times are microseconds since 1970.
HOURS_DDL = f"{CELL}, first BIGINT, last BIGINT, n BIGINT"
LOG_DDL = "request STRUCT<show_id: BIGINT, hour: BIGINT, request_id: BIGINT>, at BIGINT"
SILENCES_DDL = f"{CELL}, since BIGINT, n_before BIGINT, resumed BIGINT"


class SilenceAlerts:
    """Shows without a request for ``quiet_hours`` after at least ``least`` in ``busy_hours``.

    The tables lie in ``folder``, which belongs to one stream. They are compacted every
    ``compact_every`` micro-batches; the log of requests isn't.
    """

    def __init__(self, spark: SparkSession, folder: str, quiet_hours: int = 6,
                 busy_hours: int = 24, least: int = 10, compact_every: int = 50):
        if quiet_hours < 1 or busy_hours < 1:
            raise ValueError("quiet_hours and busy_hours must be at least 1")
        self.quiet, self.busy_hours, self.least = quiet_hours * HOUR, busy_hours, least
        self.compact_every = compact_every
        self.hours = KeyedTable(spark, f"{folder}/hours", key="cell", ddl=HOURS_DDL)
        self.log = KeyedTable(spark, f"{folder}/log", key="request", ddl=LOG_DDL)
        self.silences = KeyedTable(spark, f"{folder}/silences", key="cell", ddl=SILENCES_DDL)

    @staticmethod
    def each_request_once(requests: DataFrame) -> DataFrame:
        """The stream to pass to ``writer``. Spark remembers all request ids, since a request may
        be delivered again at any time; for long streams, choose the RocksDB state store."""
        return requests.select("request_id", "show_id", "requested_at").dropDuplicates(["request_id"])

    def writer(self) -> BatchWriter:
        """Add a micro-batch and revise the silences that it affects."""
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            write_id = self.hours.batch_write_id(batch_id)
            at = F.unix_micros("requested_at")
            rows = batch.select("request_id", "show_id", at.alias("at"),
                                F.floor(at / HOUR).alias("hour")).persist()
            try:
                self.log.upsert(rows.where("show_id IS NOT NULL").select(
                    F.struct("show_id", "hour", "request_id").alias("request"), "at"), write_id)
                self._add_to_hours(rows, write_id)
                self._revise(rows.where("show_id IS NOT NULL").select(
                    "show_id", "hour").distinct(), write_id)
            finally:
                rows.unpersist()
            if (batch_id + 1) % self.compact_every == 0:
                self.hours.compact(write_id)
                self.silences.compact(write_id)

        return write_batch

    def _add_to_hours(self, rows: DataFrame, write_id: int) -> None:
        """Requests without a show are counted as well, since they move the clock."""
        added = rows.groupBy(F.struct("show_id", "hour").alias("cell")).agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"))
        cells = self.hours.read(through=write_id - 1).withColumn("changed", F.lit(False)).unionByName(
            added.withColumn("changed", F.lit(True)))
        self.hours.upsert(cells.groupBy("cell").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
            F.max("changed").alias("changed")).where("changed"), write_id)

    def _revise(self, changed: DataFrame, write_id: int) -> None:
        """Store the silences that begin in cells near the ``changed`` ones, and drop those that
        no longer hold."""
        cells = self.hours.read(through=write_id).select("cell.*", "first", "last", "n").join(
            changed.select("show_id").distinct(), "show_id", "left_semi").join(
            changed.withColumn("changed", F.lit(True)), ["show_id", "hour"], "left")
        by_hour = Window.partitionBy("show_id").orderBy("hour")
        day = by_hour.rangeBetween(-self.busy_hours, 0)
        affected = F.coalesce(F.max("changed").over(day), F.lead("changed").over(by_hour), F.lit(False))
        near = cells.select(
            "show_id", "hour", F.col("last").alias("since"), affected.alias("affected"),
            F.lead("first").over(by_hour).alias("resumed"), F.sum("n").over(day).alias("n_most"),
            F.sum("n").over(by_hour.rangeBetween(1 - self.busy_hours, 0)).alias("n_whole"),
        ).where("affected")
        quiet = F.col("resumed").isNull() | (F.col("resumed") > F.col("since") + self.quiet)
        near = near.withColumn("quiet", quiet & (F.col("n_most") >= self.least)).persist()
        cell: Column = F.struct("show_id", "hour").alias("cell")
        found = self._counted(near.where("quiet")).where(F.col("n_before") >= self.least).select(
            cell, "since", "n_before", "resumed").persist()
        try:
            ended = self.silences.read(through=write_id - 1).select("cell").join(
                near.select(cell), "cell", "left_semi").join(found.select("cell"), "cell", "left_anti")
            self.silences.upsert(found, write_id, deleted_keys=ended)
        finally:
            found.unpersist()
            near.unpersist()

    def _counted(self, silent: DataFrame) -> DataFrame:
        """Add ``n_before``: whole cells, and the requests of the first one that are late enough."""
        edge = silent.where("n_most > n_whole").select(
            "show_id", (F.col("hour") - self.busy_hours).alias("edge"), "hour",
            (F.col("since") - self.busy_hours * HOUR).alias("after"))
        late = self.log.read().select("request.show_id", F.col("request.hour").alias("edge"), "at").join(
            edge, ["show_id", "edge"]).where("at > after").groupBy("show_id", "hour").agg(
            F.count("*").alias("n_edge"))
        return silent.join(late, ["show_id", "hour"], "left").withColumn(
            "n_before", F.col("n_whole") + F.coalesce("n_edge", F.lit(0)))

    def read(self) -> DataFrame:
        """The alerts as of the latest request: ``show_id``, ``silent_since``, ``n_last_day`` and
        ``resumed_at``, which is null while the show is silent."""
        latest = self.hours.read().agg(F.max("last")).first()[0]
        return self.silences.read().where(F.col("since") + self.quiet < F.lit(latest)).select(
            "cell.show_id", F.timestamp_micros("since").alias("silent_since"),
            F.col("n_before").alias("n_last_day"), F.timestamp_micros("resumed").alias("resumed_at"))
