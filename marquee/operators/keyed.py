"""A keyed table on Parquet: one live row per key, written in numbered writes.

Every write lands in a folder of its own, ``write-<n>-<attempt>``. Reading resolves each
key to its row from the highest write id (or the lowest, with ``keep="first"``), and drops
keys whose row is a deletion marker. This gives the four save modes of a keyed store:

* ``ignore``    the whole write is skipped when the table already exists;
* ``error``     the write fails when the table exists, leaving it unchanged;
* ``overwrite`` the write replaces the whole table;
* ``append``    an upsert: a key written again replaces its stored row.

A write repeated under the same id, such as a micro-batch replayed after a restart, is a new
attempt and stands for the earlier ones, even if it is empty. Only folders whose job has
committed count. Resolution is a grouped maximum, which Spark combines map-side, so a key
written in thousands of writes costs one partial aggregate per task, not one shuffled row per
write.

``base-<n>-<attempt>`` folders hold the whole table as of write ``n``. ``compact(n)`` makes one
from the live rows, ``overwrite`` from new ones. Reads open the newest base and the writes after
it only. Nothing is deleted: older folders stay on storage until their owner removes them.

Several streams can write to one table. ``write_id_of`` gives every batch of every stream a write
id of its own when it is first written, after all others, and the same id when the batch is
delivered again. So a repeated batch never replaces what another stream has stored since. An id is
claimed by creating a file that must not exist, which needs a file system that does so atomically.
A stream that has the table to itself while it runs can use ``sole_write_id``: its first batch
claims an id and the later ones count on from there, so they neither list the folder nor add claims.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.tables import child_names, created_new, is_directory

WRITE_ID = "write_id"
DELETED = "is_deleted"
WRITE = "write-"
BASE = "base-"
CLAIM = "claim-"
RUN = "run-"
COMMITTED = "_SUCCESS"
MODES = ("ignore", "error", "errorifexists", "overwrite", "append")


class TableExistsError(Exception):
    """A write that needs a new table found one."""


class KeyedTable:
    """A table of rows addressed by ``key`` stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "show_id",
                 columns: Sequence[str] | None = None, ddl: str | None = None,
                 keep: str = "latest", greatest_in_write: bool | None = None):
        """``ddl`` declares the stored columns, so a table whose writes were all empty
        still reads back (as no rows); without it the schema is taken from the files.
        With ``keep="first"`` the first write of a key wins instead of the latest.
        If that write has several rows of the key, the greatest by the other columns in their
        order counts, or the least if ``greatest_in_write`` is false, as by default with
        ``keep="first"``."""
        if keep not in ("latest", "first"):
            raise ValueError(f"keep must be 'latest' or 'first', got {keep!r}")
        self.keep = keep
        self.greatest_in_write = keep == "latest" if greatest_in_write is None else greatest_in_write
        # For ``sole_write_id``: a start of a stream, and how far its write ids are from its batch ids.
        self._given: tuple[str, int] | None = None
        self.spark = spark
        self.path = path
        self.key = key
        self.ddl = ddl
        if ddl and not columns:
            columns = [field.name for field in StructType.fromDDL(ddl).fields]
        self.columns = list(columns) if columns else None

    def _stamped(self, rows: DataFrame, write_id: int, deleted: bool = False,
                 number: Column | None = None) -> DataFrame:
        columns = self.columns or [c for c in rows.columns if c not in (WRITE_ID, DELETED)]
        if self.key not in columns:
            raise ValueError(f"rows lack the key column {self.key!r}")
        return rows.select(*columns, F.lit(deleted).alias(DELETED),
                           (F.lit(int(write_id)) if number is None else number)
                           .cast("bigint").alias(WRITE_ID))

    def write(self, rows: DataFrame, mode: str = "append", write_id: int = 0) -> None:
        """Write ``rows`` in one of the keyed save modes.

        Of rows with the same key, reading keeps the greatest by the other columns in their order,
        or the least, as ``greatest_in_write`` says."""
        if mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
        if mode == "append":
            self.upsert(rows, write_id)
            return
        if mode == "overwrite":
            newest = max([write_id - 1, *(number for number, _ in self._folders(WRITE, BASE))])
            self._store(self._stamped(rows, newest + 1), BASE, newest + 1)
        elif not self._folders(WRITE, BASE):
            self._store(self._stamped(rows, write_id), WRITE, write_id)
        elif mode != "ignore":
            raise TableExistsError(self.path)

    def upsert(self, rows: DataFrame, write_id: int, deleted_keys: DataFrame | None = None) -> None:
        """Store ``rows`` as write ``write_id``; a key written again replaces its live row.

        ``deleted_keys`` (a frame with the key column) marks keys as removed in the
        same write. Repeating a write with the same rows leaves the table as it was.
        """
        stamped = self._stamped(rows, write_id)
        if deleted_keys is not None:
            markers = deleted_keys.select(self.key)
            for name in stamped.columns:
                if name not in (self.key, DELETED, WRITE_ID):
                    markers = markers.withColumn(name, F.lit(None).cast(stamped.schema[name].dataType))
            markers = markers.withColumn(DELETED, F.lit(True)).withColumn(
                WRITE_ID, F.lit(int(write_id)).cast("bigint"))
            stamped = stamped.unionByName(markers.select(*stamped.columns))
        self._store(stamped, WRITE, write_id)

    def upsert_writes(self, rows: DataFrame, number: str) -> None:
        """Store many writes in one go; the column ``number`` has the write id of each row.

        The result is that of one upsert after the other, in ascending order of their ids.
        """
        last = rows.agg(F.max(number)).first()[0]
        if last is not None:
            stamped = self._stamped(rows, last, number=F.col(number))
            self._store(stamped, WRITE, last)

    def _store(self, rows: DataFrame, kind: str, number: int) -> None:
        """Write ``rows`` to a new folder, the next attempt at this number."""
        attempt = 0
        while is_directory(self.spark, f"{self.path}/{kind}{int(number)}-{attempt}"):
            attempt += 1
        rows.write.option("compression", "zstd").parquet(
            f"{self.path}/{kind}{int(number)}-{attempt}")

    def _folders(self, *kinds: str, after: int = -1) -> list[tuple[int, str]]:
        """Number and path of the last committed attempt of each write or base past ``after``.

        The table's folder is listed once; only folders past ``after`` are looked into.
        """
        found: dict[tuple[str, int], list[int]] = {}
        for name in child_names(self.spark, self.path):
            kind, _, rest = name.partition("-")
            if f"{kind}-" in kinds:
                number, attempt = map(int, rest.split("-"))
                if number > after:
                    found.setdefault((f"{kind}-", number), []).append(attempt)
        folders = []
        for (kind, number), attempts in sorted(found.items(), key=lambda entry: entry[0][1]):
            for attempt in sorted(attempts, reverse=True):
                folder = f"{self.path}/{kind}{number}-{attempt}"
                if COMMITTED in child_names(self.spark, folder):
                    folders.append((number, folder))
                    break
        return folders

    def latest_base(self) -> int | None:
        """Id of the newest committed base, if any."""
        bases = self._folders(BASE)
        return bases[-1][0] if bases else None

    def compact(self, base_id: int, past_unfinished: bool = False) -> None:
        """Store the live rows after write ``base_id`` as a base; writes up to that id are no
        longer read. Later writes stay as they are.

        The base ends before the first write that a stream has claimed and not finished, since
        it may still come. Pass ``past_unfinished`` if such a stream was given up for good.
        """
        latest = self.latest_base()
        if not past_unfinished:
            finished = {number for number, _ in self._folders(WRITE, after=latest or -1)}
            claimed = self._numbers(child_names(self.spark, self.path), CLAIM)
            base_id = min([base_id, *(number - 1 for number in claimed
                                      if number > (-1 if latest is None else latest)
                                      and number not in finished)])
        if base_id >= 0 and (latest is None or latest < base_id):
            self._store(self._stamped(self.read(through=base_id), base_id), BASE, base_id)

    @staticmethod
    def _numbers(names: Sequence[str], *kinds: str) -> list[int]:
        return [int(name.split("-")[1]) for name in names if name.startswith(kinds)]

    def write_id_of(self, run: str, batch_id: int) -> int:
        """The write id of one batch of a run: a new one at first, later the same again.

        ``run`` names the run, as a stream's id does. A batch whose write never finished before a
        base passed it by gets another new id.
        """
        names = child_names(self.spark, self.path)
        mark = f"{RUN}{run}.{int(batch_id)}."
        known = max((int(name.rpartition(".")[2]) for name in names if name.startswith(mark)),
                    default=None)
        if known is not None:
            base = self.latest_base()
            if base is None or base < known or known in dict(self._folders(WRITE, after=known - 1)):
                return known
        write_id = 1 + max([-1, *self._numbers(names, WRITE, BASE, CLAIM)])
        while not created_new(self.spark, f"{self.path}/{CLAIM}{write_id}"):
            write_id += 1
        created_new(self.spark, f"{self.path}/{mark}{write_id}")
        return write_id

    def batch_write_id(self, batch_id: int) -> int:
        """The write id of a micro-batch, asked inside ``foreachBatch``; elsewhere its own number."""
        run = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        return self.write_id_of(run, batch_id) if run else batch_id

    def sole_write_id(self, batch_id: int) -> int:
        """``batch_write_id`` for a stream that is the only writer while it runs.

        Other streams may write before it starts and after it stops. Compact the table only up to
        finished writes, since a batch in progress may have no claim.
        """
        context = self.spark.sparkContext
        run = context.getLocalProperty("sql.streaming.queryId")
        if not run:
            return batch_id
        # Each start of a stream has a job group of its own.
        start = context.getLocalProperty("spark.jobGroup.id")
        if start is not None and self._given is not None and self._given[0] == start:
            return self._given[1] + batch_id
        write_id = self._next_in_run(run, batch_id)
        # A repeated batch may be older than other streams' writes; then the next one looks again.
        if write_id >= max(self._numbers(child_names(self.spark, self.path), WRITE, BASE, CLAIM)):
            self._given = (start, write_id - batch_id)
        return write_id

    def _next_in_run(self, run: str, batch_id: int) -> int:
        """The id that follows from the run's last claim, unless others have written since."""
        marks = [name[len(RUN):].rsplit(".", 2) for name in child_names(self.spark, self.path)
                 if name.startswith(RUN)]
        own = [(int(number), int(batch)) for name, batch, number in marks
               if name == run and int(batch) <= batch_id]
        if own:
            claimed, batch = max(own)
            write_id = claimed + batch_id - batch
            base = self.latest_base()
            if (not any(claimed < int(number) <= write_id for _, _, number in marks)
                    and (base is None or base < write_id
                         or write_id in dict(self._folders(WRITE, after=write_id - 1)))):
                return write_id
        return self.write_id_of(run, batch_id)

    def _stored(self, through: int | None) -> DataFrame:
        base = [entry for entry in self._folders(BASE) if through is None or entry[0] <= through][-1:]
        first = base[0][0] if base else -1
        paths = [path for _, path in base + self._folders(WRITE, after=first)]
        if self.ddl and not paths:
            return self.spark.createDataFrame([], f"{self.ddl}, {DELETED} BOOLEAN, {WRITE_ID} BIGINT")
        reader = self.spark.read
        if self.ddl:
            reader = reader.schema(f"{self.ddl}, {DELETED} BOOLEAN, {WRITE_ID} BIGINT")
        # A folder of many writes may hold some that the base covers, or that came later.
        rows = reader.parquet(*paths).where(F.col(WRITE_ID) >= first)
        return rows if through is None else rows.where(F.col(WRITE_ID) <= through)

    def read(self, through: int | None = None) -> DataFrame:
        """The live rows: per key, the row of the write that counts, unless it is a deletion.

        With ``through``, the table as it stood after that write."""
        stored = self._stored(through)
        values = [c for c in stored.columns if c not in (self.key, WRITE_ID, DELETED)]
        if self.columns:
            values = [c for c in self.columns if c != self.key]
        chosen = F.max if self.greatest_in_write else F.min
        number = F.col(WRITE_ID)
        if self.greatest_in_write != (self.keep == "latest"):
            number = -number
        latest = chosen(F.struct(number.alias(WRITE_ID), F.col(DELETED), *[F.col(c) for c in values]))
        resolved = stored.groupBy(self.key).agg(latest.alias("_latest"))
        return (resolved.where(~F.col(f"_latest.{DELETED}"))
                .select(self.key, *[F.col(f"_latest.{c}").alias(c) for c in values]))


def latest_per_key(rows: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` then by ``values`` (nulls lowest).

    A grouped maximum of a struct, so hot keys are combined map-side.
    """
    kept = [c for c in values if c not in order]
    ranked = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in kept]))
    return (rows.groupBy(key).agg(ranked.alias("_top"))
            .select(key, *[F.col(f"_top.{c}").alias(c) for c in list(order) + kept]))
