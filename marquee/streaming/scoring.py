"""Score requested shows with saved stages and model, in batch or as a stream.

A show's score depends only on its catalog row, so the catalog is scored once,
before a stream starts, and stored as a table split by show (``score_catalog``). Each
micro-batch then reduces its requests to distinct show ids, which Spark does
map-side so a hot show costs one row per task, reads the parts of the scored catalog
that hold them, and upserts the result into a keyed table. Replaying a batch
after a restart rewrites the same write id, so it adds nothing.

With ``fresh_catalog`` the catalog is read again for every micro-batch and only
the shows the batch asks for are featurized and scored, so catalog changes reach
later scores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.keyed import KeyedTable
from marquee.operators.split import SplitTable
from marquee.sources.tables import REQUEST_STREAM_DDL

SCORE_COLUMNS = ("show_id", "category", "rating", "prediction")
SCORE_TABLE_DDL = "show_id BIGINT, category STRING, rating STRING, prediction DOUBLE"


def score_shows(stages: PipelineModel, model: Transformer, catalog: DataFrame) -> DataFrame:
    """``(show_id, category, rating, prediction)`` for catalog rows: the raw linear score."""
    return model.transform(stages.transform(catalog)).select(*SCORE_COLUMNS)


def score_catalog(stages: PipelineModel, model: Transformer, catalog: DataFrame,
                  path: str) -> SplitTable:
    """Score every catalog show once and store the result at ``path`` (a new folder).

    Storing cuts the lineage: micro-batches and retried tasks read scores from the
    shared folder instead of re-running the stages.
    """
    return SplitTable.write(score_shows(stages, model, catalog), path)


def request_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   ddl: str = REQUEST_STREAM_DDL,
                   max_files_per_trigger: int | None = None,
                   source_format: str = "parquet", **options: str) -> DataFrame:
    """Request files landing in ``folder`` as a stream, read with a declared schema.

    ``options`` go to the reader of ``source_format``. No time column, watermark or
    deduplication is applied.
    """
    reader = spark.readStream.schema(ddl).options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(source_format).load(folder)


def enrich(requests: DataFrame, catalog: DataFrame, key: str = "show_id") -> DataFrame:
    """Inner equi-join on ``key`` with one key column: null and unknown ids give no row,
    repeated requests repeat.

    Spark picks the join by the sizes it finds, and adaptive execution splits the partition
    of a show that holds a large share of the requests, in batch and in streams.
    """
    return requests.join(catalog, on=[key], how="inner")


def keyed_batch_writer(table: KeyedTable, scored: SplitTable | DataFrame | None = None,
                       load_catalog: Callable[[DataFrame], DataFrame] | None = None,
                       stages: PipelineModel | None = None,
                       model: Transformer | None = None,
                       compact_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that upserts a micro-batch's scores.

    Each batch of each stream gets a write id of its own from the table, so streams can share it,
    and a replayed batch replaces itself.

    Pass ``scored`` (a scored catalog snapshot; of a split one, a batch reads only the parts that
    hold its shows), or ``load_catalog`` with ``stages``
    and ``model`` to read and score the requested part of the catalog per batch:
    ``load_catalog(ids)`` is called with the batch's distinct show ids and returns the
    current catalog rows for them, so a batch reads only what it scores.
    With ``compact_every`` the table is compacted after every that many batches.
    """
    if scored is None and (load_catalog is None or stages is None or model is None):
        raise ValueError("give a scored catalog, or a catalog loader with stages and model")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_id = table.batch_write_id(batch_id)
        ids = batch.where(F.col("show_id").isNotNull()).select("show_id").distinct().persist()
        if isinstance(scored, SplitTable):
            rows = scored.of(ids)
        elif scored is not None:
            rows = ids.join(scored, on="show_id", how="inner")
        else:
            rows = score_shows(stages, model, load_catalog(ids))
        table.upsert(rows.select(*SCORE_COLUMNS), write_id=write_id)
        ids.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact(write_id)

    return write_batch


def start_scoring_stream(requests: DataFrame, write_batch: Callable[[DataFrame, int], None],
                         checkpoint: str, query_name: str | None = "predictions",
                         processing_time: str | None = "2 seconds",
                         available_now: bool = False) -> StreamingQuery:
    """Start the named scoring query with a checkpoint, so a restart resumes from saved offsets.

    By default it runs on a processing-time trigger until stopped; with
    ``available_now`` it processes what is present at start and stops by itself.
    """
    writer = (requests.select("show_id").writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_file_sink(stream: DataFrame, path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Write a stream's rows to Parquet at ``path`` exactly once (the sink keeps a commit log)."""
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
