"""The long-running scoring service: stream request files, keep one score per show.

It loads the saved stages and tuned model once, scores the catalog snapshot into
the work folder (or, with ``fresh_catalog``, reads the catalog again for every
micro-batch), and runs the named query on a processing-time trigger until it is
stopped. The checkpoint makes a restart resume from the saved offsets. The keyed
table is compacted every ``compact_every`` micro-batches so reads stay fast.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.keyed import KeyedTable
from marquee.sources.tables import CATALOG_DDL
from marquee.streaming.scoring import (
    SCORE_TABLE_DDL,
    keyed_batch_writer,
    request_stream,
    score_catalog,
    start_scoring_stream,
)


def start_service(spark: SparkSession, requests_folder: str, catalog_path: str,
                  stages_path: str, model_path: str, table_path: str, work_folder: str,
                  query_name: str = "predictions", trigger: str = "2 seconds",
                  fresh_catalog: bool = False,
                  max_files_per_trigger: int | None = None,
                  compact_every: int | None = 500) -> StreamingQuery:
    """Start the scoring query and return it; the caller waits on it or stops it."""
    stages = PipelineModel.load(stages_path)
    model = TrainValidationSplitModel.load(model_path)
    table = KeyedTable(spark, table_path, key="show_id", ddl=SCORE_TABLE_DDL)

    def load_catalog(ids: DataFrame | None = None) -> DataFrame:
        shows = spark.read.schema(CATALOG_DDL).parquet(catalog_path)
        return shows if ids is None else shows.join(ids, "show_id", "left_semi")

    if fresh_catalog:
        writer = keyed_batch_writer(table, load_catalog=load_catalog, stages=stages, model=model,
                                    compact_every=compact_every)
    else:
        scored = score_catalog(stages, model, load_catalog(),
                               f"{work_folder}/scored-catalog-{uuid.uuid4().hex[:12]}")
        writer = keyed_batch_writer(table, scored=scored, compact_every=compact_every)
    requests = request_stream(spark, requests_folder, max_files_per_trigger=max_files_per_trigger)
    return start_scoring_stream(requests, writer, checkpoint=f"{work_folder}/checkpoint",
                                query_name=query_name, processing_time=trigger)


def serve(spark: SparkSession, **settings) -> None:
    """Run the service until the query is stopped or fails; a failure is raised here."""
    start_service(spark, **settings).awaitTermination()
