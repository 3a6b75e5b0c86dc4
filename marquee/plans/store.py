"""Jobs over the stored score table and its key/field records."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.functions.ratings import kid_safe_label
from marquee.operators.keyed import KeyedTable, TableExistsError, latest_per_key
from marquee.operators.records import quarantine_reasons, replayed_batches, stored_state
from marquee.operators.requests import distinct_requests_per_show
from marquee.operators.routing import route_checked
from marquee.session import quick_local_checkpoints, run_folder
from marquee.sources.records import decode_records, encode_records, record_key_id
from marquee.sources.tables import SCORES_DDL, read_table
from marquee.streaming.feeds import first_score_table, first_score_writer, start_batches

# The stored score table's name; record keys are this name, ':' and the show id.
SCORES_TABLE = "v2:titles:prod:family:scores"
# Writes before this time form the first write of the write-mode jobs, the rest the second.
SECOND_WRITE_FROM = datetime(2026, 3, 16, tzinfo=timezone.utc)

SCORE_ROW = ("show_id", "category", "rating", "prediction")
SCORE_ROW_DDL = "show_id BIGINT, category STRING, rating STRING, prediction DOUBLE"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_records")


def decode_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the score table's records; show_id comes from the record name."""
    decoded = decode_records(records(spark, data_dir), SCORES_TABLE)
    return decoded.select("show_id", "batch_id", "written_at", "category", "rating", "prediction")


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored score table read with its declared schema: one row per show, the
    declared columns in the declared order and types."""
    state = stored_state(records(spark, data_dir), SCORES_TABLE)
    declared = StructType.fromDDL(SCORES_DDL)
    return state.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def query_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scores exposed as the ``predictions`` view and selected with SQL."""
    scores = stored_scores(spark, data_dir)
    scores.createOrReplaceTempView("predictions")
    return spark.sql("SELECT * FROM predictions")


def encode_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores encoded back into key/field records."""
    return encode_records(stored_scores(spark, data_dir), SCORES_TABLE)


def quarantine_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing a check, with the first failing reason. Failing records go to a
    quarantine table and passing records, unchanged, to a clean table."""
    checked = quarantine_reasons(records(spark, data_dir), SCORES_TABLE)
    _, failing = route_checked(checked, f"{run_folder(spark, 'record-check')}/records",
                               quarantine_columns=("record_key", "batch_id", "written_at",
                                                   "reason"))
    return failing


def first_score_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """First write wins: per show, the record with the earliest written_at, then the
    smallest batch_id; among full ties the greatest (prediction, category, rating),
    nulls lowest. The record is taken whole. One grouped maximum: time and batch id
    are negated so that the earliest write ranks highest."""
    decoded = decode_score_records(spark, data_dir)
    ranked = F.max(F.struct(
        (-F.unix_micros(F.col("written_at"))).alias("earliest"),
        (-F.col("batch_id")).alias("first_batch"),
        F.col("prediction"), F.col("category"), F.col("rating"), F.col("written_at")))
    return (decoded.groupBy("show_id").agg(ranked.alias("_first"))
            .select("show_id", "_first.category", "_first.rating", "_first.prediction",
                    "_first.written_at"))


def replayed_score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches with a record written at two or more times: traces of replays."""
    return replayed_batches(records(spark, data_dir))


def last_write_per_show(rows: DataFrame) -> DataFrame:
    """Within one write, a show keeps its latest row (written_at, then batch_id, then
    the greatest prediction, category, rating with nulls lowest)."""
    return latest_per_key(rows, "show_id", order=("written_at", "batch_id"),
                          values=("prediction", "category", "rating")).select(*SCORE_ROW)


def _two_writes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    decoded = decode_score_records(spark, data_dir)
    first = decoded.where(F.col("written_at") < F.lit(SECOND_WRITE_FROM))
    second = decoded.where(F.col("written_at") >= F.lit(SECOND_WRITE_FROM))
    return last_write_per_show(first), last_write_per_show(second)


def _keyed_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{run_folder(spark, name)}/scores", key="show_id", ddl=SCORE_ROW_DDL)


def write_scores_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes in mode ignore: the second is skipped whole, the table exists."""
    first, second = _two_writes(spark, data_dir)
    table = _keyed_table(spark, "write-ignore")
    table.write(first, mode="ignore", write_id=1)
    table.write(second, mode="ignore", write_id=2)
    return table.read()


def upsert_scores_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes in mode append: a repeated show replaces its stored row."""
    first, second = _two_writes(spark, data_dir)
    table = _keyed_table(spark, "write-append")
    table.write(first, mode="append", write_id=1)
    table.write(second, mode="append", write_id=2)
    return table.read()


def overwrite_scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes in mode overwrite: the second replaces the whole table."""
    first, second = _two_writes(spark, data_dir)
    table = _keyed_table(spark, "write-overwrite")
    table.write(first, mode="overwrite", write_id=1)
    table.write(second, mode="overwrite", write_id=2)
    return table.read()


def write_scores_error_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two writes in mode error: the second raises and leaves the table unchanged."""
    first, second = _two_writes(spark, data_dir)
    table = _keyed_table(spark, "write-error")
    table.write(first, mode="error", write_id=1)
    try:
        table.write(second, mode="error", write_id=2)
    except TableExistsError:
        return table.read()
    raise RuntimeError("a second write in mode error succeeded on an existing table")


APPLIED_SCORE_DDL = f"{SCORE_ROW_DDL}, batch_id BIGINT"


def compact_keyed_scores(spark: SparkSession, data_dir: str,
                         through: int | None = None) -> DataFrame:
    """The score table after all micro-batches, compacted after batch ``through``.

    By default that is the middle batch. Each batch is a write of its own; the base snapshot
    resolves those up to ``through``, reading the table the others. ``write_id`` is the batch a
    row comes from, and ``from_base`` tells whether the base covers it.
    """
    decoded = decode_score_records(spark, data_dir)
    if through is None:
        batches = decoded.select("batch_id").distinct()
        place = F.row_number().over(Window.orderBy("batch_id"))
        middle = batches.select("batch_id", place.alias("place"), F.count("*").over(
            Window.partitionBy()).alias("batches")).where("place = (batches + 1) div 2").first()
        through = middle["batch_id"] if middle else 0
    top = F.max(F.struct("written_at", "prediction", "category", "rating")).alias("top")
    writes = decoded.groupBy("batch_id", "show_id").agg(top).select("show_id", "batch_id", "top.*")
    table = KeyedTable(spark, f"{run_folder(spark, 'compacted')}/scores", ddl=APPLIED_SCORE_DDL)
    table.upsert_writes(writes.where(F.col("batch_id") <= through), "batch_id")
    table.compact(through)
    table.upsert_writes(writes.where(F.col("batch_id") > through), "batch_id")
    return table.read().select(*SCORE_ROW, F.col("batch_id").alias("write_id"),
                               (F.col("batch_id") <= through).alias("from_base"))


SHARED_SCORE_DDL = f"{APPLIED_SCORE_DDL}, stream STRING"


def shared_score_table(spark: SparkSession, folder: str) -> KeyedTable:
    """A table of scores for several streams, which keeps the stream that each row came from."""
    return KeyedTable(spark, f"{folder}/scores", ddl=SHARED_SCORE_DDL)


def first_scores_from_stream(records_stream: DataFrame, folder: str) -> DataFrame:
    """Score records, streamed into a keyed table under ``folder`` that keeps each show's first
    write. Calling it again with the same folder goes on from the checkpoint."""
    table = first_score_table(records_stream.sparkSession, f"{folder}/scores")
    with quick_local_checkpoints(records_stream.sparkSession, folder):
        start_batches(decode_records(records_stream, SCORES_TABLE), first_score_writer(table),
                      f"{folder}/checkpoint").awaitTermination()
    return table.read().select(*SCORE_ROW, F.col("batch_id").alias("write_id"))


# --- analytics over the stored scores -------------------------------------------


def _with_label(scores: DataFrame) -> DataFrame:
    return scores.withColumn("label", kid_safe_label(F.col("rating")))


def stored_score_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance of the stored scores from the rule's kid-safe label, as RMSE."""
    scored = _with_label(stored_scores(spark, data_dir)).where(F.col("prediction").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse"))


def stored_score_label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows whose score's side of 0.5 disagrees with their rating's kid-safe label."""
    scored = _with_label(stored_scores(spark, data_dir)).where(F.col("prediction").isNotNull())
    disagree = (((F.col("prediction") >= 0.5) & (F.col("label") == 0.0))
                | ((F.col("prediction") < 0.5) & (F.col("label") == 1.0)))
    return scored.where(disagree).select("show_id", "rating", "prediction", "label")


def stored_score_error_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stored scores against the rule, per stored rating value."""
    scored = _with_label(stored_scores(spark, data_dir))
    error = F.pow(F.col("prediction") - F.col("label"), 2)
    return scored.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_shows"),
        F.count("prediction").alias("n_scored"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(error)).alias("rmse"))


# Kid-safe share of stored scores per category, over the ``predictions`` view.
KID_SAFE_SHARE_BY_CATEGORY_SQL = """
SELECT category,
       COUNT(*) AS n_shows,
       COUNT(prediction) AS n_scored,
       COUNT(CASE WHEN prediction >= 0.5 THEN 1 END) AS n_kid_safe,
       CASE WHEN COUNT(prediction) = 0 THEN NULL
            ELSE COUNT(CASE WHEN prediction >= 0.5 THEN 1 END) / COUNT(prediction) END
         AS kid_safe_share
FROM predictions
GROUP BY category
"""


def kid_safe_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over the stored scores' view: scored and kid-safe shows per category."""
    stored_scores(spark, data_dir).createOrReplaceTempView("predictions")
    return spark.sql(KID_SAFE_SHARE_BY_CATEGORY_SQL)


QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_prediction_quantiles(spark: SparkSession, data_dir: str,
                                relative_error: float = 0.001) -> DataFrame:
    """Approximate percentiles of the stored predictions (a mergeable sketch per task)."""
    predictions = stored_scores(spark, data_dir).where(F.col("prediction").isNotNull())
    accuracy = int(round(1.0 / relative_error))
    values = F.percentile_approx("prediction", list(QUANTILE_PROBABILITIES), accuracy)
    probabilities = F.array(*[F.lit(q) for q in QUANTILE_PROBABILITIES])
    return (predictions.agg(values.alias("values"))
            .select(F.posexplode("values").alias("position", "value"))
            .select(F.element_at(probabilities, F.col("position") + 1).alias("q"), "value"))


def unscored_requested_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested catalog shows with no stored score record: gaps in the keyed score table.

    Distinct requests are counted per show first (two map-side aggregation levels), so
    the joins see one row per show; shows with a stored record are removed by an anti
    join on the record keys' show ids.
    """
    requested = distinct_requests_per_show(read_table(spark, data_dir, "show_requests"))
    shows = read_table(spark, data_dir, "show_catalog").select("show_id", "category", "rating")
    stored = (records(spark, data_dir)
              .select(record_key_id(F.col("record_key"), SCORES_TABLE).alias("show_id"))
              .where(F.col("show_id").isNotNull()))
    return (requested.join(shows, "show_id", "inner").join(stored, "show_id", "left_anti")
            .select("show_id", "category", "rating", "n_requests"))


# --- reference SQL: the same results stated over the tables -------------------------

# Records of the score table, typed; the key must be the table name, ':' and an integer.
_DECODED_CTE = r"""
decoded AS (
  SELECT CAST(substr(record_key, 30) AS BIGINT) AS show_id, batch_id, written_at,
         list_filter(fields, lambda f: f.field = 'category')[-1].value AS category,
         list_filter(fields, lambda f: f.field = 'rating')[-1].value AS rating,
         list_filter(fields, lambda f: f.field = 'prediction')[-1].value AS prediction_text,
         len(list_filter(fields, lambda f: f.field = 'category')) > 0 AS has_category,
         len(list_filter(fields, lambda f: f.field = 'rating')) > 0 AS has_rating,
         len(list_filter(fields, lambda f: f.field = 'prediction')) > 0 AS has_prediction
  FROM score_records
  WHERE starts_with(record_key, 'v2:titles:prod:family:scores:')
    AND regexp_matches(substr(record_key, 30), '^-?[0-9]+$')
),
typed AS (
  SELECT *, CASE WHEN regexp_matches(prediction_text,
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  AND isfinite(TRY_CAST(prediction_text AS DOUBLE))
                 THEN TRY_CAST(prediction_text AS DOUBLE) END AS prediction
  FROM decoded
)"""

# The last write of each show; the base covers writes up to the middle one.
COMPACTED_SCORES_SQL = f"""
WITH {_DECODED_CTE},
middle AS (
  SELECT batch_id FROM (SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS place,
                               count(*) OVER () AS batches
                        FROM (SELECT DISTINCT batch_id FROM typed))
  WHERE place = (batches + 1) // 2
)
SELECT show_id, category, rating, prediction, batch_id AS write_id,
       batch_id <= (SELECT batch_id FROM middle) AS from_base
FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY batch_id DESC, written_at DESC,
        prediction DESC NULLS LAST, category DESC NULLS LAST, rating DESC NULLS LAST) AS rn
      FROM typed) WHERE rn = 1
"""

# The first write of each show.
FIRST_STREAMED_SCORES_SQL = f"""
WITH {_DECODED_CTE}
SELECT show_id, category, rating, prediction, batch_id AS write_id
FROM (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY batch_id, written_at DESC,
        prediction DESC NULLS LAST, category DESC NULLS LAST, rating DESC NULLS LAST) AS rn
      FROM typed) WHERE rn = 1
"""

# One typed row per belonging record.
DECODED_RECORDS_SQL = f"""
WITH {_DECODED_CTE}
SELECT show_id, batch_id, written_at, category, rating, prediction FROM typed
"""

# Field-by-field stored state: each field from the latest record carrying it.
_STATE_CTE = _DECODED_CTE + r""",
state AS (
  SELECT show_id,
         arg_max(category, (written_at, batch_id, category)) FILTER (WHERE has_category) AS category,
         arg_max(rating, (written_at, batch_id, rating)) FILTER (WHERE has_rating) AS rating,
         arg_max(prediction_text, (written_at, batch_id, prediction_text))
           FILTER (WHERE has_prediction) AS prediction_text
  FROM typed GROUP BY show_id
),
predictions AS (
  SELECT show_id, rating, category,
         CASE WHEN regexp_matches(prediction_text,
                        '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   AND isfinite(TRY_CAST(prediction_text AS DOUBLE))
              THEN TRY_CAST(prediction_text AS DOUBLE) END AS prediction
  FROM state
)"""

# The stored score table.
STORED_SCORES_SQL = f"""
WITH {_STATE_CTE}
SELECT show_id, rating, category, prediction FROM predictions
"""

# Records failing a check, with the first failing reason.
QUARANTINED_RECORDS_SQL = r"""
WITH checked AS (
  SELECT record_key, batch_id, written_at,
         NOT (starts_with(record_key, 'v2:titles:prod:family:scores:')
              AND regexp_matches(substr(record_key, 30), '^-?[0-9]+$')) AS foreign_key,
         len(list_filter(fields, lambda f: f.field = 'category')) = 0
           OR len(list_filter(fields, lambda f: f.field = 'rating')) = 0
           OR len(list_filter(fields, lambda f: f.field = 'prediction')) = 0 AS missing_field,
         list_filter(fields, lambda f: f.field = 'prediction')[-1].value AS prediction_text
  FROM score_records
)
SELECT record_key, batch_id, written_at,
       CASE WHEN foreign_key THEN 'foreign_key'
            WHEN missing_field THEN 'missing_field'
            ELSE 'bad_prediction' END AS reason
FROM checked
WHERE foreign_key OR missing_field
   OR NOT coalesce(regexp_matches(prediction_text,
                     '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   AND isfinite(TRY_CAST(prediction_text AS DOUBLE)), false)
"""

# First write wins per show.
FIRST_SCORES_SQL = f"""
WITH {_DECODED_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY written_at, batch_id,
            prediction DESC NULLS LAST, category DESC NULLS LAST, rating DESC NULLS LAST) AS rn
  FROM typed
)
SELECT show_id, category, rating, prediction, written_at FROM ranked WHERE rn = 1
"""

# Batches with a record written at two or more distinct times.
REPLAYED_BATCHES_SQL = """
WITH per_record AS (
  SELECT batch_id, record_key, fields, count(DISTINCT written_at) AS times,
         min(written_at) AS first_written, max(written_at) AS last_written
  FROM score_records GROUP BY batch_id, record_key, fields
)
SELECT batch_id, count(*) AS n_records,
       CAST(sum(CASE WHEN times >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_repeated,
       min(first_written) AS first_written, max(last_written) AS last_written
FROM per_record GROUP BY batch_id HAVING sum(CASE WHEN times >= 2 THEN 1 ELSE 0 END) > 0
"""

_WRITES_CTE = f"""{_DECODED_CTE},
ranked AS (
  SELECT *, written_at < TIMESTAMP '2026-03-16 00:00:00' AS in_first,
         row_number() OVER (PARTITION BY show_id, written_at < TIMESTAMP '2026-03-16 00:00:00'
                            ORDER BY written_at DESC, batch_id DESC,
                                     prediction DESC NULLS LAST, category DESC NULLS LAST,
                                     rating DESC NULLS LAST) AS rn
  FROM typed
),
first_write AS (SELECT show_id, category, rating, prediction FROM ranked WHERE in_first AND rn = 1),
second_write AS (SELECT show_id, category, rating, prediction FROM ranked WHERE NOT in_first AND rn = 1)"""

# The table after two writes in mode ignore (or error): the first write alone.
FIRST_WRITE_ONLY_SQL = f"WITH {_WRITES_CTE} SELECT * FROM first_write"

# The table after two writes in mode overwrite: the second write alone.
SECOND_WRITE_ONLY_SQL = f"WITH {_WRITES_CTE} SELECT * FROM second_write"

# The table after two appends acting as upserts: the second write wins per show.
UPSERTED_WRITES_SQL = f"""
WITH {_WRITES_CTE}
SELECT * FROM second_write
UNION ALL
SELECT * FROM first_write WHERE show_id NOT IN (SELECT show_id FROM second_write)
"""

_LABEL = ("CASE WHEN rating IN ('G', 'TV-G', 'TV-Y', 'TV-Y7', 'TV-Y7-FV') "
          "THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END")

# RMSE of stored scores against the rule's label.
STORED_SCORE_RMSE_SQL = f"""
WITH {_STATE_CTE}
SELECT count(*) AS n_rows, sqrt(avg(power(prediction - {_LABEL}, 2))) AS rmse
FROM predictions WHERE prediction IS NOT NULL
"""

# Stored scores on the wrong side of 0.5 for their rating's label.
LABEL_DISAGREEMENTS_SQL = f"""
WITH {_STATE_CTE},
labelled AS (SELECT show_id, rating, prediction, {_LABEL} AS label FROM predictions
             WHERE prediction IS NOT NULL)
SELECT * FROM labelled
WHERE (prediction >= 0.5 AND label = 0.0) OR (prediction < 0.5 AND label = 1.0)
"""

# Error of stored scores per rating value.
ERROR_BY_RATING_SQL = f"""
WITH {_STATE_CTE}
SELECT rating, count(*) AS n_shows, count(prediction) AS n_scored,
       avg(prediction) AS mean_prediction,
       sqrt(avg(power(prediction - {_LABEL}, 2))) AS rmse
FROM predictions GROUP BY rating
"""

# Kid-safe share per category over the stored scores.
STORED_KID_SAFE_SHARE_SQL = f"WITH {_STATE_CTE}" + KID_SAFE_SHARE_BY_CATEGORY_SQL

# Requested catalog shows without any stored score record.
UNSCORED_REQUESTED_SHOWS_SQL = r"""
SELECT c.show_id, c.category, c.rating, count(DISTINCT r.request_id) AS n_requests
FROM show_catalog c JOIN show_requests r ON r.show_id = c.show_id
WHERE c.show_id NOT IN (
  SELECT CAST(substr(record_key, 30) AS BIGINT) FROM score_records
  WHERE starts_with(record_key, 'v2:titles:prod:family:scores:')
    AND regexp_matches(substr(record_key, 30), '^-?[0-9]+$'))
GROUP BY c.show_id, c.category, c.rating
"""
