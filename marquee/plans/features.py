"""Jobs over the catalog's feature recipe: vocabularies, rules, encodings and vectors."""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.features.kid_safe import (
    VECTOR_COLUMNS,
    as_arrays,
    feature_frame,
    load_stages,
    stage_vocabularies,
)
from marquee.features.stages import BinaryLabel, ValueSetClassifier
from marquee.features.vocabulary import distinct_values, fit_vocabularies, indexer, vocabulary_rows
from marquee.functions.ratings import KIDS_RATING_POSITIONS, MOST_VIEWERS_RATING_POSITIONS
from marquee.plans.artifacts import catalog, kid_safe_stages, save_kid_safe_stages, with_split
from marquee.session import run_folder
from marquee.sources.tables import read_table

UNKNOWN = "__unknown"


def scan_show_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog read with its declared three-column schema; values exactly as stored."""
    return catalog(spark, data_dir)


def distinct_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category and rating values (null included): the input of each vocabulary."""
    return distinct_values(catalog(spark, data_dir), ["category", "rating"])


def fit_category_rating_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vocabulary value with its index, plus the reserved null slot; the fitted
    indexers are saved."""
    shows = catalog(spark, data_dir)
    vocabularies = fit_vocabularies(shows, ["category", "rating"])
    folder = run_folder(spark, "vocabularies")
    for name, values in vocabularies.items():
        indexer(values, name, f"{name}_index").write().save(f"{folder}/{name}")
    return vocabulary_rows(spark, vocabularies)


def index_catalog_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog vocabularies applied to the change feed; unseen and null get the last index."""
    vocabularies = fit_vocabularies(catalog(spark, data_dir), ["category", "rating"])
    changes = read_table(spark, data_dir, "catalog_changes").select(
        "change_id", "show_id", "category", "rating")
    indexed = indexer(vocabularies["category"], "category", "category_index").transform(changes)
    indexed = indexer(vocabularies["rating"], "rating", "rating_index").transform(indexed)
    return indexed


def classify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating class by membership of the rating code in the kids and most-viewers sets,
    and the kid-safe label."""
    shows = catalog(spark, data_dir).select("show_id", "rating")
    classified = ValueSetClassifier(inputCol="rating", outputCol="rating_class").transform(shows)
    return BinaryLabel(inputCol="rating_class", outputCol="label").transform(classified)


def classify_rating_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original positional rule on rating indexes of the code-point vocabulary."""
    indexed = feature_frame(_stages_for(spark, data_dir), catalog(spark, data_dir)).select(
        "show_id", "rating_index")
    rule = ValueSetClassifier(inputCol="rating_index", outputCol="rating_class",
                              firstValues=list(KIDS_RATING_POSITIONS),
                              secondValues=list(MOST_VIEWERS_RATING_POSITIONS),
                              valueType="double")
    return BinaryLabel(inputCol="rating_class", outputCol="label").transform(
        rule.transform(indexed))


def _stages_for(spark: SparkSession, data_dir: str):
    return load_stages(kid_safe_stages(spark, data_dir))


def one_hot_catalog_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, rating and class indicator vectors, last slot dropped."""
    shows = catalog(spark, data_dir)
    encoded = _stages_for(spark, data_dir).transform(shows)
    return as_arrays(encoded.select("show_id", *VECTOR_COLUMNS), VECTOR_COLUMNS)


def assemble_show_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled feature vector: category block, rating block, class block."""
    frame = feature_frame(_stages_for(spark, data_dir), catalog(spark, data_dir))
    return as_arrays(frame.select("show_id", "features"), ["features"])


def fit_kid_safe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature stages on the catalog, save them in place of earlier ones, and return
    the feature frame that the saved stages give."""
    stages = load_stages(save_kid_safe_stages(spark, data_dir))
    return as_arrays(feature_frame(stages, catalog(spark, data_dir)), ["features"])


def apply_saved_feature_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved stages reloaded from the shared folder and applied to catalog upserts."""
    stages = load_stages(kid_safe_stages(spark, data_dir))
    upserts = (read_table(spark, data_dir, "catalog_changes")
               .where(F.lower(F.col("op")) == "upsert")
               .select("change_id", "show_id", "category", "rating"))
    applied = stages.transform(upserts).select(
        "change_id", "show_id", "category", "rating", "rating_class", "label", "features")
    return as_arrays(applied, ["features"])


def decode_indexes_to_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes mapped back to vocabulary values; the reserved last slot reads ``__unknown``."""
    stages = _stages_for(spark, data_dir)
    vocabularies = stage_vocabularies(stages)
    frame = feature_frame(stages, catalog(spark, data_dir)).select(
        "show_id", "category_index", "rating_index")
    for name in ("category", "rating"):
        frame = IndexToString(inputCol=f"{name}_index", outputCol=f"{name}_value",
                              labels=vocabularies[name] + [UNKNOWN]).transform(frame)
    return frame.select("show_id", "category_index", "category_value",
                        "rating_index", "rating_value")


def save_load_rule_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule stages saved with their settings, reloaded from the shared folder and applied."""
    folder = run_folder(spark, "rule-stages")
    ValueSetClassifier(inputCol="rating", outputCol="rating_class").write().save(
        f"{folder}/rating_class")
    BinaryLabel(inputCol="rating_class", outputCol="label").write().save(
        f"{folder}/label")
    rule = ValueSetClassifier.load(f"{folder}/rating_class")
    label = BinaryLabel.load(f"{folder}/label")
    shows = catalog(spark, data_dir).select("show_id", "rating")
    return label.transform(rule.transform(shows))


def sparse_feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-zero feature position per show.

    Non-zero entries are picked inside each row before exploding, so a show yields
    at most three rows however wide the vector is.
    """
    frame = as_arrays(feature_frame(_stages_for(spark, data_dir), catalog(spark, data_dir))
                      .select("show_id", "features"), ["features"])
    positioned = F.transform("features", lambda value, position: F.struct(
        position.alias("position"), value.alias("value")))
    non_zero = F.filter(positioned, lambda entry: entry["value"] != F.lit(0.0))
    return frame.select("show_id", F.explode(non_zero).alias("entry")).select(
        "show_id", F.col("entry.position").cast("int").alias("position"),
        F.col("entry.value").alias("value"))


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 split of catalog rows by a hash of show_id."""
    return with_split(catalog(spark, data_dir).select("show_id")).select(
        "show_id", "bucket", "split")


# --- reference SQL: the same results stated over the tables -------------------------

# Catalog vocabularies: code-point order, zero-based positions.
_VOCABULARY_CTE = """
category_vocab AS (
  SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS value_index
  FROM (SELECT DISTINCT category AS value FROM show_catalog WHERE category IS NOT NULL)
),
rating_vocab AS (
  SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS value_index
  FROM (SELECT DISTINCT rating AS value FROM show_catalog WHERE rating IS NOT NULL)
),
sizes AS (
  SELECT (SELECT count(*) FROM category_vocab) AS c, (SELECT count(*) FROM rating_vocab) AS r
)"""

# The three-column catalog as stored.
CATALOG_SCAN_SQL = "SELECT show_id, category, rating FROM show_catalog"

# Distinct category and rating values, null included.
DISTINCT_CATALOG_VALUES_SQL = """
SELECT DISTINCT 'category' AS column_name, category AS value FROM show_catalog
UNION
SELECT DISTINCT 'rating' AS column_name, rating AS value FROM show_catalog
"""

# Vocabulary rows with their index, plus the null slot at the vocabulary size.
VOCABULARY_ROWS_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT 'category' AS column_name, value, value_index FROM category_vocab
UNION ALL SELECT 'rating', value, value_index FROM rating_vocab
UNION ALL SELECT 'category', NULL, CAST(c AS INTEGER) FROM sizes
UNION ALL SELECT 'rating', NULL, CAST(r AS INTEGER) FROM sizes
"""

# Catalog vocabularies applied to every change row; unseen and null get the size.
INDEXED_CHANGES_SQL = f"""
WITH {_VOCABULARY_CTE}
SELECT ch.change_id, ch.show_id, ch.category, ch.rating,
       CAST(coalesce(cv.value_index, s.c) AS DOUBLE) AS category_index,
       CAST(coalesce(rv.value_index, s.r) AS DOUBLE) AS rating_index
FROM catalog_changes ch CROSS JOIN sizes s
LEFT JOIN category_vocab cv ON ch.category = cv.value
LEFT JOIN rating_vocab rv ON ch.rating = rv.value
"""

_CLASS = """CASE WHEN {v} IN ('G', 'TV-G', 'TV-Y', 'TV-Y7', 'TV-Y7-FV') THEN 0.0::DOUBLE
     WHEN {v} IN ('PG', 'PG-13', 'TV-PG', 'TV-14') THEN 1.0::DOUBLE ELSE 2.0::DOUBLE END"""

# Rating class and kid-safe label by membership of the rating code.
RATING_CLASSES_SQL = f"""
SELECT show_id, rating, rating_class,
       CASE WHEN rating_class = 0.0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label
FROM (SELECT show_id, rating, {_CLASS.format(v='rating')} AS rating_class FROM show_catalog)
"""

# The positional rule on indexes of the code-point rating vocabulary.
RATING_INDEX_CLASSES_SQL = f"""
WITH {_VOCABULARY_CTE},
indexed AS (
  SELECT sc.show_id, CAST(coalesce(rv.value_index, s.r) AS DOUBLE) AS rating_index
  FROM show_catalog sc CROSS JOIN sizes s LEFT JOIN rating_vocab rv ON sc.rating = rv.value
),
classed AS (
  SELECT show_id, rating_index,
         CASE WHEN rating_index IN (1, 6, 8, 9, 11) THEN 0.0::DOUBLE
              WHEN rating_index IN (0, 2, 4, 12) THEN 1.0::DOUBLE ELSE 2.0::DOUBLE END AS rating_class
  FROM indexed
)
SELECT show_id, rating_index, rating_class,
       CASE WHEN rating_class = 0.0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label
FROM classed
"""

# Index, class and label columns of the feature frame over any (show_id, category, rating) rows.
_FEATURE_BASE = """
SELECT src.*, s.c, s.r,
       CAST(coalesce(cv.value_index, s.c) AS DOUBLE) AS category_index,
       CAST(coalesce(rv.value_index, s.r) AS DOUBLE) AS rating_index,
       {klass} AS rating_class
FROM {{source}} src CROSS JOIN sizes s
LEFT JOIN category_vocab cv ON src.category = cv.value
LEFT JOIN rating_vocab rv ON src.rating = rv.value
""".format(klass=_CLASS.format(v="src.rating"))

_ONE_HOT = """list_transform(range({width}), lambda i: CASE WHEN {index} < {limit} AND i = {index}
  THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"""

_FEATURES = """list_transform(range(c + r + 2), lambda i: CASE
  WHEN (category_index < c AND i = category_index)
    OR (rating_index < r AND i = c + rating_index)
    OR (rating_class < 2 AND i = c + r + rating_class) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"""

# The feature frame of the catalog.
FEATURE_FRAME_SQL = f"""
WITH {_VOCABULARY_CTE},
base AS ({_FEATURE_BASE.format(source='show_catalog')})
SELECT show_id, category, rating, category_index, rating_index, rating_class,
       CASE WHEN rating_class = 0.0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
       {_FEATURES} AS features
FROM base
"""

# The three indicator vectors of each show.
ONE_HOT_VECTORS_SQL = f"""
WITH {_VOCABULARY_CTE},
base AS ({_FEATURE_BASE.format(source='show_catalog')})
SELECT show_id,
       {_ONE_HOT.format(width='c', index='category_index', limit='c')} AS category_vec,
       {_ONE_HOT.format(width='r', index='rating_index', limit='r')} AS rating_vec,
       {_ONE_HOT.format(width='2', index='rating_class', limit='2')} AS rating_class_vec
FROM base
"""

# The assembled feature vector of each show.
ASSEMBLED_FEATURES_SQL = f"""
WITH {_VOCABULARY_CTE},
base AS ({_FEATURE_BASE.format(source='show_catalog')})
SELECT show_id, {_FEATURES} AS features FROM base
"""

# Catalog upserts featurized with the catalog's vocabularies.
FEATURIZED_UPSERTS_SQL = f"""
WITH {_VOCABULARY_CTE},
upserts AS (
  SELECT change_id, show_id, category, rating FROM catalog_changes WHERE lower(op) = 'upsert'
),
base AS ({_FEATURE_BASE.format(source='upserts')})
SELECT change_id, show_id, category, rating, rating_class,
       CASE WHEN rating_class = 0.0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label,
       {_FEATURES} AS features
FROM base
"""

# Indexes mapped back to values; the last slot reads __unknown.
DECODED_INDEXES_SQL = f"""
WITH {_VOCABULARY_CTE},
base AS ({_FEATURE_BASE.format(source='show_catalog')})
SELECT b.show_id, b.category_index, coalesce(cv.value, '__unknown') AS category_value,
       b.rating_index, coalesce(rv.value, '__unknown') AS rating_value
FROM base b
LEFT JOIN category_vocab cv ON b.category_index = cv.value_index
LEFT JOIN rating_vocab rv ON b.rating_index = rv.value_index
"""

# Non-zero feature positions per show.
SPARSE_FEATURE_ENTRIES_SQL = f"""
WITH {_VOCABULARY_CTE},
base AS ({_FEATURE_BASE.format(source='show_catalog')})
SELECT show_id, CAST(category_index AS INTEGER) AS position, 1.0::DOUBLE AS value
FROM base WHERE category_index < c
UNION ALL
SELECT show_id, CAST(c + rating_index AS INTEGER), 1.0::DOUBLE FROM base WHERE rating_index < r
UNION ALL
SELECT show_id, CAST(c + r + rating_class AS INTEGER), 1.0::DOUBLE FROM base WHERE rating_class < 2
"""

# Key-hash split of the catalog.
TRAIN_VALIDATION_SPLIT_SQL = """
SELECT show_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'validation' END AS split
FROM (SELECT show_id,
             CAST(CAST('0x' || substr(md5(CAST(show_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100
                  AS INTEGER) AS bucket
      FROM show_catalog)
"""
