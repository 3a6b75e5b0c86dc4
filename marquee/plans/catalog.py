"""Jobs over the keyed catalog and its change feed."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.changes import apply_changes, values_at_event_time, winning_changes
from marquee.operators.cleaning import cleaned_catalog
from marquee.operators.history import value_history
from marquee.operators.keyed import KeyedTable
from marquee.operators.profile import crosstab_counts, profile_columns
from marquee.operators.routing import route_checked
from marquee.session import run_folder
from marquee.sources.tables import read_table

# The time at which catalog_as_of rebuilds the catalog.
AS_OF = datetime(2026, 3, 16, tzinfo=timezone.utc)

MERGED_COLUMNS = ("show_id", "kind", "title", "category", "rating", "updated_at")
MERGED_DDL = ("show_id BIGINT, kind STRING, title STRING, category STRING, rating STRING, "
              "updated_at TIMESTAMP")


def merge_catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after its change feed, kept in a keyed catalog table.

    The snapshot seeds the table; the winning upserts (with kind and title from
    the snapshot) and deletes go in as one keyed write, so repeating the merge
    leaves the table as it was.
    """
    snapshot = read_table(spark, data_dir, "show_catalog").select(*MERGED_COLUMNS)
    wins = winning_changes(read_table(spark, data_dir, "catalog_changes"))
    upserts = (wins.where(~F.col("deleted"))
               .join(snapshot.select("show_id", "kind", "title"), on="show_id", how="left")
               .select("show_id", "kind", "title", "category", "rating",
                       F.col("changed_at").alias("updated_at")))
    deletes = wins.where(F.col("deleted")).select("show_id")
    table = KeyedTable(spark, f"{run_folder(spark, 'catalog')}/catalog", key="show_id",
                       ddl=MERGED_DDL)
    table.write(snapshot, mode="overwrite", write_id=0)
    table.upsert(upserts, write_id=1, deleted_keys=deletes)
    return table.read()


def catalog_as_of(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The catalog as it stood at ``as_of``: snapshot plus changes effective by then."""
    snapshot = read_table(spark, data_dir, "show_catalog").select(
        "show_id", "category", "rating", "updated_at")
    changes = read_table(spark, data_dir, "catalog_changes")
    return apply_changes(snapshot, changes, as_of=as_of)


def join_catalog_at_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its show's category and rating as they stood when it was made."""
    requests = read_table(spark, data_dir, "show_requests").select(
        "request_id", "show_id", "requested_at")
    return values_at_event_time(requests, read_table(spark, data_dir, "show_catalog"),
                                read_table(spark, data_dir, "catalog_changes"), at="requested_at")


def clean_show_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every show with one spelling per category and a listed rating code or none."""
    shows = read_table(spark, data_dir, "show_catalog").select("show_id", "category", "rating")
    return cleaned_catalog(shows, read_table(spark, data_dir, "rating_codes"))


def build_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each show had which category and rating, stored as a table for look-ups by time."""
    path = f"{run_folder(spark, 'catalog-history')}/periods"
    value_history(read_table(spark, data_dir, "show_catalog"),
                  read_table(spark, data_dir, "catalog_changes")).write.parquet(path)
    return spark.read.parquet(path)


def category_association_rules(spark: SparkSession, data_dir: str,
                               least_share: str = "0.005") -> DataFrame:
    """Categories that shows are often listed in together, as rules with their strength.

    A rule counts if at least ``least_share``, a decimal number, of the listed shows have all its
    categories.
    """
    listed = F.array_distinct(F.array_compact("listed_in")).alias("items")
    shows = read_table(spark, data_dir, "show_catalog").select(listed).where("size(items) > 0")
    number = shows.count()
    least = max(1, math.ceil(Decimal(least_share) * number))
    # Half a show less keeps rounding from leaving out sets of exactly the least number.
    model = FPGrowth(minSupport=(least - 0.5) / max(number, 1), minConfidence=0.0).fit(shows)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * number).cast("long").alias("n_shows"), "confidence", "lift")


def check_catalog(shows: DataFrame, codes: DataFrame) -> DataFrame:
    """Catalog rows with the first failing check as ``reason`` (null when both pass):
    ``null_category``, then ``unknown_rating`` (null, or not exactly a listed code).

    The rating code list is a fixed table of a few rows, so it is broadcast.
    """
    known = codes.select("rating", F.lit(True).alias("known"))
    return (shows.join(F.broadcast(known), on="rating", how="left")
            .withColumn("reason", F.when(F.col("category").isNull(), F.lit("null_category"))
                        .when(F.col("known").isNull(), F.lit("unknown_rating")))
            .select(*shows.columns, "reason"))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows the model cannot use, with the first failing reason. Failing rows go
    to a quarantine table and passing rows, unchanged, to a validated table."""
    shows = read_table(spark, data_dir, "show_catalog")
    checked = check_catalog(shows, read_table(spark, data_dir, "rating_codes"))
    _, failing = route_checked(checked, f"{run_folder(spark, 'catalog-check')}/rows")
    return failing.select("show_id", "category", "rating", "reason")


def category_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows per occurring (category, rating) pair, nulls as their own values."""
    shows = read_table(spark, data_dir, "show_catalog").select("category", "rating")
    return crosstab_counts(shows, ["category", "rating"], "n_shows")


def profile_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every catalog column."""
    return profile_columns(read_table(spark, data_dir, "show_catalog"))


# --- reference SQL: the same results stated over the tables -------------------------

_WINNERS = """
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM catalog_changes {where}
  ) WHERE rn = 1
)"""

# The catalog after all changes.
MERGED_CATALOG_SQL = f"""
WITH {_WINNERS.format(where='')}
SELECT coalesce(w.show_id, s.show_id) AS show_id, s.kind, s.title,
       CASE WHEN w.show_id IS NULL THEN s.category ELSE w.category END AS category,
       CASE WHEN w.show_id IS NULL THEN s.rating ELSE w.rating END AS rating,
       CASE WHEN w.show_id IS NULL THEN s.updated_at ELSE w.changed_at END AS updated_at
FROM show_catalog s FULL OUTER JOIN winners w ON s.show_id = w.show_id
WHERE w.show_id IS NULL OR lower(w.op) <> 'delete'
"""

# The catalog as of 2026-03-16 00:00 UTC.
CATALOG_AS_OF_SQL = f"""
WITH {_WINNERS.format(where="WHERE changed_at <= TIMESTAMP '2026-03-16 00:00:00'")}
SELECT coalesce(w.show_id, s.show_id) AS show_id,
       CASE WHEN w.show_id IS NULL THEN s.category ELSE w.category END AS category,
       CASE WHEN w.show_id IS NULL THEN s.rating ELSE w.rating END AS rating,
       CASE WHEN w.show_id IS NULL THEN s.updated_at ELSE w.changed_at END AS updated_at
FROM show_catalog s FULL OUTER JOIN winners w ON s.show_id = w.show_id
WHERE w.show_id IS NULL OR lower(w.op) <> 'delete'
"""

# Each request with the values that held when it was made.
VALUES_AT_REQUEST_TIME_SQL = """
WITH made AS (
  SELECT DISTINCT request_id, show_id, requested_at FROM show_requests WHERE show_id IS NOT NULL
),
deciding AS (
  SELECT * FROM (
    SELECT r.request_id, c.change_id, c.op, c.category, c.rating,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY c.changed_at DESC, c.change_id DESC) AS rn
    FROM made r JOIN catalog_changes c ON c.show_id = r.show_id AND c.changed_at <= r.requested_at
  ) WHERE rn = 1
)
SELECT r.request_id, r.show_id, r.requested_at,
       CASE WHEN d.change_id IS NULL THEN s.category ELSE d.category END AS category,
       CASE WHEN d.change_id IS NULL THEN s.rating ELSE d.rating END AS rating, d.change_id
FROM made r LEFT JOIN deciding d ON d.request_id = r.request_id
            LEFT JOIN show_catalog s ON s.show_id = r.show_id
WHERE CASE WHEN d.change_id IS NULL THEN s.show_id IS NOT NULL ELSE lower(d.op) <> 'delete' END
"""

# One spelling per category, and listed rating codes only. White space is of any Unicode kind.
_SPACES = r"[\s\x{0B}\x{85}\p{Z}]+"
CLEANED_CATALOG_SQL = f"""
WITH trimmed AS (
  SELECT show_id, category, rating,
         nullif(regexp_replace(category, '^{_SPACES}|{_SPACES}$', '', 'g'), '') AS spelling,
         lower(regexp_replace(rating, '^{_SPACES}|{_SPACES}$', '', 'g')) AS code
  FROM show_catalog
),
spellings AS (
  SELECT lower(spelling) AS folded, spelling, row_number() OVER (
    PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS rn
  FROM trimmed WHERE spelling IS NOT NULL GROUP BY spelling
)
SELECT t.show_id, s.spelling AS category, r.rating,
       s.spelling IS DISTINCT FROM t.category OR r.rating IS DISTINCT FROM t.rating AS repaired
FROM trimmed t LEFT JOIN spellings s ON s.folded = lower(t.spelling) AND s.rn = 1
               LEFT JOIN rating_codes r ON lower(r.rating) = t.code
"""

# Catalog rows failing validation, with the first failing reason.
INVALID_CATALOG_ROWS_SQL = """
SELECT show_id, category, rating,
       CASE WHEN category IS NULL THEN 'null_category' ELSE 'unknown_rating' END AS reason
FROM show_catalog
WHERE category IS NULL OR rating IS NULL OR rating NOT IN (SELECT rating FROM rating_codes)
"""

# Shows per occurring (category, rating) pair.
CATEGORY_RATING_COUNTS_SQL = """
SELECT category, rating, count(*) AS n_shows FROM show_catalog GROUP BY category, rating
"""

# Rows, nulls and exact distinct values of every catalog column.
CATALOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct FROM show_catalog"
    for c in ("show_id", "kind", "title", "category", "rating", "listed_in", "country",
              "release_year", "duration", "date_added", "description", "updated_at"))

# Periods of equal values, by looking at each change next to the one before it.
CATALOG_HISTORY_SQL = """
WITH states AS (
  SELECT show_id, NULL::TIMESTAMPTZ AS since, FALSE AS gone, category, rating FROM show_catalog
  UNION ALL
  SELECT show_id, changed_at, lower(op) = 'delete', if(lower(op) = 'delete', NULL, category),
         if(lower(op) = 'delete', NULL, rating)
  FROM (SELECT *, row_number() OVER (PARTITION BY show_id, changed_at ORDER BY change_id DESC) AS rn
        FROM catalog_changes) WHERE rn = 1
),
compared AS (
  SELECT *, row(gone, category, rating) IS DISTINCT FROM coalesce(
    lag(row(gone, category, rating)) OVER (PARTITION BY show_id ORDER BY since NULLS FIRST),
    row(TRUE, NULL, NULL)) AS starts
  FROM states
),
periods AS (
  SELECT *, lead(since) OVER (PARTITION BY show_id ORDER BY since NULLS FIRST) AS until
  FROM compared WHERE starts
)
SELECT show_id, category, rating, since AS valid_from, until AS valid_to FROM periods WHERE NOT gone
"""

# Rules between the categories of shows with up to five of them, by listing all sets.
CATEGORY_RULES_SQL = """
WITH shows AS (
  SELECT show_id, list_sort(list_distinct(listed_in)) AS items FROM show_catalog
  WHERE len(list_distinct(listed_in)) > 0
),
sets AS (
  SELECT show_id, list_filter(items, lambda x, i: (mask >> (i - 1)::INT) & 1 = 1) AS items
  FROM shows, range(1, 32) AS masks(mask) WHERE mask < (1 << len(items)::INT)
),
counted AS (SELECT items, count(*) AS n FROM sets GROUP BY items),
total AS (SELECT count(*) AS n FROM shows)
SELECT a.items AS antecedent, c.consequent, c.n AS n_shows, c.n / a.n AS confidence,
       c.n / a.n / (s.n / total.n) AS lift
FROM (SELECT items, n, unnest(items) AS consequent FROM counted WHERE len(items) > 1) c
JOIN counted a ON a.items = list_filter(c.items, lambda x: x <> c.consequent)
JOIN counted s ON s.items = [c.consequent], total
WHERE c.n * 1000 >= 5 * total.n
"""
