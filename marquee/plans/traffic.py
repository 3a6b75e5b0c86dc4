"""Reports on the traffic: subtotals, weekly reach from stored summaries, and feature drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import VALUES_AT_REQUEST_TIME_SQL, join_catalog_at_request_time
from marquee.session import run_folder
from marquee.sources.tables import read_table

#: Registers of a summary as a power of 2: an error of about 0.8%, and 16 KB at most.
SUMMARY_REGISTERS = 14


def utc_day(time: Column) -> Column:
    """The UTC day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def request_report_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests and shows by client, category and rating, with every subtotal.

    Requests are first counted per client and show. A show has one category and rating, so shows
    needn't be told apart again at any level.
    """
    shows = read_table(spark, data_dir, "show_catalog").select("show_id", "category", "rating")
    requests = read_table(spark, data_dir, "show_requests").where("show_id IS NOT NULL")
    by_client = requests.select("request_id", "client", "show_id").distinct().groupBy(
        "client", "show_id").agg(F.count("*").alias("n")).join(shows, "show_id")
    by_show = by_client.groupBy("show_id", "category", "rating").agg(F.sum("n").alias("n"))

    def levels(rows: DataFrame, *always: str) -> DataFrame:
        columns = [*always, "category", "rating"]
        chosen = [[*always, *some] for some in ([], ["category"], ["rating"], ["category", "rating"])]
        return rows.groupingSets(chosen, *columns).agg(
            (F.grouping("category") == 0).alias("by_category"),
            (F.grouping("rating") == 0).alias("by_rating"),
            F.sum("n").alias("n_requests"), F.count("*").alias("n_shows"))

    with_client = levels(by_client, "client").withColumn("by_client", F.lit(True))
    without = levels(by_show).withColumn("by_client", F.lit(False)).withColumn(
        "client", F.lit(None).cast("string"))
    return with_client.unionByName(without).select(
        "by_client", "by_category", "by_rating", "client", "category", "rating", "n_requests",
        "n_shows")


def write_hourly_summaries(requests: DataFrame, path: str) -> DataFrame:
    """Store one mergeable summary of the requested shows for every hour that has a request.

    A summary's size doesn't grow with the number of requests. A late request changes only that
    of its own hour.
    """
    hour = F.floor(F.unix_micros("requested_at") / 3_600_000_000)
    requests.groupBy(F.timestamp_seconds(hour * 3600).alias("hour_start")).agg(
        F.hll_sketch_agg("show_id", SUMMARY_REGISTERS).alias("shows")).write.parquet(path)
    return requests.sparkSession.read.parquet(path)


def reach_of_days(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Distinct shows requested on each day or in the ``days`` - 1 days before, from summaries.

    Only days that have a summary give a row.
    """
    daily = summaries.groupBy(utc_day(F.col("hour_start")).alias("day")).agg(
        F.hll_union_agg("shows").alias("shows"))
    counted = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    reach = daily.select("day", "shows", counted).groupBy(
        F.date_add("day", F.col("later")).alias("day")).agg(
        F.min("later").alias("nearest"),
        F.hll_sketch_estimate(F.hll_union_agg("shows")).cast("double").alias("approx_shows"))
    return reach.where("nearest = 0").select("day", "approx_shows")


def weekly_reach_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct shows requested in the seven days up to each day, estimated from stored summaries."""
    requests = read_table(spark, data_dir, "show_requests").select("requested_at", "show_id")
    return reach_of_days(write_hourly_summaries(requests, f"{run_folder(spark, 'reach')}/hours"))


def feature_drift(values: DataFrame, base: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """How far each day's values lie from those of ``base``, as Jensen-Shannon divergence in bits.

    ``values`` has a ``day`` and the features, ``base`` the features. Rows are counted by day and
    all features before they are taken apart, so a day is no burden for one task. Values that a
    day lacks add half their share; they are what is missing from the sum of shares.
    """
    def counted(rows: DataFrame, *by: str) -> DataFrame:
        counts = rows.groupBy(*by, *features).agg(F.count("*").alias("n"))
        pairs = F.explode(F.array(*[F.struct(
            F.lit(name).alias("feature"), F.col(name).alias("value")) for name in features]))
        return counts.select(*by, "n", pairs.alias("of")).groupBy(*by, "of").agg(
            F.sum("n").alias("n"))

    size = base.count()
    shares = counted(base).select("of", (F.col("n") / F.lit(size or None)).alias("p"))
    found = counted(values, "day")
    totals = found.groupBy("day", "of.feature").agg(F.sum("n").alias("n_requests"))
    found = found.select("*", "of.feature").join(totals, ["day", "feature"]).join(
        shares, "of", "left").select(
        "day", "feature", "n_requests", (F.col("n") / F.col("n_requests")).alias("q"),
        F.coalesce("p", F.lit(0.0)).alias("p"))

    def term(own: Column) -> Column:
        return F.when(own > 0, own * F.log2(2 * own / (F.col("p") + F.col("q")))).otherwise(0.0)

    drift = (F.sum(term(F.col("p")) + term(F.col("q"))) + 1 - F.sum("p")) / 2
    kept = F.least(F.greatest(drift, F.lit(0.0)), F.lit(1.0)) if size else F.lit(None).cast("double")
    return found.groupBy("day", "feature", "n_requests").agg(kept.alias("drift")).select(
        "day", "feature", "n_requests", "drift")


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distance between requested shows and the catalog, by category and by rating."""
    requests = join_catalog_at_request_time(spark, data_dir).withColumn(
        "day", utc_day(F.col("requested_at")))
    return feature_drift(requests, read_table(spark, data_dir, "show_catalog"),
                         ("category", "rating"))


# --- reference SQL: the same results stated over the tables -------------------------

# Every level of the traffic report.
REPORT_WITH_SUBTOTALS_SQL = """
SELECT grouping(r.client) = 0 AS by_client, grouping(c.category) = 0 AS by_category,
       grouping(c.rating) = 0 AS by_rating, r.client, c.category, c.rating,
       count(DISTINCT r.request_id) AS n_requests, count(DISTINCT r.show_id) AS n_shows
FROM show_requests r JOIN show_catalog c ON c.show_id = r.show_id
GROUP BY CUBE (r.client, c.category, c.rating)
"""

# Exact distinct shows of seven days, which estimates are compared with.
WEEKLY_REACH_SQL = """
WITH days AS (SELECT DISTINCT requested_at::DATE AS day FROM show_requests)
SELECT d.day, count(DISTINCT r.show_id)::DOUBLE AS n_shows
FROM days d JOIN show_requests r ON r.requested_at::DATE BETWEEN d.day - 6 AND d.day
GROUP BY d.day
"""

# Jensen-Shannon divergence over all values of both sides.
FEATURE_DRIFT_SQL = f"""
WITH joined AS ({VALUES_AT_REQUEST_TIME_SQL}),
seen AS (
  SELECT requested_at::DATE AS day, 'category' AS feature, category AS value FROM joined
  UNION ALL SELECT requested_at::DATE, 'rating', rating FROM joined
),
trained AS (
  SELECT 'category' AS feature, category AS value FROM show_catalog
  UNION ALL SELECT 'rating', rating FROM show_catalog
),
days AS (SELECT day, feature, count(*) AS n FROM seen GROUP BY day, feature),
p AS (SELECT feature, value, count(*) / (SELECT count(*) FROM show_catalog) AS p
      FROM trained GROUP BY feature, value),
q AS (SELECT s.day, s.feature, s.value, count(*) / any_value(d.n) AS q
      FROM seen s JOIN days d USING (day, feature) GROUP BY s.day, s.feature, s.value),
every AS (
  SELECT d.day, p.feature, p.value FROM days d JOIN p USING (feature)
  UNION SELECT day, feature, value FROM q
),
both_shares AS (
  SELECT e.day, e.feature, coalesce(p.p, 0) AS p, coalesce(q.q, 0) AS q FROM every e
  LEFT JOIN p ON p.feature = e.feature AND p.value IS NOT DISTINCT FROM e.value
  LEFT JOIN q ON q.day = e.day AND q.feature = e.feature AND q.value IS NOT DISTINCT FROM e.value
)
SELECT b.day, b.feature, any_value(d.n) AS n_requests,
       sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
           + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 AS drift
FROM both_shares b JOIN days d USING (day, feature) GROUP BY b.day, b.feature
"""
