"""Physical-plan properties the jobs rely on at scale: pruned scans, pushed filters,
aggregation before joins, hash aggregation, and no Python evaluation in scoring."""

from __future__ import annotations

import re

import pytest

from marquee.plans import catalog, requests, scoring

PYTHON_EVALUATION = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir(small_dir):
    return small_dir


def test_batch_scoring_prunes_columns_and_stays_in_the_jvm(spark, data_dir):
    plan = plan_of(scoring.batch_kid_safe_scores(spark, data_dir))
    assert not any(name in plan for name in PYTHON_EVALUATION)
    assert "IsNotNull(show_id)" in plan
    assert "struct<request_id:bigint,entry_id:string,show_id:bigint>" in plan


def test_client_shares_aggregate_before_the_catalog_join(spark, data_dir):
    plan = plan_of(requests.kid_safe_requests_by_client(spark, data_dir))
    join_at = min(plan.find(j) for j in ("BroadcastHashJoin", "SortMergeJoin") if j in plan)
    assert "HashAggregate" in plan[join_at:]
    assert "struct<request_id:bigint,show_id:bigint,client:string>" in plan


def test_redelivery_removal_is_a_hash_aggregation(spark, data_dir):
    plan = plan_of(requests.dedupe_requests(spark, data_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_only_the_fixed_code_list_is_broadcast_explicitly(spark, data_dir):
    shows = spark.read.parquet(f"{data_dir}/show_catalog.parquet").select(
        "show_id", "category", "rating")
    codes = spark.read.parquet(f"{data_dir}/rating_codes.parquet")
    plan = plan_of(catalog.check_catalog(shows, codes))
    assert "BroadcastHashJoin" in plan
    assert "struct<rating:string>" in plan


def test_catalog_as_of_pushes_the_time_filter_to_the_scan(spark, data_dir):
    plan = plan_of(catalog.catalog_as_of(spark, data_dir))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(changed_at", plan)


def test_a_show_with_a_third_of_all_requests_is_split_and_exact(spark):
    from pyspark.sql import functions as F

    from marquee.streaming.scoring import enrich

    # Made-up requests: show 1 holds a third of them, the rest spread over 2,000 shows.
    requests = spark.range(0, 60000, numPartitions=8).select(
        F.col("id").alias("request_id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 2000 + 2)
        .cast("bigint").alias("show_id"))
    shows = spark.range(1, 2002).select(F.col("id").alias("show_id"),
                                        (F.col("id") * 0.5).alias("prediction"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = enrich(requests, shows).groupBy((F.col("request_id") % 7).alias("g")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("prediction").alias("total"),
            F.count(F.when(F.col("show_id") == 1, 1)).alias("hot"))
        execution = joined._jdf.queryExecution()
        rows = joined.collect()
        plan = execution.executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    expected = sum((1 if i % 3 == 0 else i % 2000 + 2) * 0.5 for i in range(60000))
    assert sum(r.n for r in rows) == 60000 and sum(r.hot for r in rows) == 20000
    assert abs(sum(r.total for r in rows) - expected) < 1e-6 * expected
    assert "skew=true" in plan
