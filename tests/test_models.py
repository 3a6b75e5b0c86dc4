"""Laws of the model jobs, checked against brute-force computations on the test tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.ml.tuning import TrainValidationSplitModel

from marquee.features.kid_safe import feature_frame, load_stages
from marquee.plans import artifacts, models, requests, scoring, store
from marquee.plans import features as features_plans

KIDS = {"G", "TV-G", "TV-Y", "TV-Y7", "TV-Y7-FV"}


def medium(small_dir: str) -> str:
    return small_dir.rsplit("/", 1)[0] + "/sf0.01"


def table(data_dir: str, name: str):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").df()


def test_batch_scores_are_near_the_label_and_agree_with_the_stream(spark, small_dir):
    batch = scoring.batch_kid_safe_scores(spark, small_dir).collect()
    near = [r for r in batch if abs(r.prediction - (1.0 if r.rating in KIDS else 0.0)) <= 0.05]
    assert len(near) >= 0.99 * len(batch)
    per_show = {}
    for r in batch:
        per_show.setdefault(r.show_id, set()).add(r.prediction)
    assert all(len(v) == 1 for v in per_show.values())
    stream = {r.show_id: r.prediction for r in scoring.stream_kid_safe_scores(spark, small_dir).collect()}
    assert stream == {k: v.pop() for k, v in per_show.items()}
    unmatched = requests.unmatched_requests(spark, small_dir).count()
    assert unmatched + len(batch) == len(table(small_dir, "show_requests"))


def test_tuning_grid_winner_and_saved_model(spark, small_dir):
    rows = models.tune_kid_safe_regression(spark, small_dir).collect()
    assert len(rows) == 12 and sum(r.is_best for r in rows) == 1
    assert all(math.isfinite(r.validation_rmse) and r.validation_rmse >= 0 for r in rows)
    best = min(rows, key=lambda r: (r.validation_rmse, r.reg_param, r.elastic_net_param,
                                    r.fit_intercept))
    assert best.is_best
    saved = artifacts.kid_safe_artifacts(spark, small_dir)
    reloaded = TrainValidationSplitModel.load(saved.model_path)
    assert reloaded.validationMetrics == [r.validation_rmse for r in rows]
    chosen = reloaded.bestModel
    assert (chosen.getRegParam(), chosen.getElasticNetParam(), chosen.getFitIntercept()) == (
        best.reg_param, best.elastic_net_param, best.fit_intercept)


def test_reloaded_model_scores_like_the_fitted_one(spark, small_dir):
    saved = artifacts.kid_safe_artifacts(spark, small_dir)
    frame = feature_frame(load_stages(saved.stages_path), artifacts.catalog(spark, small_dir))
    tuned = artifacts.tune_kid_safe(load_stages(saved.stages_path),
                                    artifacts.catalog(spark, small_dir))
    before = {r.show_id: r.prediction for r in tuned.model.transform(frame).collect()}
    after = models.score_with_saved_model(spark, small_dir).collect()
    assert len(after) == len(before) > 0
    assert all(abs(r.prediction - before[r.show_id]) <= 1e-9 * max(1.0, abs(r.prediction))
               for r in after)
    near = [r for r in after if abs(r.prediction - r.label) <= 0.05]
    assert len(near) >= 0.95 * len(after)


def test_served_regression_follows_the_label(spark, small_dir):
    rows = models.fit_kid_safe_regression(spark, small_dir).collect()
    assert sum(abs(r.prediction - r.label) <= 0.05 for r in rows) >= 0.99 * len(rows)


def test_category_models_recover_category_shares(spark, small_dir):
    data_dir = medium(small_dir)
    shares = models.kid_safe_regression_by_category(spark, data_dir).collect()
    assert sum(row.n_shows >= 30 for row in shares) >= 5
    for row in shares:
        if row.n_shows >= 30:
            assert abs(row.prediction - row.kid_safe_share) <= 0.03
    logistic = models.logistic_kid_safe(spark, data_dir).collect()
    by_category = {r.category: r for r in logistic}
    for row in logistic:
        assert row.prediction == (1.0 if row.probability > 0.5 else 0.0)
        if row.n_shows >= 30:
            assert abs(row.probability - row.kid_safe_share) <= 0.02
    reloaded = models.reload_and_predict_logistic(spark, data_dir).collect()
    requested = set(table(data_dir, "show_requests").show_id.dropna())
    known = set(table(data_dir, "show_catalog").show_id)
    assert {row.show_id for row in reloaded} == requested & known and len(reloaded) > 0
    for row in reloaded:
        assert abs(row.probability - by_category[row.category].probability) <= 1e-12


def _features(spark, data_dir):
    saved = artifacts.kid_safe_artifacts(spark, data_dir)
    frame = feature_frame(load_stages(saved.stages_path), artifacts.catalog(spark, data_dir))
    rows = frame.select("show_id", "rating_class", "features").collect()
    return {r.show_id: (r.rating_class, r.features.toArray()) for r in rows}


def test_kmeans_laws(spark, small_dir):
    features = _features(spark, small_dir)
    clusters = {r.show_id: r.cluster for r in models.kmeans_show_clusters(spark, small_dir).collect()}
    assert set(clusters) == set(features) and len(set(clusters.values())) <= 6
    ids = sorted(features)
    x = np.array([features[i][1] for i in ids])
    labels = np.array([clusters[i] for i in ids])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for point, label in zip(x, labels):
        own = ((point - centres[label]) ** 2).sum()
        assert all(own <= ((point - c) ** 2).sum() + 1e-9 for c in centres.values())
    by_vector = {}
    for point, label in zip(x, labels):
        by_vector.setdefault(point.tobytes(), set()).add(label)
    assert all(len(v) == 1 for v in by_vector.values())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_silhouette_equals_brute_force(spark, small_dir, folder):
    data_dir = small_dir.rsplit("/", 1)[0] + "/" + folder
    features = _features(spark, data_dir)
    groups = np.array([g for g, _ in features.values()])
    x = np.array([v for _, v in features.values()])
    distance = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    scores = []
    for i in range(len(x)):
        own = groups == groups[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = distance[i, own].sum() / (own.sum() - 1)
        b = min(distance[i, groups == g].mean() for g in set(groups) if g != groups[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    got = models.rating_class_silhouette(spark, data_dir).collect()[0].silhouette
    assert got == pytest.approx(np.mean(scores), abs=1e-9)


def _elastic_net_rmse(train, valid, reg, mix, intercept):
    """Validation error of an elastic net on standardized columns, by coordinate descent."""
    (x, y), (vx, vy) = train, valid
    scale, spread = x.std(axis=0), y.std()
    scale[scale == 0] = 1
    mean_x, mean_y = (x.mean(axis=0), y.mean()) if intercept else (0.0, 0.0)
    z, t = (x - mean_x) / scale, (y - mean_y) / spread
    gram, pull = z.T @ z / len(y), z.T @ t / len(y)
    w, penalty = np.zeros(x.shape[1]), reg / spread
    for _ in range(200_000):
        before = w.copy()
        for j in range(len(w)):
            rest = pull[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(rest) * max(abs(rest) - penalty * mix, 0) / (
                gram[j, j] + penalty * (1 - mix) + 1e-300)
        if np.abs(w - before).max() < 1e-13:
            break
    fitted = (vx - mean_x) @ (w / scale) * spread + mean_y
    return math.sqrt(((fitted - vy) ** 2).mean())


def test_scoring_follows_a_changed_catalog(spark, small_dir):
    """In one session, a requested show of a new category is added, then scored."""
    from marquee.session import run_folder

    folder = run_folder(spark, "changed-catalog")
    shows = spark.read.parquet(f"{small_dir}/show_catalog.parquet").where("category IS NOT NULL")
    requests_now = spark.createDataFrame(
        [(1, "1-0", 5), (2, "2-0", shows.first().show_id)],
        "request_id BIGINT, entry_id STRING, show_id BIGINT")
    requests_now.write.parquet(f"{folder}/show_requests.parquet")
    shows.write.parquet(f"{folder}/show_catalog.parquet")
    width = len(features_plans.assemble_show_features(spark, folder).first().features)
    assert scoring.batch_kid_safe_scores(spark, folder).count() == 1
    added = shows.limit(1).selectExpr(
        *[{"show_id": "5L AS show_id", "category": "'Puppetry' AS category"}.get(c, c)
          for c in shows.columns])
    added.write.mode("append").parquet(f"{folder}/show_catalog.parquet")
    assert len(features_plans.assemble_show_features(spark, folder).first().features) == width + 1
    scored = {r.show_id: r.category for r in scoring.batch_kid_safe_scores(spark, folder).collect()}
    assert len(scored) == 2 and scored[5] == "Puppetry"


def _within_rank(values: np.ndarray, value: float, q: float, slack: float) -> bool:
    """The value's rank range (it may repeat) meets ``[(q - slack) n, (q + slack) n]``."""
    n = len(values)
    at_or_below = int((values <= value).sum())
    return math.floor((q - slack) * n) <= at_or_below <= math.ceil((q + slack) * n) or (
        int((values < value).sum()) <= math.ceil((q + slack) * n) and at_or_below >= math.floor((q - slack) * n))


def test_approximate_quantiles_and_distinct_counts(spark, small_dir):
    data_dir = medium(small_dir)
    predictions = np.array([r.prediction for r in store.stored_scores(spark, data_dir).collect()
                            if r.prediction is not None])
    quantiles = sorted((r.q, r.value) for r in store.approx_prediction_quantiles(spark, data_dir).collect())
    assert [q for q, _ in quantiles] == [0.01, 0.25, 0.5, 0.75, 0.99]
    assert all(_within_rank(predictions, v, q, 0.01) for q, v in quantiles)
    assert [v for _, v in quantiles] == sorted(v for _, v in quantiles)
    exact = table(data_dir, "show_requests").show_id.dropna().nunique()
    estimate = requests.approx_distinct_requested_shows(spark, data_dir).collect()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact


def test_saved_stages_and_model_score_the_same_in_a_new_process(spark, small_dir, tmp_path):
    import json
    import os
    import subprocess
    import sys

    saved = artifacts.kid_safe_artifacts(spark, small_dir)
    frame = feature_frame(load_stages(saved.stages_path), artifacts.catalog(spark, small_dir))
    model = TrainValidationSplitModel.load(saved.model_path)
    here = {r.show_id: r.prediction for r in model.transform(frame).collect()}
    script = f"""
import json, sys
sys.path.insert(0, {os.getcwd()!r})
from pyspark.ml.tuning import TrainValidationSplitModel
from marquee.session import build_session
from marquee.features.kid_safe import feature_frame, load_stages
from marquee.plans.artifacts import catalog
spark = build_session("local[2]")
stages = load_stages({saved.stages_path!r})
model = TrainValidationSplitModel.load({saved.model_path!r})
rows = model.transform(feature_frame(stages, catalog(spark, {small_dir!r}))).collect()
print(json.dumps({{"scores": {{str(r.show_id): r.prediction for r in rows}},
                  "metrics": model.validationMetrics}}))
"""
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                          timeout=300, check=True)
    there = json.loads(done.stdout.strip().splitlines()[-1])
    assert there["metrics"] == model.validationMetrics
    assert {int(k): v for k, v in there["scores"].items()} == here


def test_rescored_shows_are_the_changed_shows_after_the_merge(spark, small_dir):
    from marquee.plans import catalog

    rows = scoring.rescore_changed_shows(spark, small_dir).collect()
    changed = set(table(small_dir, "catalog_changes").show_id)
    merged = duckdb.sql(catalog.MERGED_CATALOG_SQL.replace(
        "show_catalog", f"read_parquet('{small_dir}/show_catalog.parquet')").replace(
        "catalog_changes", f"read_parquet('{small_dir}/catalog_changes.parquet')")).fetchall()
    expected = {(r[0], r[3], r[4]) for r in merged if r[0] in changed}
    assert {(r.show_id, r.category, r.rating) for r in rows} == expected
    near = [r for r in rows if abs(r.prediction - (1.0 if r.rating in KIDS else 0.0)) <= 0.05]
    assert len(near) >= 0.95 * len(rows)


def test_stale_stored_scores_reasons(spark, small_dir):
    from marquee.plans import catalog

    def sql(text):
        for name in ("show_catalog", "catalog_changes", "score_records"):
            text = text.replace(name, f"read_parquet('{small_dir}/{name}.parquet')")
        return duckdb.sql(text).fetchall()

    stored = {r[0]: (r[2], r[1], r[3]) for r in sql(store.STORED_SCORES_SQL)}
    merged = {r[0]: (r[3], r[4]) for r in sql(catalog.MERGED_CATALOG_SQL)}
    rows = scoring.stale_stored_scores(spark, small_dir).collect()
    reasons = {r.show_id: r.reason for r in rows}
    assert {k for k, v in reasons.items() if v == "deleted"} == set(stored) - set(merged)
    changed = {k for k, v in stored.items() if k in merged and v[:2] != merged[k]}
    assert {k for k, v in reasons.items() if v == "values_changed"} == changed
    for r in rows:
        if r.reason == "score_drift":
            assert r.stored_prediction is None or abs(r.stored_prediction - r.fresh_prediction) > 0.05


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_encoded_stored_scores_decode_to_the_same_rows(spark, small_dir, folder):
    from pyspark.sql import functions as F

    from marquee.sources.records import decode_records

    data_dir = small_dir.rsplit("/", 1)[0] + "/" + folder
    encoded = store.encode_score_records(spark, data_dir).withColumn(
        "batch_id", F.lit(0)).withColumn("written_at", F.current_timestamp())
    back = decode_records(encoded, store.SCORES_TABLE).select(
        "show_id", "rating", "category", "prediction")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, store.stored_scores(spark, data_dir).collect()), key=repr)


def test_preview_table_holds_the_batch_rows(spark, small_dir):
    from collections import Counter

    preview = scoring.preview_scores_memory_table(spark, small_dir).collect()
    batch = scoring.batch_kid_safe_scores(spark, small_dir).collect()
    assert Counter((r.show_id, r.category, r.rating, r.prediction) for r in preview) == Counter(
        (r.show_id, r.category, r.rating, r.prediction) for r in batch)


def test_fresh_catalog_stream_scores_the_merged_catalog(spark, small_dir):
    from marquee.plans import catalog

    merged_sql = catalog.MERGED_CATALOG_SQL
    for name in ("show_catalog", "catalog_changes"):
        merged_sql = merged_sql.replace(name, f"read_parquet('{small_dir}/{name}.parquet')")
    merged = {r[0]: (r[3], r[4]) for r in duckdb.sql(merged_sql).fetchall()}
    requested = set(table(small_dir, "show_requests").show_id.dropna().astype(int))
    rows = scoring.score_with_fresh_catalog(spark, small_dir).collect()
    assert {r.show_id: (r.category, r.rating) for r in rows} == {
        k: v for k, v in merged.items() if k in requested}
    near = [r for r in rows if abs(r.prediction - (1.0 if r.rating in KIDS else 0.0)) <= 0.05]
    assert len(near) >= 0.95 * len(rows)


def test_served_regression_solves_its_normal_equations(spark, small_dir):
    """Ridge without intercept, standardized features and label:
    ``(X'X / n + diag(reg * var(x) / sd(y))) w = X'y / n`` with population moments."""
    from marquee.training.models import served_regression

    saved = artifacts.kid_safe_artifacts(spark, small_dir)
    frame = feature_frame(load_stages(saved.stages_path), artifacts.catalog(spark, small_dir))
    rows = frame.select("features", "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    n = len(y)
    penalty = 0.01 * x.var(axis=0) / y.std()
    w = np.linalg.solve(x.T @ x / n + np.diag(penalty), x.T @ y / n)
    model = served_regression().fit(frame)
    assert np.allclose(model.coefficients.toArray(), w, atol=1e-9)
