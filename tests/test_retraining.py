"""Promotion of retrained models, and predictions for shows without a usable rating."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marquee.features.kid_safe import stage_vocabularies
from marquee.functions.ratings import kid_safe_label
from marquee.plans import artifacts, retraining, scoring


def test_scoring_uses_the_promoted_model(spark, odd_dir):
    before = artifacts.saved_scoring(spark, odd_dir)[1]
    rows = {r.model: r for r in retraining.promote_retrained_model(spark, odd_dir).collect()}
    served, candidate = rows["served"], rows["candidate"]
    assert served.n_validation == candidate.n_validation > 0
    assert max(served.validation_rmse, candidate.validation_rmse) < 0.05
    assert candidate.promoted == (candidate.validation_rmse <= served.validation_rmse)
    assert served.promoted != candidate.promoted
    stages, model = artifacts.saved_scoring(spark, odd_dir)
    assert model.validationMetrics == (
        [candidate.validation_rmse] if candidate.promoted else before.validationMetrics)
    sizes = [len(values) for values in stage_vocabularies(stages).values()]
    assert model.bestModel.numFeatures == sum(sizes) + 2
    scores = scoring.batch_kid_safe_scores(spark, odd_dir)
    good = F.abs(F.col("prediction") - kid_safe_label(F.col("rating"))) <= 0.05
    assert scores.where(good).count() >= 0.99 * scores.count() > 0


@pytest.mark.parametrize("useless", [0, 1])
def test_only_a_better_model_changes_what_is_in_service(spark, odd_dir, monkeypatch, useless):
    fitted, fit = [], retraining._fit

    def one_is_useless(shows):
        stages, model, number = fit(shows)
        if len(fitted) == useless:
            setting = retraining.served_regression().setRegParam(1e6)
            model = setting.fit(retraining.feature_frame(stages, shows))
        fitted.append(number)
        return stages, model, number

    artifacts.saved_scoring(spark, odd_dir)
    before = artifacts.in_service(spark, odd_dir)
    monkeypatch.setattr(retraining, "_fit", one_is_useless)
    rows = {r.model: r for r in retraining.promote_retrained_model(spark, odd_dir).collect()}
    assert rows["candidate"].promoted == (useless == 0)
    after = artifacts.in_service(spark, odd_dir)
    assert (after == before) == (useless == 1)


def test_unrated_shows_get_probabilities(spark, odd_dir):
    data_dir = odd_dir.replace("/odd", "/sf0.1")
    rows = retraining.predict_unrated_shows(spark, data_dir).collect()
    assert len({r.show_id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 for r in rows) and any(r.label is None for r in rows)
    known = [r for r in rows if r.label is not None]
    share = sum(r.label for r in known) / len(known)
    base = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    loss = -sum(math.log(r.probability if r.label else 1 - r.probability) for r in known) / len(known)
    print(len(known), loss, base)
    assert len(known) > 300 and loss <= 1.02 * base
