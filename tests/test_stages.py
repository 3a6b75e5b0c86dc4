"""Rule stages: values, type checks before any job, and save/load in another process."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pytest

from marquee.features.stages import BinaryLabel, ValueSetClassifier
from marquee.functions.ratings import KIDS_RATING_POSITIONS, MOST_VIEWERS_RATING_POSITIONS

ROWS = [(1, "G"), (2, "TV-Y7-FV"), (3, "PG-13"), (4, "TV-14"), (5, "TV-MA"), (6, None),
        (7, "tv-y"), (8, " PG "), (9, "84 min"), (10, "NR")]
EXPECTED = {1: 0.0, 2: 0.0, 3: 1.0, 4: 1.0, 5: 2.0, 6: 2.0, 7: 2.0, 8: 2.0, 9: 2.0, 10: 2.0}


def classify(stage_pair, frame):
    rule, label = stage_pair
    return {r.show_id: (r.rating_class, r.label)
            for r in label.transform(rule.transform(frame)).collect()}


def test_rating_rule_on_codes(spark):
    frame = spark.createDataFrame(ROWS, "show_id BIGINT, rating STRING")
    got = classify((ValueSetClassifier(), BinaryLabel()), frame)
    assert got == {k: (v, 1.0 if v == 0.0 else 0.0) for k, v in EXPECTED.items()}


def test_positional_rule_on_indexes(spark):
    rows = [(i, float(i)) for i in range(15)] + [(99, None)]
    frame = spark.createDataFrame(rows, "show_id BIGINT, rating_index DOUBLE")
    rule = ValueSetClassifier(inputCol="rating_index", valueType="double",
                              firstValues=list(KIDS_RATING_POSITIONS),
                              secondValues=list(MOST_VIEWERS_RATING_POSITIONS))
    got = {k: v[0] for k, v in classify((rule, BinaryLabel()), frame).items()}
    assert [k for k, v in got.items() if v == 0.0] == [1, 6, 8, 9, 11]
    assert [k for k, v in got.items() if v == 1.0] == [0, 2, 4, 12]
    assert got[99] == 2.0 and got[14] == 2.0


def test_class_column_is_never_null_and_sized_three(spark):
    frame = spark.createDataFrame(ROWS, "show_id BIGINT, rating STRING")
    out = ValueSetClassifier().transform(frame)
    assert out.schema["rating_class"].metadata["ml_attr"]["num_vals"] == 3
    assert out.where("rating_class IS NULL").count() == 0


@pytest.mark.parametrize("stage, frame_ddl, error", [
    (ValueSetClassifier(), "show_id BIGINT, other STRING", ValueError),
    (ValueSetClassifier(), "show_id BIGINT, rating INT", TypeError),
    (BinaryLabel(), "show_id BIGINT, rating_class STRING", TypeError),
    (BinaryLabel(), "show_id BIGINT", ValueError),
])
def test_bad_input_fails_before_any_job(spark, stage, frame_ddl, error):
    frame = spark.createDataFrame([], frame_ddl)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("stage-check", "type check")
    with pytest.raises(error):
        stage.transform(frame)
    assert tracker.getJobIdsForGroup("stage-check") == []


def test_saved_stages_reload_in_another_process(spark):
    folder = tempfile.mkdtemp(prefix="stages-")
    custom = ValueSetClassifier(firstValues=["TV-MA"], secondValues=["R", "NC-17"],
                                outputCol="cls")
    custom.write().overwrite().save(f"{folder}/rule")
    BinaryLabel(inputCol="cls", outputCol="flag", positiveValue=1.0).write().overwrite().save(
        f"{folder}/label")
    script = f"""
import json, sys
sys.path.insert(0, {os.getcwd()!r})
from marquee.session import build_session
from marquee.features.stages import BinaryLabel, ValueSetClassifier
spark = build_session("local[1]")
rule = ValueSetClassifier.load({folder + '/rule'!r})
label = BinaryLabel.load({folder + '/label'!r})
frame = spark.createDataFrame({ROWS!r} + [(11, "R"), (12, "TV-MA")], "show_id BIGINT, rating STRING")
rows = label.transform(rule.transform(frame)).collect()
print(json.dumps({{str(r.show_id): [r.cls, r.flag] for r in rows}}))
"""
    result = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                            timeout=300, check=True)
    got = json.loads(result.stdout.strip().splitlines()[-1])
    assert got["12"] == [0.0, 0.0] and got["11"] == [1.0, 1.0] and got["1"] == [2.0, 0.0]


def test_indexer_policies(spark):
    from marquee.features.vocabulary import indexer

    frame = spark.createDataFrame([("a",), ("B",), (None,), ("b",)], "v STRING")
    keep = indexer(["B", "a"], "v", "i").transform(frame)
    assert [r.i for r in keep.collect()] == [1.0, 0.0, 2.0, 2.0]
    skip = indexer(["B", "a"], "v", "i", handle_invalid="skip").transform(frame)
    assert [r.v for r in skip.collect()] == ["a", "B"]
    with pytest.raises(Exception):
        indexer(["B", "a"], "v", "i", handle_invalid="error").transform(frame).collect()


def test_stages_fitted_without_class_two_still_score_it(spark):
    from pyspark.ml.functions import vector_to_array

    from marquee.features.kid_safe import feature_frame, fit_feature_stages

    training = spark.createDataFrame([(1, "Kids", "G"), (2, "Drama", "PG")],
                                     "show_id BIGINT, category STRING, rating STRING")
    stages = fit_feature_stages(training)
    later = spark.createDataFrame([(3, "Drama", "TV-MA"), (4, "Other", None)],
                                  "show_id BIGINT, category STRING, rating STRING")
    rows = {r.show_id: r for r in feature_frame(stages, later).withColumn(
        "f", vector_to_array("features")).collect()}
    assert rows[3].rating_class == 2.0 and rows[3].label == 0.0
    assert rows[3].f == [1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert rows[4].f == [0.0] * 6 and rows[4].category_index == 2.0
