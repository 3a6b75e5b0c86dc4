"""Weekly reach from summaries, title matching and tuning of wide models, by brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from marquee.operators.titles import _keys_within_one, match_titles
from marquee.plans import traffic
from marquee.training.tuning import linear_regression, penalty_grid, tune
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_weekly_reach_is_close_to_the_exact_number(spark, odd_dir, folder):
    data_dir = odd_dir.replace("/odd", f"/{folder}")
    exact = dict(duckdb_rows(data_dir, traffic.WEEKLY_REACH_SQL))
    rows = traffic.weekly_reach_from_summaries(spark, data_dir).collect()
    assert {r.day for r in rows} == set(exact) and len(rows) == len(exact)
    assert all(abs(r.approx_shows - exact[r.day]) <= 0.05 * exact[r.day] for r in rows)


def distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_titles_match_the_closest_shows(spark, most):
    draw = random.Random(most)
    titles = ["".join(draw.choices("abé夜", k=draw.randint(1, 9))) for _ in range(150)]
    shows = [*enumerate(titles), (900, None), (901, " \u3000"), (902, titles[0].upper())]
    asked = [*enumerate("".join(draw.choices("abé夜", k=draw.randint(1, 10))) for _ in range(150)),
             (900, None), (901, "  "), (902, f"\u00a0{titles[0]} ")]
    found = match_titles(spark.createDataFrame(asked, "listing_id BIGINT, title STRING"),
                         spark.createDataFrame(shows, "show_id BIGINT, title STRING"), most)
    rows = {r.listing_id: (r.show_id, r.distance, r.n_matches) for r in found.collect()}
    assert len(rows) == len(asked)
    known = [(show, title.strip().lower()) for show, title in shows if title and title.strip()]
    for listing, title in asked:
        text = (title or "").strip().lower()
        near = [(distance(text, other), show) for show, other in known] if text else []
        best = min(near, default=(99, 0))[0]
        same = [show for steps, show in near if steps == best]
        expected = (min(same), best, len(same)) if best <= most else (None, None, 0)
        assert rows[listing] == expected, title


def test_titles_with_common_words_are_rarely_compared(spark):
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
    titles = spark.createDataFrame([(f"the last summer {word}-{word}-{word}",) for word in words],
                                   "text STRING")
    keys = titles.select("text", F.explode(_keys_within_one(F.col("text"))).alias("key"))
    pairs = keys.join(keys.withColumnRenamed("text", "other"), "key").select("text", "other").distinct()
    assert pairs.where("text <> other").count() == 0
    near = spark.createDataFrame([("the lost summer",), ("the last summer",), ("the last summe",)],
                                 "text STRING").select(_keys_within_one(F.col("text")).alias("keys"))
    one, other, shorter = (set(row.keys) for row in near.collect())
    assert one & other and other & shorter


@pytest.mark.parametrize("solver, features", [("l-bfgs", 3), ("auto", 4100)])
def test_repeated_rows_count_in_wide_fits(spark, solver, features):
    draw = random.Random(5)
    kinds = [(Vectors.sparse(features, [0, 1 + at % (features - 1)], [draw.random(), 1.0]),
              float(draw.randint(0, 1))) for at in range(12)]
    rows = [(*draw.choice(kinds), "train" if at % 5 else "validation") for at in range(200)]
    frame = spark.createDataFrame(rows, ["features", "label", "split"])
    estimator = linear_regression(solver=solver, max_iter=50)
    grid = penalty_grid(estimator, reg_params=(0.1,), elastic_net_params=(0.0,),
                        fit_intercepts=(True,))
    tuned = tune(frame, estimator, grid).model.bestModel
    plain = LinearRegression(maxIter=50, tol=1e-6, regParam=0.1, solver=solver).fit(frame)
    assert max(abs(tuned.coefficients.toArray() - plain.coefficients.toArray())) < 1e-6
