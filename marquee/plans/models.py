"""Model jobs on the catalog features: the tuned and served regressions, a non-leaking
per-category regression, logistic classification, clustering and silhouette."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.features.kid_safe import feature_frame, load_stages
from marquee.plans.artifacts import (catalog, kid_safe_artifacts, kid_safe_stages,
                                     save_kid_safe_model)
from marquee.session import run_folder
from marquee.sources.tables import read_table
from marquee.training.models import (
    kmeans,
    served_regression,
    share_regression,
    silhouette,
    unpenalized_logistic,
)


def _features(spark: SparkSession, data_dir: str, extra=("category_vec",)) -> DataFrame:
    stages = load_stages(kid_safe_stages(spark, data_dir))
    frame = stages.transform(catalog(spark, data_dir))
    return frame.select("show_id", "category", "rating", "rating_class", "label", "features",
                        *extra)


def tune_kid_safe_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the twelve settings; the best is refitted on all rows and saved."""
    return save_kid_safe_model(spark, data_dir).metrics(spark)


def fit_kid_safe_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served setting fitted once on all catalog features, saved, and scored."""
    frame = _features(spark, data_dir, extra=())
    model = served_regression().fit(frame)
    model.write().save(f"{run_folder(spark, 'served-regression')}/model")
    return model.transform(frame).select("show_id", "label", "prediction")


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved tuned model reloaded from the shared folder and applied to catalog features."""
    saved = kid_safe_artifacts(spark, data_dir)
    model = TrainValidationSplitModel.load(saved.model_path)
    frame = feature_frame(load_stages(saved.stages_path), catalog(spark, data_dir))
    return model.transform(frame).select("show_id", "label", "prediction")


def _per_category(scored: DataFrame, by: str = "category", **model_values) -> DataFrame:
    """Shows and kid-safe share per value of ``by``, with the model's values for it.

    A model on the indicators of one column gives every show with the same value the
    same outputs, so any row's value is the group's; ``min`` picks one deterministically.
    """
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_shows"),
        F.avg("label").alias("kid_safe_share"),
        *[F.min(column).alias(name) for name, column in model_values.items()])


def kid_safe_regression_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of the kid-safe label on category indicators alone (no leak),
    reported per category next to the category's kid-safe share."""
    frame = _features(spark, data_dir)
    model = share_regression("category_vec").fit(frame)
    return _per_category(model.transform(frame), prediction=F.col("prediction"))


def rating_block_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served setting (ridge 0.01, no intercept, standardized) fitted on the rating
    indicators alone, reported per rating value with its kid-safe share.

    With one indicator block and no intercept the normal equations are diagonal, so each
    rating's score has a closed form; it shows how much the served penalty shrinks a
    rating's share. A null or unseen rating sets no indicator and scores 0.
    """
    frame = _features(spark, data_dir, extra=("rating_vec",))
    model = served_regression(features_col="rating_vec").fit(frame)
    return _per_category(model.transform(frame), by="rating", prediction=F.col("prediction"))


# Closed form of the ridge on the rating block: per rating v with row share p and label
# sum s_v over n rows, score = (s_v / n) / (p + 0.01 * p * (1 - p) / sd(label)).
RATING_BLOCK_REGRESSION_SQL = """
WITH labelled AS (
  SELECT rating,
         CASE WHEN rating IN ('G', 'TV-G', 'TV-Y', 'TV-Y7', 'TV-Y7-FV') THEN 1.0::DOUBLE
              ELSE 0.0::DOUBLE END AS label
  FROM show_catalog
),
totals AS (SELECT count(*) AS n, stddev_pop(label) AS sd FROM labelled),
per_rating AS (
  SELECT rating, count(*) AS n_shows, avg(label) AS kid_safe_share, sum(label) AS label_sum
  FROM labelled GROUP BY rating
)
SELECT rating, n_shows, kid_safe_share,
       CASE WHEN rating IS NULL THEN 0.0::DOUBLE
            ELSE (label_sum / n) / (n_shows / n + 0.01 * (n_shows / n) * (1 - n_shows / n) / sd)
       END AS prediction
FROM per_rating CROSS JOIN totals
"""


def fit_logistic(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Fit the logistic regression on the catalog and save it; returns its path and the scores."""
    frame = _features(spark, data_dir)
    model = unpenalized_logistic("category_vec").fit(frame)
    path = f"{run_folder(spark, 'logistic')}/model"
    model.write().save(path)
    return path, model.transform(frame)


def logistic_kid_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression of the kid-safe label on category indicators, saved, and
    reported per category with its kid-safe share, probability and class."""
    _, scored = fit_logistic(spark, data_dir)
    return _per_category(scored, probability=vector_to_array("probability")[1],
                         prediction=F.col("prediction"))


def reload_and_predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved logistic model reloaded and applied to every requested catalog show."""
    model = LogisticRegressionModel.load(fit_logistic(spark, data_dir)[0])
    requested = (read_table(spark, data_dir, "show_requests", "show_id BIGINT")
                 .where(F.col("show_id").isNotNull()).distinct())
    stages = load_stages(kid_safe_stages(spark, data_dir))
    shows = catalog(spark, data_dir).join(requested, on="show_id", how="left_semi")
    scored = model.transform(stages.transform(shows))
    return scored.select("show_id", "category",
                         vector_to_array("probability")[1].alias("probability"), "prediction")


def kmeans_show_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Shows grouped into ``k`` clusters of similar feature vectors; centres are saved."""
    frame = _features(spark, data_dir, extra=())
    model = kmeans(k=k).fit(frame)
    model.write().save(f"{run_folder(spark, 'kmeans')}/model")
    return model.transform(frame).select("show_id", F.col("cluster").cast("int"))


def rating_class_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the rating-class grouping of feature vectors."""
    frame = _features(spark, data_dir, extra=())
    value = silhouette(frame, "features", "rating_class")
    return spark.range(1).select(F.lit(value).cast("double").alias("silhouette"))
