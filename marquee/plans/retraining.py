"""Jobs that retrain models: promotion of a better kid-safe model, and unrated shows."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.features.kid_safe import feature_frame, fit_feature_stages, save_stages
from marquee.functions.ratings import kid_safe_label
from marquee.operators.changes import apply_changes
from marquee.operators.cleaning import cleaned_catalog, trimmed
from marquee.plans.artifacts import KidSafeArtifacts, put_into_service, with_split
from marquee.session import run_folder
from marquee.sources.tables import read_table
from marquee.training.models import served_regression
from marquee.training.tuning import save_tuned, validated_model

PROMOTION_DDL = ("model STRING, n_train BIGINT, n_validation BIGINT, validation_rmse DOUBLE, "
                 "promoted BOOLEAN")


def _fit(shows: DataFrame) -> tuple[PipelineModel, LinearRegressionModel, int]:
    """Feature stages and served regression of the training shows, and their number."""
    train = with_split(shows).where("split = 'train'").select("show_id", "category", "rating")
    stages = fit_feature_stages(train)
    return stages, served_regression().fit(feature_frame(stages, train)), train.count()


def promote_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model of the catalog before its changes with one of the catalog after them.

    Both score the same held-out current shows. If the new model's error is no greater, it is
    saved with its feature stages and put into service, so that scoring jobs load it from then on.
    Otherwise nothing is saved, and what is in service stays.
    """
    old = read_table(spark, data_dir, "show_catalog").select(
        "show_id", "category", "rating", "updated_at")
    current_path = f"{run_folder(spark, 'retraining')}/catalog"
    apply_changes(old, read_table(spark, data_dir, "catalog_changes")).select(
        "show_id", "category", "rating").write.parquet(current_path)
    current = spark.read.parquet(current_path)
    held_out = with_split(current).where("split = 'validation'")
    rows = []
    for name, shows in (("served", old), ("candidate", current)):
        stages, model, fitted = _fit(shows)
        scored = model.transform(feature_frame(stages, held_out))
        number, rmse = scored.agg(
            F.count("*"), F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()
        rows.append((name, fitted, number, rmse))
    before, after = (row[3] for row in rows)
    better = after is not None and (before is None or after <= before)
    if better:
        folder = run_folder(spark, "promoted")
        tuned = validated_model(model, served_regression(), [{}], [after])
        put_into_service(spark, data_dir, KidSafeArtifacts(
            save_stages(stages, f"{folder}/stages"), save_tuned(tuned, f"{folder}/model")))
    return spark.createDataFrame(
        [(*row, (row[0] == "candidate") == better) for row in rows], PROMOTION_DDL)


def _traits() -> Column:
    """What a show's catalog row says about it besides its rating, as ``name=value`` words."""
    def word(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), F.lower(trimmed(value)))

    listed = F.transform(F.coalesce("listed_in", F.array().cast("array<string>")),
                         lambda value: word("listed", value))
    single = [word(name, F.col(name)) for name in ("kind", "category")]
    return F.array_compact(F.array_distinct(F.concat(F.array(*single), listed)))


def predict_unrated_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a show is kid-safe, told from its kind and categories.

    The model learns from the rated training shows. Rows are given for all others: shows without
    a usable rating, and the rated validation shows with their label. The model is saved.
    """
    shows = read_table(spark, data_dir, "show_catalog")
    codes = read_table(spark, data_dir, "rating_codes")
    usable = codes.where("board <> 'none'").select("rating").distinct()
    ratings = cleaned_catalog(shows, codes).select("show_id", "rating").join(usable, "rating")
    labelled = with_split(shows.select("show_id", _traits().alias("traits"))).join(
        ratings.select("show_id", kid_safe_label(F.col("rating")).alias("label")), "show_id", "left")
    path = f"{run_folder(spark, 'unrated')}/shows"
    labelled.write.parquet(path)
    labelled = spark.read.parquet(path)
    fitting = (F.col("split") == "train") & F.col("label").isNotNull()
    model = Pipeline(stages=[
        HashingTF(inputCol="traits", outputCol="features", numFeatures=1 << 12, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05),
    ]).fit(labelled.where(fitting))
    model.write().save(f"{run_folder(spark, 'unrated-model')}/model")
    return model.transform(labelled.where(~fitting)).select(
        "show_id", "label", vector_to_array("probability")[1].alias("probability"))
