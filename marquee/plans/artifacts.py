"""Feature stages and tuned kid-safe model of a catalog, saved at a named place.

Jobs load both from the shared folder, the way a separate serving job would. They are fitted
again, and replace the earlier save, whenever the catalog's rows have changed; each job checks
that first.

Scoring jobs load what is in service. That is the tuned model, until a better one is promoted.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.features.kid_safe import feature_frame, fit_feature_stages, load_stages, save_stages
from marquee.functions.hashing import key_bucket, split_label
from marquee.operators.split import SplitTable
from marquee.session import run_folder, shared_root
from marquee.sources.tables import CATALOG_DDL, child_names, read_table
from marquee.streaming.scoring import score_catalog
from marquee.training.tuning import Tuned, linear_regression, penalty_grid, save_tuned, tune

SPLIT_SEED = 20260302
SERVICE_DDL = "stages STRING, model STRING, catalog STRING"

# Which rows each save of this session was fitted on: their number and combined hashes.
_FITTED_ON: dict[str, tuple] = {}


@dataclass
class KidSafeArtifacts:
    stages_path: str
    model_path: str


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed catalog as the model reads it: ``show_id, category, rating``."""
    return read_table(spark, data_dir, "show_catalog", CATALOG_DDL)


def with_split(frame: DataFrame, key: str = "show_id") -> DataFrame:
    """Add the key-hash ``bucket`` and its 80/20 ``split``."""
    bucket = key_bucket(F.col(key))
    return frame.withColumn("bucket", bucket).withColumn("split", split_label(F.col("bucket")))


def _rows_of(shows: DataFrame) -> tuple:
    row = F.xxhash64(*shows.columns)
    return tuple(shows.agg(F.count("*"), F.bit_xor(row), F.sum(F.shiftright(row, 32))).first())


def _place(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_root(spark)}/marquee/kid-safe-{zlib.crc32(data_dir.encode()):08x}"


def _service_versions(spark: SparkSession, data_dir: str) -> tuple[str, list[int]]:
    """The folder that lists what was put into service, and the numbers of its entries."""
    folder = f"{_place(spark, data_dir)}/service"
    return folder, sorted(int(name) for name in child_names(spark, folder)
                          if "_SUCCESS" in child_names(spark, f"{folder}/{name}"))


def put_into_service(spark: SparkSession, data_dir: str, saved: KidSafeArtifacts) -> None:
    """Let scoring jobs use saved stages and model for the catalog as it is now.

    One small entry names both, so they change together or not at all.
    """
    folder, versions = _service_versions(spark, data_dir)
    state = str(_rows_of(catalog(spark, data_dir)))
    spark.createDataFrame([(saved.stages_path, saved.model_path, state)], SERVICE_DDL).coalesce(
        1).write.parquet(f"{folder}/{versions[-1] + 1 if versions else 0}")


def in_service(spark: SparkSession, data_dir: str) -> KidSafeArtifacts | None:
    """What was last put into service, unless the catalog has changed since."""
    folder, versions = _service_versions(spark, data_dir)
    if not versions:
        return None
    entry = spark.read.schema(SERVICE_DDL).parquet(f"{folder}/{versions[-1]}").first()
    if entry["catalog"] != str(_rows_of(catalog(spark, data_dir))):
        return None
    return KidSafeArtifacts(entry["stages"], entry["model"])


def tune_kid_safe(stages: PipelineModel, shows: DataFrame) -> Tuned:
    """Tune the regression over the twelve settings on a seeded random 80% of the shows, and
    refit the best on all of them."""
    bucket = key_bucket(F.col("show_id"), seed=SPLIT_SEED)
    frame = feature_frame(stages, shows).withColumn("split", split_label(bucket))
    estimator = linear_regression()
    return tune(frame, estimator, penalty_grid(estimator), parallelism=4)


def save_kid_safe_stages(spark: SparkSession, data_dir: str) -> str:
    """Fit the feature stages on the catalog as it is now and save them, replacing the save
    of this session; returns the path."""
    shows, path = catalog(spark, data_dir), f"{_place(spark, data_dir)}/stages"
    state = _rows_of(shows)
    save_stages(fit_feature_stages(shows), path, replace=True)
    _FITTED_ON[path] = state
    return path


def kid_safe_stages(spark: SparkSession, data_dir: str) -> str:
    """Path of saved stages that fit the catalog's current rows."""
    path = f"{_place(spark, data_dir)}/stages"
    if _FITTED_ON.get(path) != _rows_of(catalog(spark, data_dir)):
        save_kid_safe_stages(spark, data_dir)
    return path


def save_kid_safe_model(spark: SparkSession, data_dir: str) -> Tuned:
    """Tune the regression on the catalog as it is now and save it, replacing the save of
    this session."""
    stages_path = kid_safe_stages(spark, data_dir)
    tuned = tune_kid_safe(load_stages(stages_path), catalog(spark, data_dir))
    path = save_tuned(tuned.model, f"{_place(spark, data_dir)}/model", replace=True)
    _FITTED_ON[path] = _FITTED_ON[stages_path]
    return tuned


def kid_safe_artifacts(spark: SparkSession, data_dir: str) -> KidSafeArtifacts:
    """Paths of saved stages and tuned model that fit the catalog's current rows."""
    stages_path = kid_safe_stages(spark, data_dir)
    model_path = f"{_place(spark, data_dir)}/model"
    if _FITTED_ON.get(model_path) != _FITTED_ON[stages_path]:
        save_kid_safe_model(spark, data_dir)
    return KidSafeArtifacts(stages_path, model_path)


def fit_and_save(spark: SparkSession, data_dir: str, folder: str,
                 replace: bool = False) -> tuple[KidSafeArtifacts, Tuned]:
    """Fit stages and tuned model on the catalog and save both under ``folder``; earlier saves
    there are replaced only with ``replace``."""
    shows = catalog(spark, data_dir)
    stages = fit_feature_stages(shows)
    tuned = tune_kid_safe(stages, shows)
    return KidSafeArtifacts(save_stages(stages, f"{folder}/stages", replace),
                            save_tuned(tuned.model, f"{folder}/model", replace)), tuned


def saved_scoring(spark: SparkSession,
                  data_dir: str) -> tuple[PipelineModel, TrainValidationSplitModel]:
    """The stages and model in service, loaded from the shared folder."""
    saved = in_service(spark, data_dir)
    if saved is None:
        saved = kid_safe_artifacts(spark, data_dir)
        put_into_service(spark, data_dir, saved)
    return load_stages(saved.stages_path), TrainValidationSplitModel.load(saved.model_path)


def scored_catalog(spark: SparkSession, data_dir: str) -> SplitTable:
    """Every catalog show scored once with the stages and model in service, stored as a table."""
    stages, model = saved_scoring(spark, data_dir)
    return score_catalog(stages, model, catalog(spark, data_dir),
                         f"{run_folder(spark, 'scored')}/catalog")
