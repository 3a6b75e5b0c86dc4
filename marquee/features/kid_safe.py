"""The kid-safe feature recipe over a catalog of ``(show_id, category, rating)``.

Stages, in order: rating and category indexers (code-point vocabularies, keep
policy), the rating-class rule on rating codes, the kid-safe label, one-hot
encoding of the three indexes with the last slot dropped, and assembly into one
``features`` vector of ``C + R + 2`` slots: category block, rating block, class
block. Null or unseen values and class 2 set no entry in their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.features.stages import BinaryLabel, ValueSetClassifier
from marquee.features.vocabulary import fit_vocabularies, indexer
from marquee.functions.ratings import KIDS_RATINGS, MOST_VIEWERS_RATINGS

INDEX_COLUMNS = ("category_index", "rating_index", "rating_class")
VECTOR_COLUMNS = ("category_vec", "rating_vec", "rating_class_vec")
FEATURE_FRAME_COLUMNS = ("show_id", "category", "rating", "category_index", "rating_index",
                         "rating_class", "label", "features")


def feature_pipeline(vocabularies: dict[str, list[str]],
                     kids: Sequence[str] = KIDS_RATINGS,
                     most_viewers: Sequence[str] = MOST_VIEWERS_RATINGS) -> Pipeline:
    """The six-stage pipeline for fixed vocabularies and rating sets."""
    return Pipeline(stages=[
        indexer(vocabularies["rating"], "rating", "rating_index"),
        indexer(vocabularies["category"], "category", "category_index"),
        ValueSetClassifier(inputCol="rating", outputCol="rating_class",
                           firstValues=list(kids), secondValues=list(most_viewers)),
        BinaryLabel(inputCol="rating_class", outputCol="label"),
        OneHotEncoder(inputCols=list(INDEX_COLUMNS), outputCols=list(VECTOR_COLUMNS),
                      dropLast=True, handleInvalid="error"),
        VectorAssembler(inputCols=list(VECTOR_COLUMNS), outputCol="features",
                        handleInvalid="error"),
    ])


def fit_feature_stages(catalog: DataFrame) -> PipelineModel:
    """Learn the vocabularies in one pass and fit the stages.

    The encoder sizes every block from the indexers' and the class stage's metadata,
    so fitting scans the catalog only once, for the vocabularies.
    """
    vocabularies = fit_vocabularies(catalog, ["category", "rating"])
    return feature_pipeline(vocabularies).fit(catalog)


def save_stages(stages: PipelineModel, path: str, replace: bool = False) -> str:
    """Save fitted stages. An earlier save at ``path`` is replaced only with ``replace``;
    otherwise saving there fails."""
    writer = stages.write()
    (writer.overwrite() if replace else writer).save(path)
    return path


def load_stages(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def stage_vocabularies(stages: PipelineModel) -> dict[str, list[str]]:
    """The category and rating vocabularies held by fitted stages."""
    found = {}
    for stage in stages.stages:
        if hasattr(stage, "labelsArray") and hasattr(stage, "getInputCol"):
            found[stage.getInputCol()] = list(stage.labelsArray[0])
    return found


def as_arrays(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ML vector columns by ``array<double>`` columns of the same name."""
    for name in columns:
        frame = frame.withColumn(name, vector_to_array(F.col(name)))
    return frame


def feature_frame(stages: PipelineModel, catalog: DataFrame) -> DataFrame:
    """Catalog rows with index, class, label and the ``features`` vector."""
    return stages.transform(catalog).select(*FEATURE_FRAME_COLUMNS)
