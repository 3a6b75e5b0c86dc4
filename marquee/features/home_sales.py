"""Features of home sales for price regression.

Numeric attributes are used as they are; neighborhood and garage type become
indicators. The text ``NA`` is a real code (no garage) and gets its own indicator;
a null garage type is unknown and sets none. With an intercept, a full set of
indicators for a column without nulls is collinear, so such a column leaves out
its last vocabulary value as the reference level; fitted values do not change.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.features.vocabulary import fit_vocabularies, indexer

NUMERIC_FEATURES = ("living_area", "lot_area", "overall_quality", "year_built", "bedrooms")
CODED_FEATURES = ("neighborhood", "garage_type")


def fit_home_features(priced: DataFrame, every_value: bool = False) -> PipelineModel:
    """Vocabularies and encoders learnt on the training rows.

    With ``every_value`` no reference level is left out; penalized fits and those without an
    intercept need that, as leaving one out would change their fitted values.
    """
    vocabularies = fit_vocabularies(priced, list(CODED_FEATURES))
    null_counts = priced.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                               for c in CODED_FEATURES]).first()
    stages = []
    for name in CODED_FEATURES:
        values = vocabularies[name]
        if null_counts[name] == 0 and values and not every_value:
            values = values[:-1]
        stages.append(indexer(values, name, f"{name}_index"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_index" for c in CODED_FEATURES],
                                outputCols=[f"{c}_vec" for c in CODED_FEATURES],
                                dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CODED_FEATURES],
        outputCol="features", handleInvalid="error"))
    return Pipeline(stages=stages).fit(priced)
