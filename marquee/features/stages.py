"""Rule stages that live in a pipeline and are saved and loaded with it.

Both stages keep their settings in Params, so a saved pipeline reloads them in
another process with the same output. They check their input column when
``transform`` is called, before any job runs: a missing column or a column of the
wrong type raises at once.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from marquee.functions.ratings import KIDS_RATINGS, MOST_VIEWERS_RATINGS

_TYPES: dict[str, DataType] = {"string": StringType(), "double": DoubleType()}

# Class columns carry nominal metadata with three values, so a one-hot encoder
# always sizes them the same, whichever classes the training rows contain.
CLASS_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 3}}


def require_column(dataset: DataFrame, column: str, expected: DataType) -> None:
    """Raise before any job runs when ``column`` is missing or not of type ``expected``."""
    fields = {field.name: field.dataType for field in dataset.schema.fields}
    if column not in fields:
        raise ValueError(f"input column {column!r} is missing; columns are {sorted(fields)}")
    if fields[column] != expected:
        raise TypeError(
            f"input column {column!r} has type {fields[column].simpleString()}, "
            f"expected {expected.simpleString()}")


class ValueSetClassifier(Transformer, HasInputCol, HasOutputCol,
                         DefaultParamsReadable, DefaultParamsWritable):
    """Class 0.0 for values in the first set, 1.0 for the second, 2.0 otherwise.

    The first matching set wins; null and any other value give 2.0, so the output
    is never null. ``valueType`` is ``string`` (sets of codes) or ``double`` (sets of
    index positions) and must match the input column's type.
    """

    firstValues = Param(Params._dummy(), "firstValues", "values of class 0",
                        typeConverter=TypeConverters.toListString)
    secondValues = Param(Params._dummy(), "secondValues", "values of class 1",
                         typeConverter=TypeConverters.toListString)
    valueType = Param(Params._dummy(), "valueType", "type of the input: string or double",
                      typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCol: str = "rating", outputCol: str = "rating_class",
                 firstValues=None, secondValues=None, valueType: str = "string"):
        super().__init__()
        self._setDefault(inputCol="rating", outputCol="rating_class",
                         firstValues=list(KIDS_RATINGS),
                         secondValues=list(MOST_VIEWERS_RATINGS), valueType="string")
        kwargs = self._input_kwargs
        for name in ("firstValues", "secondValues"):
            if kwargs.get(name) is not None:
                kwargs[name] = [_as_text(v) for v in kwargs[name]]
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _values(self, param: Param) -> list:
        values = self.getOrDefault(param)
        if self.getOrDefault(self.valueType) == "double":
            return [float(v) for v in values]
        return list(values)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value_type = self.getOrDefault(self.valueType)
        if value_type not in _TYPES:
            raise ValueError(f"valueType must be one of {sorted(_TYPES)}, got {value_type!r}")
        source = self.getInputCol()
        require_column(dataset, source, _TYPES[value_type])
        value = F.col(source)
        result = (F.when(value.isin(self._values(self.firstValues)), F.lit(0.0))
                  .when(value.isin(self._values(self.secondValues)), F.lit(1.0))
                  .otherwise(F.lit(2.0)))
        return dataset.withColumn(self.getOutputCol(), result.alias(self.getOutputCol(), metadata=CLASS_METADATA))


class BinaryLabel(Transformer, HasInputCol, HasOutputCol,
                  DefaultParamsReadable, DefaultParamsWritable):
    """1.0 when the input equals ``positiveValue``, else 0.0 (null included)."""

    positiveValue = Param(Params._dummy(), "positiveValue", "input value labelled 1.0",
                          typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str = "rating_class", outputCol: str = "label",
                 positiveValue: float = 0.0):
        super().__init__()
        self._setDefault(inputCol="rating_class", outputCol="label", positiveValue=0.0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        source = self.getInputCol()
        require_column(dataset, source, DoubleType())
        positive = self.getOrDefault(self.positiveValue)
        label = F.when(F.col(source) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
        return dataset.withColumn(self.getOutputCol(), label)


def _as_text(value) -> str:
    if isinstance(value, float):
        return repr(value)
    return str(value)
