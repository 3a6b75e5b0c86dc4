"""Profiles: null and distinct counts, value counts, numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def crosstab_counts(frame: DataFrame, columns: Sequence[str], count_name: str) -> DataFrame:
    """Rows per occurring combination of ``columns``, nulls as their own values."""
    return frame.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))


def _comparable(frame: DataFrame, name: str):
    kind = frame.schema[name].dataType
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(F.col(name))
    return F.col(name)


def profile_columns(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, n_rows, n_nulls, n_distinct`` for each column, in one pass.

    Distinct counts are exact and compare values as stored; lists compare element
    by element in order.
    """
    names = list(columns or frame.columns)
    aggregates = [F.count(F.lit(1)).alias("n_rows")]
    for position, name in enumerate(names):
        aggregates.append(F.count(F.col(name)).alias(f"c{position}"))
        aggregates.append(F.count_distinct(_comparable(frame, name)).alias(f"d{position}"))
    totals = frame.agg(*aggregates)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("n_rows").alias("n_rows"),
                 (F.col("n_rows") - F.col(f"c{position}")).alias("n_nulls"),
                 F.col(f"d{position}").alias("n_distinct"))
        for position, name in enumerate(names)
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def value_counts(frame: DataFrame, columns: Sequence[str], count_name: str = "n") -> DataFrame:
    """``column_name, code, <count_name>``: rows per value of each column, null as a value."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("code"))
        for name in columns
    ]))
    return (frame.select(pairs.alias("p")).select("p.*")
            .groupBy("column_name", "code").agg(F.count(F.lit(1)).alias(count_name)))


def numeric_summary(frame: DataFrame, columns: Sequence[str],
                    relative_error: float = 0.001) -> DataFrame:
    """Per column: non-null count, exact mean, sample stddev, min, max and approximate
    quartiles (observed values), nulls left out; one pass over the rows."""
    accuracy = int(round(1.0 / relative_error))
    aggregates = []
    for position, name in enumerate(columns):
        value = F.col(name).cast("double")
        aggregates += [
            F.count(value).alias(f"n{position}"),
            F.avg(value).alias(f"mean{position}"),
            F.stddev_samp(value).alias(f"sd{position}"),
            F.min(value).alias(f"min{position}"),
            F.max(value).alias(f"max{position}"),
            F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias(f"q{position}"),
        ]
    totals = frame.agg(*aggregates)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"),
                 F.col(f"mean{i}").alias("mean"),
                 F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                 F.col(f"min{i}").alias("min"),
                 F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                 F.col(f"q{i}")[2].alias("p75"), F.col(f"max{i}").alias("max"))
        for i, name in enumerate(columns)
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.*")
