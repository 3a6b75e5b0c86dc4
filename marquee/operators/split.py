"""A table split by a hash of its key, so that looking up some keys reads only their parts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

PART = "key_part"
#: Rows for each part. Few keys then open little, and folders stay few.
PART_ROWS = 100_000


class SplitTable:
    """Rows stored under ``path`` in ``parts`` folders, each with the keys of one hash value."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: int,
                 key: str = "show_id"):
        self.spark, self.path, self.parts, self.key = spark, path, parts, key
        self.schema = StructType([*schema.fields, StructField(PART, IntegerType())])

    @classmethod
    def write(cls, rows: DataFrame, path: str, key: str = "show_id",
              part_rows: int = PART_ROWS) -> SplitTable:
        """Store ``rows`` in a new folder, with one part for about every ``part_rows`` of them."""
        table = cls(rows.sparkSession, path, rows.schema,
                    max(1, math.ceil(rows.count() / part_rows)), key)
        rows.withColumn(PART, table._part()).repartition(PART).write.partitionBy(PART).parquet(path)
        return table

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def rows(self) -> DataFrame:
        """All rows."""
        return self._stored().drop(PART)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def of(self, keys: DataFrame) -> DataFrame:
        """The rows of distinct ``keys``, a table with the key column.

        Only the numbers of their parts are collected, and only those parts are read.
        """
        stored = self._stored()
        if self.parts > 1:
            wanted = [row[0] for row in keys.select(self._part()).distinct().collect()]
            stored = stored.where(F.col(PART).isin(wanted))
        return keys.join(stored.drop(PART), self.key)
