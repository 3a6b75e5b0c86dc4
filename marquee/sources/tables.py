"""Declared-schema reads of the service's tables.

Schemas are supplied by the reader as DDL and never inferred. Declaring only the
columns a job needs lets the Parquet scan read just those columns.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

# The keyed catalog as the scoring job reads it.
CATALOG_DDL = "show_id BIGINT, category STRING, rating STRING"
# The request stream carries show ids only.
REQUEST_STREAM_DDL = "show_id BIGINT"
# Stored scores, in the order they are read back.
SCORES_DDL = "show_id BIGINT, rating STRING, category STRING, prediction DOUBLE"

FULL_CATALOG_DDL = (
    "show_id BIGINT, kind STRING, title STRING, category STRING, rating STRING, "
    "listed_in ARRAY<STRING>, country STRING, release_year INT, duration STRING, "
    "date_added TIMESTAMP, description STRING, updated_at TIMESTAMP"
)
CHANGES_DDL = (
    "change_id BIGINT, show_id BIGINT, op STRING, category STRING, rating STRING, "
    "changed_at TIMESTAMP, ingested_at TIMESTAMP"
)
REQUESTS_DDL = (
    "request_id BIGINT, entry_id STRING, show_id BIGINT, requested_at TIMESTAMP, "
    "received_at TIMESTAMP, client STRING"
)
RECORDS_DDL = (
    "record_key STRING, fields ARRAY<STRUCT<field: STRING, value: STRING>>, "
    "batch_id BIGINT, written_at TIMESTAMP"
)
RATING_CODES_DDL = "rating STRING, board STRING, min_age INT, meaning STRING"
HOME_SALES_DDL = (
    "sale_id BIGINT, neighborhood STRING, zoning STRING, lot_area BIGINT, "
    "lot_frontage BIGINT, living_area BIGINT, overall_quality BIGINT, year_built BIGINT, "
    "year_sold BIGINT, bedrooms BIGINT, garage_type STRING, pool_quality STRING, "
    "alley STRING, sale_condition STRING, sale_price DOUBLE"
)

TABLE_DDLS = {
    "show_catalog": FULL_CATALOG_DDL,
    "catalog_changes": CHANGES_DDL,
    "show_requests": REQUESTS_DDL,
    "score_records": RECORDS_DDL,
    "rating_codes": RATING_CODES_DDL,
    "home_sales": HOME_SALES_DDL,
}


def table_path(data_dir: str, name: str, suffix: str = "parquet") -> str:
    """Location of table ``name`` under ``data_dir``: one file or folder."""
    return f"{data_dir.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, data_dir: str, name: str,
               ddl: str | None = None, source_format: str = "parquet") -> DataFrame:
    """Read table ``name`` with a declared schema (its full one unless ``ddl`` is given).

    The files, named after the table and ``source_format``, can be in any format that Spark reads.
    """
    schema = ddl or TABLE_DDLS[name]
    return spark.read.schema(schema).format(source_format).load(
        table_path(data_dir, name, source_format))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none when it does not exist).

    They come over from the JVM as one text, since a call for each takes long in large folders.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    found = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    children = spark.sparkContext._gateway.new_array(spark._jvm.java.lang.Object, len(found))
    spark._jvm.java.lang.System.arraycopy(found, 0, children, 0, len(found))
    joined = spark._jvm.org.apache.commons.lang3.StringUtils.join(children, "\0")
    return [child.rpartition("/")[2] for child in joined.split("\0") if child]


def created_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file at ``path``; false if there is one already."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where a file stream of table ``name`` reads: the table's own folder when it is one,
    else ``data_dir`` filtered to the table's single file."""
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return path, None
    return data_dir.rstrip("/"), path.rsplit("/", 1)[1]
