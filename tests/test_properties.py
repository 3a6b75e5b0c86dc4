"""Property checks against plain-Python equivalents, many generated rows per Spark job."""

from __future__ import annotations

import hashlib
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.hashing import key_bucket
from marquee.functions.numbers import DECIMAL_TEXT, parse_decimal_text
from marquee.sources.records import decode_records, encode_records

TABLE = "t:with:colons"
SETTINGS = settings(max_examples=5, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(max_size=12))
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))


@SETTINGS
@given(st.lists(st.tuples(text, text, number), min_size=1, max_size=60))
def test_records_round_trip(spark, values):
    rows = [(i, c, r, p) for i, (c, r, p) in enumerate(values)]
    frame = spark.createDataFrame(rows, "show_id BIGINT, category STRING, rating STRING, prediction DOUBLE")
    encoded = encode_records(frame, TABLE).withColumn("batch_id", F.lit(0)).withColumn(
        "written_at", F.current_timestamp())
    back = decode_records(encoded, TABLE).select("show_id", "category", "rating", "prediction")
    assert sorted(map(tuple, back.collect())) == rows


def python_parse(value):
    if value is None or not re.fullmatch(DECIMAL_TEXT.removesuffix(r"\z").strip("^$"), value):
        return None
    parsed = float(value)
    return parsed if math.isfinite(parsed) else None


numeric_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.from_regex(r"[+-]?[0-9]{0,4}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,4})?", fullmatch=True),
    st.text(alphabet="0123456789.eE+-x nNaI", max_size=8))


@SETTINGS
@given(st.lists(st.one_of(st.none(), numeric_text), min_size=1, max_size=80))
def test_number_parsing_matches_python(spark, values):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = {r.i: r.p for r in frame.select("i", parse_decimal_text(F.col("v")).alias("p")).collect()}
    assert got == {i: python_parse(v) for i, v in enumerate(values)}


@SETTINGS
@given(st.lists(st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1), min_size=1, max_size=80))
def test_key_bucket_matches_md5(spark, keys):
    frame = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = [r.b for r in frame.select(key_bucket(F.col("k")).alias("b")).collect()]
    assert got == [int(hashlib.md5(str(k).encode()).hexdigest()[:8], 16) % 100 for k in keys]


def test_random_split_is_about_eighty_percent_and_repeatable(spark):
    from marquee.functions.hashing import random_split_label

    frame = spark.range(0, 20000, numPartitions=4)
    first = frame.withColumn("split", random_split_label(seed=4711))
    counts = dict(first.groupBy("split").count().collect())
    assert abs(counts["train"] / 20000 - 0.8) < 0.02
    again = frame.withColumn("split", random_split_label(seed=4711))
    assert first.exceptAll(again).count() == 0
