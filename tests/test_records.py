"""Stored key/field records: decoding, field-wise state, encoding round trip, quarantine."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from marquee.sources.records import decode_records, encode_records
from marquee.sources.tables import RECORDS_DDL

TABLE = "library:eu:scores:v3"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def rec(key, fields, batch=0, minute=0):
    return (key, [{"field": f, "value": v} for f, v in fields], batch, T0 + dt.timedelta(minutes=minute))


# Made-up records for the test: keys of this and of look-alike tables, junk numbers.
RECORDS = [
    rec(f"{TABLE}:7", [("rating", "TV-Y"), ("category", "Kids' TV"), ("prediction", "0.97")]),
    rec(f"{TABLE}:7", [("prediction", "-9.175785295154684E-4")], batch=1, minute=5),
    rec(f"{TABLE}:7", [("category", "Café Cinema")], batch=2, minute=3),
    rec(f"{TABLE}:shadow:7", [("rating", "R"), ("category", "x"), ("prediction", "0.5")]),
    rec(f"{TABLE}sheet:7", [("rating", "R"), ("category", "x"), ("prediction", "0.5")]),
    rec(f"{TABLE}:8", [("rating", "PG"), ("category", "Dramas"), ("prediction", "n/a")]),
    rec(f"{TABLE}:9", [("rating", "G"), ("category", "Westerns")]),
    rec(f"{TABLE}:10", [("rating", "G"), ("category", "Westerns"), ("prediction", "NaN")]),
    rec(f"{TABLE}:11", [("rating", "G"), ("category", "Westerns"), ("prediction", "")]),
    rec(f"{TABLE}:12", [("rating", "G"), ("category", "Westerns"), ("prediction", "0.97x")]),
    rec(f"{TABLE}:13", [("rating", "G"), ("category", "W"), ("prediction", "1e400")]),
    rec(f"{TABLE}:abc", [("rating", "G"), ("category", "W"), ("prediction", "1")]),
]


@pytest.fixture()
def records(spark):
    return spark.createDataFrame(RECORDS, RECORDS_DDL)


def test_decode_keeps_only_the_table_and_parses_strictly(records):
    got = {(r.show_id, r.batch_id): (r.category, r.rating, r.prediction)
           for r in decode_records(records, TABLE).collect()}
    assert set(k[0] for k in got) == {7, 8, 9, 10, 11, 12, 13}
    assert got[(7, 0)] == ("Kids' TV", "TV-Y", 0.97)
    assert got[(7, 1)] == (None, None, -9.175785295154684e-4)
    assert all(got[(i, 0)][2] is None for i in (8, 9, 10, 11, 12, 13))


def test_encoding_round_trips(spark):
    rows = [(1, "Kids' TV", "TV-Y", -9.175785295154684e-4), (2, None, "G", 0.1 + 0.2),
            (3, "Café Cinema", None, None), (4, "a:b", "R", 1e-300)]
    frame = spark.createDataFrame(rows, "show_id BIGINT, category STRING, rating STRING, prediction DOUBLE")
    encoded = encode_records(frame, TABLE)
    fields = {r.record_key: [f.field for f in r.fields] for r in encoded.collect()}
    assert fields[f"{TABLE}:3"] == ["category"]
    back = decode_records(encoded.withColumn("batch_id", F.lit(0)).withColumn(
        "written_at", F.current_timestamp()), TABLE)
    assert sorted((r.show_id, r.category, r.rating, r.prediction) for r in back.collect()) == rows


def test_encoding_rejects_null_keys(spark):
    frame = spark.createDataFrame([(None, "x", "G", 0.5)],
                                  "show_id BIGINT, category STRING, rating STRING, prediction DOUBLE")
    with pytest.raises(Exception):
        encode_records(frame, TABLE).collect()
