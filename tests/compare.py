"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("show_catalog", "catalog_changes", "show_requests", "score_records", "rating_codes",
          "home_sales")


def normalize(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        rounded = round(value, 6)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(frame) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in frame.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    got, want = Counter(actual), Counter(expected)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, (
        f"{len(actual)} rows against {len(expected)}; missing {missing}; unexpected {extra}")
