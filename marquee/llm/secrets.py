"""Find credentials in texts, and link parts that belong together.

Three kinds are plain to see: values assigned to a telling name, access identifiers, and long
hexadecimal strings. A lone string of key length or an endpoint is weak evidence. These are
reported only where they complement an access identifier: spans around each identifier are
scopes, and weak candidates are joined to the scopes that contain them. A key needs an
identifier in its scope; an endpoint needs an identifier and a key.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import read_table

KINDS = ("assign", "access", "hex", "key", "endpoint")
PLAIN_KINDS = KINDS[:3]
SCOPE = 300

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?")
#: Every text with a plain credential matches this.
_PERHAPS = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}"

Span = tuple[int, int, int]


def _inside(scopes: list[Span], candidates: list[Span]) -> list[tuple[Span, Span]]:
    """Pairs of a scope and a candidate that lies in it; both are sorted by start."""
    starts = [start for start, _, _ in candidates]
    return [(scope, candidate) for scope in scopes
            for candidate in candidates[bisect_left(starts, scope[0]) : bisect_left(starts, scope[1])]
            if candidate[1] <= scope[1]]


def find_secrets(text: str) -> list[Span]:
    """Start, end and number in ``KINDS`` of each span, sorted; positions are code points."""
    found = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    access = [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += access + [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    if access:
        scopes = [(start - SCOPE, end + SCOPE, 1) for start, end, _ in access]
        keys = [(m.start(), m.end(), 3) for m in _KEY.finditer(text)]
        linked = _inside(scopes, keys)
        served = sorted({scope for scope, _ in linked})
        ends = [(m.start(), m.end(), 4) for m in _ENDPOINT.finditer(text)]
        found += {key for _, key in linked} | {end for _, end in _inside(served, ends)}
    return sorted(found, key=lambda span: (span[0], span[2]))


def with_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans of each whole text, sorted by start, then kind.

    A span has ``kind``, ``start`` and ``end`` in code points, the end exclusive. A null text
    has none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            perhaps = pc.match_substring_regex(batch["text"].fill_null(""), _PERHAPS)
            spans: list[list[dict]] = [[]] * batch.num_rows
            for row in pc.indices_nonzero(perhaps).to_pylist():
                spans[row] = [{"kind": KINDS[number], "start": start, "end": end}
                              for start, end, number in find_secrets(batch["text"][row].as_py())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(spans, kind)], ["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the credentials in every document."""
    found = with_secrets(read_table(spark, data_dir, "documents"))
    plain = F.filter("secrets", lambda span: span["kind"].isin(*PLAIN_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in PLAIN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
