"""One digest for a whole collection, and proofs that single documents belong to it.

Digests are SHA-256 in lower-case hexadecimal. The documents of a language are the leaves of a
tree, in ascending order of ``doc_id``. While more than one node remains, every ``FANOUT``
neighbours get a parent, the digest of their digests; the last run may be shorter. The trees'
roots, ordered by language with null first, are the leaves of one more tree, whose root stands
for the collection.

The manifest stores, for each digest, those of its children. To prove a leaf, a request goes down
from the root: the digits of the leaf's rank choose a child on each level, and the others are
collected. Read backwards, they are all that is needed to get from the leaf to the root.

Trees are built and descended in segments of ``HEIGHT`` levels, so no task ever holds more than
``FANOUT ** HEIGHT`` leaves of a tree, and each leaf is shuffled only twice, however deep its
tree is. Leaves of a segment share the path above it, which is followed once.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored

FANOUT = 2
HEIGHT = 10
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SEGMENT_DDL = ("tree string, rank long, size long, digest string, height int, "
                "children map<string, array<string>>")
_PROOF_DDL = "proof array<struct<before: string, after: string>>"


def _field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read the same."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def document_digest(**changed: Column) -> Column:
    """The digest of a document's fields; ``changed`` puts other values in their place."""
    return F.sha2(F.concat(*[_field(changed.get(name, F.col(name))) for name in DOCUMENT_FIELDS]),
                  256)


def _digest(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``rank`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over all tasks and stored; only the number of rows that each task has of
    each tree is summed up to find where its ranks begin.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(
        F.min("place").alias("first"), F.count("*").alias("rows")).select(
        "tree", "part", F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return placed.join(parts, ["tree", "part"]).withColumn(
        "rank", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _folded(key: tuple[pa.Scalar, ...], nodes: pa.Table, levels: int) -> pa.Table:
    """The top of one segment of so many levels, and the children of every digest in it."""
    level = nodes.sort_by("rank")["digest"].to_pylist()
    size, height, children = nodes["size"][0].as_py(), 0, {}
    while len(level) > 1 or (size > FANOUT ** levels and height < levels):
        runs = [level[at : at + FANOUT] for at in range(0, len(level), FANOUT)]
        level = [_digest(run) for run in runs]
        children.update(zip(level, runs))
        height += 1
    return pa.table({
        "tree": [key[0].as_py()], "rank": [key[1].as_py()], "size": [-(-size // FANOUT ** levels)],
        "digest": level, "height": pa.array([height], pa.int32()),
        "children": pa.array([list(children.items())], pa.map_(pa.string(), pa.list_(pa.string())))})


def _built(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Segments of all trees, the lowest first; the last table has one row per tree."""
    levels = []
    while not levels or levels[-1].where("size > 1").limit(1).count():
        nodes = (levels or [nodes])[-1]
        segment = F.floor(F.col("rank") / FANOUT ** height)
        levels.append(stored(
            nodes.select("tree", "rank", "size", "digest").groupBy("tree", segment.alias("segment"))
            .applyInArrow(lambda key, rows: _folded(key, rows, height), _SEGMENT_DDL), "manifest"))
    return levels


def _path(children: dict[str, list[str]], top: str, height: int,
          rank: int) -> list[tuple[str, str]]:
    """What lies beside the way from a segment's top to one of its leaves, lowest level first."""
    steps, node = [], top
    for level in reversed(range(height)):
        digit = rank // FANOUT ** level % FANOUT
        run = children[node]
        steps.append(("".join(run[:digit]), "".join(run[digit + 1:])))
        node = run[digit]
    return steps[::-1]


def _descended(requests: pa.Table, segments: pa.Table, height: int) -> pa.Table:
    """Requests for leaves of one segment, with their ``proof`` up to the root."""
    steps, ends = [], [0]
    for segment in segments.to_pylist()[:1]:
        children = dict(segment["children"])
        above = [(step["before"], step["after"]) for step in segment["proof"]]
        for rank in requests["rank"].to_pylist():
            steps += _path(children, segment["digest"], segment["height"],
                           rank % FANOUT ** height) + above
            ends.append(len(steps))
    before, after = ([step[side] for step in steps] for side in (0, 1))
    pairs = pa.StructArray.from_arrays(
        [pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return requests.slice(0, len(ends) - 1).append_column(
        "proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))


def _proved(levels: list[DataFrame], above: DataFrame, requests: DataFrame,
            height: int) -> DataFrame:
    """Go down from the trees' roots, whose way up is ``above``, to the requested leaves."""
    for at in reversed(range(len(levels))):
        wanted = levels[at - 1].select("tree", "rank") if at else requests
        segments = levels[at].join(above.select("tree", "rank", "proof"), ["tree", "rank"])
        keys = ["tree", F.floor(F.col("rank") / FANOUT ** height).alias("segment")]
        fields = ", ".join(f"`{name}` {kind}" for name, kind in wanted.dtypes)
        above = wanted.groupBy(*keys).cogroup(
            segments.groupBy("tree", F.col("rank").alias("segment"))).applyInArrow(
            lambda asked, found: _descended(asked, found, height), f"{fields}, {_PROOF_DDL}")
    return above


@dataclass
class Manifest:
    """A stored manifest: its leaves, the segments of all trees, and the root.

    ``root`` is null for a collection without documents.
    """

    leaves: DataFrame
    segments: list[DataFrame]
    tops: DataFrame
    top_segments: list[DataFrame]
    root: str | None
    height: int

    def prove(self, requests: DataFrame | None = None) -> DataFrame:
        """Requested leaves with ``subroot``, ``root`` and ``proof``.

        ``requests`` are rows of ``leaves``, by default all. A proof has a step for each level,
        the lowest first: the digests that lie before and after the node there.
        """
        top = self.top_segments[-1].select("tree", "rank", F.array().cast(
            "array<struct<before: string, after: string>>").alias("proof"))
        subroots = _proved(self.top_segments, top, self.tops, self.height).select(
            F.col("of").alias("tree"), F.lit(0).cast("long").alias("rank"), "proof")
        proved = _proved(self.segments, subroots, self.leaves if requests is None else requests,
                         self.height)
        return proved.join(self.tops.select(F.col("of").alias("tree"), F.col(
            "digest").alias("subroot")), "tree").withColumn("root", F.lit(self.root))


def write_manifest(documents: DataFrame, *kept: str, height: int = HEIGHT) -> Manifest:
    """Build the manifest of documents that have their ``document_digest`` in ``digest``.

    Its ``leaves`` have ``doc_id``, ``digest`` and the columns ``kept``. Null values take part as
    such: documents without a language have a tree of their own, and those without ``doc_id``
    come first. Repeated rows are leaves of their own.
    """
    leaves = _numbered(documents.select(
        _field(F.col("lang")).alias("tree"), "lang", "doc_id", "digest", *kept), "doc_id", "digest")
    segments = _built(leaves, height)
    languages = leaves.where("rank = 0").select("tree", "lang")
    tops = _numbered(segments[-1].join(languages, "tree").select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), "lang", "digest"), "lang")
    top_segments = _built(tops, height)
    root = top_segments[-1].first()
    return Manifest(leaves.drop("lang", "size"), segments, tops.drop("lang", "size"), top_segments,
                    root["digest"] if root else None, height)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests in a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
