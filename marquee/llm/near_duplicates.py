"""Documents that share most of their word shingles, linked into groups.

Sketches of the shingle sets (see ``set_sketch``) find pairs that may be similar; full sets
decide. Texts with equal sets count as one from the start, so exact copies cost nothing more.

1. Each text gets its shingle set's size, hash and sketch.
2. Sketches that agree in a whole band of registers meet. Where the likelihood of both sketches
   allows a similar pair, the texts go to the same cluster.
3. Within clusters, full shingle sets are compared, and similar texts linked.

Large bands and clusters are compared in pieces (see ``groups``). A pair of similarity 0.75
misses every band with a chance of 5 in a million, and less if it is more similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bit_filter import perhaps_in
from marquee.llm.columns import unused
from marquee.llm.groups import (block_count, connected_within, lowest_connected, whole_cells)
from marquee.llm.set_sketch import REGISTERS, likely_at_least, sketch
from marquee.llm.storage import stored
from marquee.llm.tables import read_table
from marquee.llm.text_arrays import find_words, text_blocks, text_shingles

SIMILARITY_PERCENT = 75
BAND_REGISTERS = 4
#: Sketches estimate with an error of about 0.04; this leaves four times that below the limit.
LEAST_ESTIMATE = 0.58
BAND_BLOCK = 256
CLUSTER_BLOCK = 512
CLUSTER_SHINGLES = 2_000_000
_PAIRS_AT_ONCE = 1 << 15


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(texts):
        for shingles in text_shingles(find_words(block)):
            yield np.unique(shingles)


def _set_hash(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def shingle_sketches(documents: DataFrame) -> DataFrame:
    """Size, hash and sketch of the shingle set of each document's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, hashes, sketches = [], [], []
            for shingles in _shingle_sets(batch["text"]):
                sizes.append(len(shingles))
                hashes.append(_set_hash(shingles) if len(shingles) else None)
                sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_hash": pa.array(hashes, pa.int64()),
                "registers": pa.array(sketches, pa.binary())})

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, set_hash long, registers binary")


def _pairs(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of the same cell, some at a time."""
    sizes = np.diff(bounds)
    before = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    start, total = 0, np.concatenate([[0], np.cumsum(before)])
    while start < len(before):
        end = max(start + 1, int(np.searchsorted(total, total[start] + _PAIRS_AT_ONCE, "right")) - 1)
        part = before[start:end]
        right = np.repeat(np.arange(start, end), part)
        left = np.arange(len(right)) - np.repeat(total[start:end] - total[start], part)
        yield left + np.repeat(np.arange(start, end) - part, part), right
        start = end


def _links(nodes: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each node that hangs together with a lower row, with that row's node."""
    none = [np.zeros(0, np.int64)]
    lowest = lowest_connected(len(nodes), np.concatenate(none + left), np.concatenate(none + right))
    tied = np.flatnonzero((lowest != np.arange(len(nodes))) & (nodes[lowest] != nodes))
    return pa.RecordBatch.from_pydict({"a": nodes[tied], "b": nodes[lowest[tied]]})


def _link_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the rows of a band's cell whose sketches may belong to similar sets."""
    for table, bounds in whole_cells(batches, "band"):
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16)
        registers = registers.reshape(-1, REGISTERS)
        sizes = table["n_shingles"].to_numpy()
        lefts, rights = [], []
        for left, right in _pairs(bounds):
            likely = likely_at_least(registers[left], registers[right], sizes[left],
                                     sizes[right], LEAST_ESTIMATE)
            lefts.append(left[likely])
            rights.append(right[likely])
        yield _links(table["set_hash"].to_numpy(), lefts, rights)


def _shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Number of elements that every two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[place] > 1
    number = np.cumsum(counts > 1) - 1
    owner, place = owner[shared], number[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, columns):
        a, b = np.searchsorted(place, [first, first + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], place[a:b] - first] = 1
        total += has @ has.T
    return total


def _link_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the texts of a cluster's cell whose full shingle sets are similar.

    Another text under the same ``doc_id`` may have come along; its set is taken as empty.
    """
    for table, bounds in whole_cells(batches, "cluster", 256):
        nodes = table["set_hash"].to_numpy()
        sets = [found if len(found) and _set_hash(found) == node else found[:0]
                for found, node in zip(_shingle_sets(table["text"]), nodes.tolist())]
        lefts, rights = [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start < 2:
                continue
            shared = _shared_counts(sets[start:end]).astype(np.int64)
            sizes = np.array([len(s) for s in sets[start:end]])
            union = sizes[:, None] + sizes - shared
            similar = (shared > 0) & (100 * shared >= SIMILARITY_PERCENT * union)
            left, right = np.nonzero(np.triu(similar, 1))
            lefts.append(left + start)
            rights.append(right + start)
        yield _links(nodes, lefts, rights)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_hash``.

    ``component_id`` is the smallest ``doc_id`` that links lead to; ``kept`` marks that document.
    Documents without words, null texts included, link with nothing. Nor do those without
    ``doc_id``; their component is null and they are kept. Rows that repeat a ``doc_id`` are
    judged by their own texts.
    """
    sketches = stored(shingle_sketches(documents), "sketches")
    classes = sketches.where("set_hash is not null and doc_id is not null")
    classes = stored(classes.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("registers").alias("registers")), "classes")
    width = 2 * BAND_REGISTERS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
        lambda at: F.xxhash64(at, F.substring("registers", at * width + 1, F.lit(width))))
    clusters = connected_within(
        classes.select("set_hash", F.explode(bands).alias("band")), "band", "set_hash",
        block_count(BAND_BLOCK), classes.drop("doc_id"), _link_likely, BAND_BLOCK)
    clusters = clusters.union(clusters.select("lowest", "lowest").distinct()).toDF(
        "set_hash", "cluster")

    members = stored(clusters.join(classes.drop("registers"), "set_hash"), "clusters")
    texts = perhaps_in(documents.select("doc_id", "text"), members).join(
        members.select("set_hash", "doc_id"), "doc_id")
    similar = connected_within(
        members.select("cluster", "set_hash", "n_shingles"), "cluster", "set_hash",
        block_count(CLUSTER_BLOCK, F.col("n_shingles"), CLUSTER_SHINGLES), texts.drop("doc_id"),
        _link_similar, CLUSTER_BLOCK)

    labels = classes.select("set_hash", "doc_id").join(
        similar.toDF("set_hash", "lowest"), "set_hash", "left").select(
        "set_hash", "doc_id", F.coalesce("lowest", "set_hash").alias("lowest"))
    smallest = labels.groupBy("lowest").agg(F.min("doc_id").alias("component_id"))
    labels = labels.join(smallest, "lowest").select("set_hash", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.drop("registers").join(labels, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"), "text_hash")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` and its text, one stays. Rows without ``doc_id`` all stay.
    """
    text_hash = unused(documents, "text_hash")
    kept = near_duplicate_groups(documents).where("kept").select(
        "doc_id", F.col("text_hash").alias(text_hash))
    marked = documents.withColumn(text_hash, F.xxhash64("text"))
    chosen = marked.join(kept, ["doc_id", text_hash], "left_semi").dropDuplicates(
        ["doc_id", text_hash])
    return chosen.select(documents.columns).union(documents.where("doc_id is null"))


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("text_hash")
