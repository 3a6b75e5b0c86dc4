"""Find passages of benchmark items in documents.

Every run of a document's word shingles that is as long as an item gets a SimHash; those within
``RADIUS`` bits of an item's are compared shingle by shingle. Runs that lack the shingles to be
similar to any item are left out before, which loses nothing.

A document holds an item if a run of the item's length has at least ``SIMILARITY`` of its
shingles, each weighted by how often it occurs. A document shorter than the item is one run.
Items are shared with all tasks, about ``ITEM_BYTES`` of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.simhash import HammingBlocks, fingerprints, running_votes
from marquee.llm.tables import read_table
from marquee.llm.text_arrays import find_words, text_blocks, text_shingles

SIMILARITY = 0.75
#: Runs of similarity 0.75 differ in 29 bits of 128 on average, give or take 5.
RADIUS = 47
ITEM_BYTES = 1 << 23
#: Shingles of a text whose votes are held at a time, besides those of one run.
VOTED_SHINGLES = 1 << 16
_FILTER_BITS = 22


class BenchmarkItems:
    """Some benchmark items, ready to be looked for."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        self._items: dict[int, list[tuple[int, dict[int, int]]]] = {}
        prints: dict[int, list[np.ndarray]] = {}
        found = [shingles for block in text_blocks(pa.array(texts, pa.string()))
                 for shingles in text_shingles(find_words(block))]
        for item, shingles in zip(ids, found):
            if not len(shingles):
                continue
            values, counts = np.unique(shingles, return_counts=True)
            size = len(shingles)
            self._items.setdefault(size, []).append(
                (item, dict(zip(values.tolist(), counts.tolist()))))
            prints.setdefault(size, []).append(fingerprints(
                running_votes(shingles), np.array([0]), np.array([size]))[0])
        self._shortest = min(self._items, default=1)
        self._near = {size: HammingBlocks(np.stack(some), RADIUS) for size, some in prints.items()}
        self._shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        self._maybe = np.zeros(1 << _FILTER_BITS, bool)
        self._maybe[self._shingles >> np.uint64(64 - _FILTER_BITS)] = True

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Which shingles occur in an item."""
        found = self._maybe[shingles >> np.uint64(64 - _FILTER_BITS)]
        maybe = np.flatnonzero(found)
        place = np.searchsorted(self._shingles, shingles[maybe])
        found[maybe] = self._shingles[np.minimum(place, len(self._shingles) - 1)] == shingles[maybe]
        return found

    def held_by(self, shingles: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Items in a text: for each the highest similarity, the run's start, and its length."""
        hits = np.concatenate([[0], np.cumsum(self.known(shingles))])
        best: dict[int, tuple[float, int, int]] = {}
        if hits[-1] < SIMILARITY * self._shortest:
            return best
        for size, items in self._items.items():
            length = min(size, len(shingles))
            if hits[-1] < SIMILARITY * size:
                continue
            starts = np.flatnonzero(hits[length:] - hits[: len(hits) - length] >= SIMILARITY * size)
            if not len(starts):
                continue
            at = 0
            while at < len(starts):
                first = starts[at]
                part = starts[at : np.searchsorted(starts, first + VOTED_SHINGLES)][:4096]
                at += len(part)
                sums = running_votes(shingles[first : part[-1] + length])
                queries, near = self._near[size].near(
                    fingerprints(sums, part - first, part - first + length))
                for start, (item, wanted) in zip(part[queries].tolist(), (items[n] for n in near)):
                    values, counts = np.unique(shingles[start : start + length], return_counts=True)
                    shared = sum(min(count, wanted.get(value, 0))
                                 for value, count in zip(values.tolist(), counts.tolist()))
                    if shared >= SIMILARITY * size and shared / size > best.get(item, (0,))[0]:
                        best[item] = (shared / size, start, length)
        return best


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each item (``item_id``, ``text``) that a document's whole text holds.

    ``similarity`` is the share of the item's shingles in the best run, ``first_word`` where it
    starts and ``shingles`` its length. Items and texts that are null or have no words match
    nothing; nor do items without an id. Equal items and repeated documents match on their own.
    """
    named = benchmark.where("item_id is not null").select("item_id", "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    numbered = named.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    context = documents.sparkSession.sparkContext

    def passages(number: int) -> DataFrame:
        rows = numbered.where(F.col("block") == number).orderBy("item_id", "text").collect()
        sent = context.broadcast(([row["item_id"] for row in rows], [row["text"] for row in rows]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = BenchmarkItems(*sent.value)
            for batch in batches:
                keys, found = [], []
                row = 0
                for block in text_blocks(batch["text"]):
                    for shingles in text_shingles(find_words(block)):
                        for item, place in items.held_by(shingles).items():
                            keys.append(row)
                            found.append((item, *place))
                        row += 1
                columns = list(zip(*found)) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(keys, pa.int64())),
                     *(pa.array(column, kind) for column, kind in zip(
                         columns, (pa.int64(), pa.float64(), pa.int64(), pa.int64())))],
                    ["doc_id", "item_id", "similarity", "first_word", "shingles"])

        return documents.select("doc_id", "text").mapInArrow(
            find, "doc_id long, item_id long, similarity double, first_word long, shingles long")

    return reduce(DataFrame.union, map(passages, range(blocks)))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item.

    Rows that share a ``doc_id`` go together if one of them holds an item. Rows without
    ``doc_id`` can't be told apart, and all stay.
    """
    held = benchmark_passages(documents, benchmark).select("doc_id").distinct()
    return documents.join(held, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_passages(read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
