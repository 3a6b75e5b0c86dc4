"""Token ids of a collection in files from which any token can be read alone.

Documents are sorted by key over all tasks. Each task tokenizes its range, writes files of about
``FILE_TOKENS`` ids (see ``token_codes``), and lists where each document lies. The list, a table
in the same folder, is the index of the collection.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import file_system, stored, write_new_file
from marquee.llm.tables import read_table
from marquee.llm.token_codes import CodedIds, encode_ids
from marquee.llm.token_encoder import shared_encoder
from marquee.session import run_folder

FILE_TOKENS = 4_000_000
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def write_token_files(documents: DataFrame, tokenizer_json: str, folder: str,
                      end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole texts into files in ``folder``; returns the index, one row per document.

    Each document ends with ``end_id``; a null text has only that. Documents are in ascending
    order of ``doc_id``, null first, then of text. ``task`` and ``number`` give the order of
    files, ``first`` and ``n_tokens`` a document's place in its ``file``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = shared_encoder(sent.value), TaskContext.get().partitionId()
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            counts = np.concatenate([part[2] for part in waiting])
            name = write_new_file(folder, ".ids", encode_ids(np.concatenate([p[1] for p in waiting])))
            return pa.RecordBatch.from_pydict({
                "task": np.full(len(counts), task, np.int32),
                "number": np.full(len(counts), number, np.int32),
                "file": pa.array([name] * len(counts)),
                "doc_id": pa.concat_arrays([part[0] for part in waiting]),
                "first": np.cumsum(counts) - counts, "n_tokens": counts})

        for batch in batches:
            row = 0
            for ids, counts in encoder.encode(batch["text"]):
                ended = np.insert(ids, np.cumsum(counts), end_id)
                waiting.append((batch["doc_id"].slice(row, len(counts)), ended, counts + 1))
                row += len(counts)
                size += len(ended)
                if size >= FILE_TOKENS:
                    yield flush()
                    waiting, size, number = [], 0, number + 1
        if waiting:
            yield flush()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id")
    index = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write, "task int, number int, file string, doc_id long, first long, n_tokens long")
    return stored(index, "token-index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read every document's ids back from its file: the index with a column ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        opened, ids = None, None
        for batch in batches:
            sums = []
            for name, first, count in zip(batch["file"].to_pylist(), batch["first"].to_pylist(),
                                          batch["n_tokens"].to_pylist()):
                if name != opened:
                    with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                        opened, ids = name, CodedIds(source.read())
                sums.append(zlib.crc32(ids.between(first, first + count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])

    fields = ", ".join(f"{name} {kind}" for name, kind in index.dtypes)
    return index.mapInArrow(read, f"{fields}, ids_crc32 long")


def tokenized(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the documents' tokens and read them back: place, length and checksum of each.

    ``tokenizer`` is a file of the tokenizers library, by default ``TOKENIZER_FILE`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as source:
        tokenizer_json = source.read()
    folder = run_folder(documents.sparkSession, "tokens")
    index = write_token_files(documents, tokenizer_json, folder)
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("task", "number").agg(F.sum("n_tokens").alias("tokens")).select(
        "task", "number", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("file_start"))
    return read_token_files(index, folder).join(files, ["task", "number"]).select(
        "doc_id", (F.col("file_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents, written, read back and summed up."""
    return tokenized(read_table(spark, data_dir, "documents"))
