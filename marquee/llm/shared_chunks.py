"""Encode and decode texts with a BPE tokenizer, encoding passages that texts share only once.

A text is cut wherever a rolling hash of its last ``HASHED_BYTES`` bytes has ``CUT_BITS`` zero
bits. Cuts thus follow the content: a passage is cut alike in every text, wherever it stands. The
ids of each chunk are kept, and used again for later texts and tasks of the same worker. Those of
new chunks come from a ``TokenEncoder``.

Ids close to a cut can't be taken from the chunks, since the tokenizer would have seen a word or
more across it. So the text around each cut is encoded again, from the last place before it to
the first one after it where both sides agree: a single space between two letters. No id depends
on text beyond such a place. Where a text has none, whole stretches between cuts, or the whole
text, are encoded together. Results always equal those of the tokenizer on the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from marquee.llm.columns import with_text_columns
from marquee.llm.tables import read_table
from marquee.llm.text_arrays import BLOCK_BYTES, RangeHasher, TextBlock, text_blocks
from marquee.llm.token_encoder import TokenEncoder

TOKENIZER_FILE = "word_bpe_49k.json"
HASHED_BYTES = 32
CUT_BITS = 8
#: Bytes of text whose ids a worker keeps before it starts anew.
KEPT_BYTES = 1 << 25
DECODED_ROWS = 500
_CODES = np.arange(256)
_LETTERS = ((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z")) & (_CODES < 128)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places after which the rolling hash calls for a cut."""
    found = []
    for at in range(0, len(data), BLOCK_BYTES):
        part = data[max(0, at - HASHED_BYTES) : at + BLOCK_BYTES]
        ends = np.arange(HASHED_BYTES, len(part))
        hashes = RangeHasher(part, lower=False)(ends - HASHED_BYTES, ends)
        found.append(max(0, at - HASHED_BYTES) + ends[hashes >> np.uint64(64 - CUT_BITS) == 0])
    return np.concatenate(found)


class ChunkEncoder:
    """Encodes texts by their chunks, without special tokens around them."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = load_tokenizer(tokenizer_json)
        self._encoder = TokenEncoder(self._tokenizer.to_str())
        self._parts = self._parts_at_spaces()
        self._known: dict[bytes, np.ndarray] = {}
        self._kept = 0

    def _parts_at_spaces(self) -> bool:
        """Whether the tokenizer never looks beyond a space between two letters."""
        if any(any(map(str.isspace, token.content))
               for token in self._tokenizer.get_added_tokens_decoder().values()):
            return False
        parts = ["One", " two", " three, four", " Five"]
        whole, *ids = (one.ids for one in self._tokenizer.encode_batch(
            ["".join(parts), *parts], add_special_tokens=False))
        return whole == sum(ids, [])

    def _bounds(self, block: TextBlock) -> np.ndarray:
        """Places where the texts of a block are parted, the ends of texts included."""
        data = block.data
        if not self._parts or len(data) <= HASHED_BYTES:
            return block.bounds
        cuts = _cuts(data)
        letter = _LETTERS[data]
        follows = letter.copy()
        follows[block.bounds[:-1][np.diff(block.bounds) > 0]] = False
        agreed = 1 + np.flatnonzero((data[1:-1] == 0x20) & letter[:-2] & follows[2:])
        agreed = np.union1d(agreed, block.bounds)
        after = np.searchsorted(agreed, cuts)
        before = np.searchsorted(agreed, cuts, "right") - 1
        return np.union1d(agreed[np.concatenate([before, after])], block.bounds)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; none for null and empty texts."""
        found, counts = [np.zeros(0, np.uint32)], []
        for block in text_blocks(texts):
            bounds, data = self._bounds(block), block.data.tobytes()
            pieces = [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            self._learn(pieces)
            ids = [self._known[piece] for piece in pieces]
            ends = np.concatenate([[0], np.cumsum([len(part) for part in ids])]).astype(np.int64)
            counts.append(np.diff(ends[np.searchsorted(bounds, block.bounds)]))
            found += ids
        starts = np.concatenate([[0], *counts]).cumsum()
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                        pa.array(np.concatenate(found).astype(np.int32)))

    def _learn(self, pieces: list[bytes]) -> None:
        if self._kept > KEPT_BYTES:
            self._known, self._kept = {}, 0
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self._known]
        at = 0
        for ids, counts in self._encoder.encode(pa.array(new, pa.binary()).cast(pa.string())):
            for count, start in zip(counts.tolist(), (np.cumsum(counts) - counts).tolist()):
                self._known[new[at]] = ids[start : start + count]
                self._kept += len(new[at])
                at += 1


    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids, special tokens written out; null counts as no ids."""
        texts = []
        for at in range(0, len(ids), DECODED_ROWS):
            part = ids.slice(at, DECODED_ROWS)
            flat, ends = part.flatten().to_numpy().tolist(), np.cumsum(
                pc.fill_null(pc.list_value_length(part), 0).to_numpy()).tolist()
            texts.append(pa.array(self._tokenizer.decode_batch(
                [flat[a:b] for a, b in zip([0, *ends], ends)], skip_special_tokens=False), pa.string()))
        return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of this worker, which later tasks use again."""
    return ChunkEncoder(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """A file of the tokenizers library, by default ``TOKENIZER_FILE`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as source:
        return source.read()


def encode_texts(documents: DataFrame, tokenizer_json: str, decode: bool = False) -> DataFrame:
    """``documents`` with the column ``ids``, the token ids of each whole ``text``.

    With ``decode``, ``decoded`` has the text that these ids stand for. Null texts have no ids.
    Columns of these names that were there before are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder = _encoder(sent.value)
        ids = encoder.encode(texts)
        return [ids, encoder.decode(ids)] if decode else [ids]

    added = {"ids": ArrayType(IntegerType())} | ({"decoded": StringType()} if decode else {})
    return with_text_columns(documents, added, encode)


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that its ``ids`` stand for.

    Null counts as no ids. A column ``decoded`` that was there before is replaced.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoded = encoded.drop("decoded")
    at = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _encoder(sent.value).decode(batch.column(at))],
                [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields,
                                               StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of their decoded text."""
    tokenizer_json = read_tokenizer()
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encode_texts(documents, tokenizer_json, decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
