"""Token ids of many texts, tokenizing each distinct word once.

Tokenizers that drop white space give a text the ids of its words, one after the other. For
these, every worker keeps the ids of words it has met, up to ``KNOWN_WORDS``, in sorted arrays.
Other tokenizers get whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm.text_arrays import TextBlock, find_words, text_blocks

# Spark already runs a task on every core.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

KNOWN_WORDS = 2_000_000
_CODES = np.arange(256)
_LETTERS = ((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z")) & (_CODES < 128)
_MARKS = np.isin(_CODES, list(b".,;:!?*#$%&|"))


class TokenEncoder:
    """Encodes texts without special tokens around them."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._special = [token.content.lower().encode()
                         for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._by_word = self._ids("One, two") == self._ids("One") + self._ids(",") + self._ids("two")
        self._fold = self._ids("One") == self._ids("one")
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts = self._counts = np.zeros(0, np.int64)
        self._store, self._used = np.zeros(1 << 20, np.uint32), 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some texts at a time, in order: all their ids, and the number of each text."""
        for block in text_blocks(texts, 1 << 21):
            yield self._encode_words(block) if self._by_word else self._encode_whole(block)

    def _encode_whole(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        data = block.data.tobytes()
        found = self._tokenizer.encode_batch(
            [data[a:b].decode() for a, b in zip(block.bounds[:-1], block.bounds[1:])],
            add_special_tokens=False)
        counts = np.array([len(one.ids) for one in found], np.int64)
        return np.array([token for one in found for token in one.ids], np.uint32), counts

    def _encode_words(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        data = block.data.tobytes()
        lowered = data.lower()
        exact = any(content in lowered for content in self._special)
        words = find_words(block, lower=self._fold and not exact)
        starts, ends = self._without_marks(block.data, words.starts, words.ends)
        distinct, first, place = np.unique(
            words.hasher(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > KNOWN_WORDS:
            self._forget()
        rows = np.searchsorted(self._hashes, distinct)
        known = np.append(self._hashes, np.uint64(0))[rows] == distinct
        known &= rows < len(self._hashes)
        if not known.all():
            new = first[~known]
            stored, counts = self._learn([data[a:b].decode() for a, b in
                                          zip(starts[new].tolist(), ends[new].tolist())])
            at = rows[~known]
            self._hashes = np.insert(self._hashes, at, distinct[~known])
            self._starts = np.insert(self._starts, at, stored)
            self._counts = np.insert(self._counts, at, counts)
            rows = rows + np.cumsum(~known) - ~known
        rows = rows[place]
        counts = self._counts[rows]
        total = np.concatenate([[0], np.cumsum(counts)])
        ids = self._store[np.arange(total[-1]) + np.repeat(self._starts[rows] - total[:-1], counts)]
        return ids, np.diff(total[np.searchsorted(starts, block.bounds)])

    @staticmethod
    def _without_marks(data: np.ndarray, starts: np.ndarray,
                       ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part words from the punctuation after them, where an ASCII letter comes before it."""
        if not len(starts):
            return starts, ends
        solid = np.maximum.accumulate(np.where(_MARKS[data], 0, np.arange(len(data))))
        cut = solid[ends - 1] + 1
        parted = np.flatnonzero((cut < ends) & (cut > starts) & _LETTERS[data[cut - 1]])
        return (np.insert(starts, parted + 1, cut[parted]), np.insert(ends, parted, cut[parted]))

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Store the ids of new words; returns where those of each begin, and how many it has."""
        plain = np.fromiter(map(str.isalpha, words), bool, len(words))
        joined = self._tokenizer.encode(" ".join([w for w, p in zip(words, plain) if p]),
                                        add_special_tokens=False)
        counts = np.zeros(len(words), np.int64)
        owner = np.array(joined.word_ids, np.int64)
        letters = np.bincount(owner, minlength=plain.sum()) if len(owner) else np.zeros(0, np.int64)
        if len(letters) == plain.sum() and letters.all():
            counts[plain], ids = letters, joined.ids
        else:
            plain[:], ids = False, []
        rest = self._tokenizer.encode_batch(
            [w for w, p in zip(words, plain) if not p], add_special_tokens=False)
        counts[~plain] = [len(one.ids) for one in rest]
        flat = np.array(ids + [token for one in rest for token in one.ids], np.uint32)
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        starts = np.empty(len(words), np.int64)
        starts[order] = self._used + np.cumsum(counts[order]) - counts[order]
        while self._used + len(flat) > len(self._store):
            self._store = np.concatenate([self._store, np.zeros_like(self._store)])
        self._store[self._used : self._used + len(flat)] = flat
        self._used += len(flat)
        return starts, counts


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """The encoder of this worker, which later tasks use again."""
    return TokenEncoder(tokenizer_json)
