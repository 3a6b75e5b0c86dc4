"""Words and word shingles of whole columns of text, as NumPy arrays.

Spark hands texts to Python in Arrow batches. These functions work on the bytes of many texts
at once, so the cost for each word is a few array operations instead of Python objects. A block
holds about ``BLOCK_BYTES`` of whole texts (one longer text has a block of its own), which
bounds memory however many rows a batch has. Null texts count as empty.

Words are runs of bytes that a boolean table of 256 entries marks. ``NOT_SPACE`` marks all but
ASCII white space (0x20 and 0x09 to 0x0D); ``WORD_BYTES`` marks ASCII letters and digits and all
bytes of other characters. Equal words have equal 64-bit hashes in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_CODES = np.arange(256)
NOT_SPACE = ~((_CODES == 0x20) | ((_CODES >= 0x09) & (_CODES <= 0x0D)))
_UPPER = (_CODES >= ord("A")) & (_CODES <= ord("Z"))
_LOWER = (_CODES >= ord("a")) & (_CODES <= ord("z"))
_DIGIT = (_CODES >= ord("0")) & (_CODES <= ord("9"))
WORD_BYTES = _UPPER | _LOWER | _DIGIT | (_CODES >= 0x80)

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED_VALUES = np.where(_UPPER, _BYTE_VALUES[(_CODES + 32) % 256], _BYTE_VALUES)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x94D049BB133111EB)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class TextBlock:
    """Consecutive texts: their bytes, and where each begins and the last one ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


class RangeHasher:
    """Hashes any ranges of a block's bytes; with ``lower``, A-Z count as a-z."""

    def __init__(self, data: np.ndarray, lower: bool) -> None:
        reach = max(2 * BLOCK_BYTES, 1 << int(len(data)).bit_length())
        values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[data]
        values *= _powers(_BASE, reach)[: len(data)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values, out=self._sums[1:])
        self._back = _powers(pow(_BASE, -1, 2**64), reach)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])


@dataclass
class Words:
    """Words of a block: byte positions, hashes, and the range of words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    hasher: RangeHasher

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_blocks(column: pa.Array | pa.ChunkedArray,
                block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string column in order, as blocks of whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        limit = bounds[row] + block_bytes
        after = max(row + 1, int(np.searchsorted(bounds, limit, "right")) - 1)
        after = min(after, len(column))
        part = bounds[row : after + 1]
        yield TextBlock(row, data[part[0] : part[-1]], part - part[0])
        row = after


def find_words(block: TextBlock, inside: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """All words of a block; with ``lower``, A-Z count as a-z. Words never span two texts."""
    marked = inside[block.data]
    size = len(marked)
    before = np.empty(size, bool)
    after = np.empty(size, bool)
    before[1:] = marked[:-1]
    after[:-1] = marked[1:]
    filled = block.bounds[:-1][np.diff(block.bounds) > 0]
    before[filled] = False
    after[filled - 1] = False
    starts = np.flatnonzero(marked & ~before)
    ends = np.flatnonzero(marked & ~after) + 1
    hasher = RangeHasher(block.data, lower)
    return Words(starts, ends, hasher(starts, ends), np.searchsorted(starts, block.bounds), hasher)


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive hashes; it depends on their order."""
    runs = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for at in range(width):
        runs = mixed((runs + hashes[at : at + len(runs)]) * _STEP)
    return runs


def text_shingles(words: Words, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the hashes of its word shingles in text order.

    A text with fewer words than ``width`` has one shingle, its whole word sequence; a text
    without words has none.
    """
    runs = rolled(words.hashes, width)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            yield runs[start : end - width + 1]
        else:
            yield rolled(words.hashes[start:end], end - start)[: end - start]
