"""Directly addressable codes: compact token ids of which any one can be read alone.

An id is split into chunks of eight bits, lowest first. Level 0 holds the first chunk of every
id; a bitmap marks those that continue on the next level, which holds further chunks only for
them. A directory has the number of marks before every ``RANK_STEP`` bits, so the place of an
id's next chunk is found without decoding its neighbours.

A coded sequence is: ``MAGIC``; the numbers of levels and ids as little-endian 64-bit integers;
then for each level its number of chunks (64 bits), chunks, bitmap and directory (64 bits each).
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DACTOK01"
RANK_STEP = 512
_ONES = np.array([bin(code).count("1") for code in range(256)], np.int64)


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids."""
    parts, left = [], ids.astype(np.uint32)
    count = 0
    while count == 0 or len(left):
        more = left > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        marks = np.concatenate([[0], np.cumsum(_ONES[bitmap])])
        parts += [np.int64(len(left)).tobytes(), left.astype(np.uint8).tobytes(), bitmap.tobytes(),
                  marks[:: RANK_STEP // 8].astype("<i8").tobytes()]
        left = left[more] >> np.uint32(8)
        count += 1
    return b"".join([MAGIC, np.array([count, len(ids)], "<i8").tobytes(), *parts])


class CodedIds:
    """Reads ids out of a coded sequence by position."""

    def __init__(self, coded: bytes) -> None:
        if coded[: len(MAGIC)] != MAGIC:
            raise ValueError("not a coded token sequence")
        levels, self.count = np.frombuffer(coded, "<i8", 2, len(MAGIC)).tolist()
        at, self._levels = len(MAGIC) + 16, []
        for _ in range(levels):
            size = int(np.frombuffer(coded, "<i8", 1, at)[0])
            width, ranks = (size + 7) // 8, (size + 7) // 8 // (RANK_STEP // 8) + 1
            chunks = np.frombuffer(coded, np.uint8, size, at + 8)
            bitmap = np.frombuffer(coded, np.uint8, width, at + 8 + size)
            directory = np.frombuffer(coded, "<i8", ranks, at + 8 + size + width)
            self._levels.append((chunks, bitmap, directory))
            at += 8 + size + width + 8 * ranks

    @staticmethod
    def _marks_before(bitmap: np.ndarray, directory: np.ndarray, position: int) -> int:
        step = position // RANK_STEP
        first, whole = step * RANK_STEP // 8, position // 8
        marks = int(directory[step]) + int(_ONES[bitmap[first:whole]].sum())
        return marks + (bin(int(bitmap[whole]) & ((1 << position % 8) - 1)).count("1")
                        if position % 8 else 0)

    def __getitem__(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.count:
            raise IndexError(position)
        return int(self.between(position, position + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, reading only their own chunks."""
        ids = np.zeros(max(0, end - start), np.uint32)
        places = np.arange(len(ids))
        for level, (chunks, bitmap, directory) in enumerate(self._levels):
            if end <= start:
                break
            ids[places] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start // 8 : (end + 7) // 8], bitorder="little")
            places = places[bits[start % 8 : start % 8 + end - start].astype(bool)]
            start = self._marks_before(bitmap, directory, start)
            end = start + len(places)
        return ids
