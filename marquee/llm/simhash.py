"""SimHash fingerprints of runs of shingles, and search among them by Hamming distance."""

from __future__ import annotations

import numpy as np

from marquee.llm.text_arrays import mixed

BITS = 128
BLOCK_BITS = 8


def running_votes(shingles: np.ndarray) -> np.ndarray:
    """Sums of the bits of all shingles before each place, as 1 or -1.

    The difference of two rows has the votes between them; it is right although 16-bit sums
    wrap around, for runs of up to 32,767 shingles.
    """
    halves = np.stack([shingles, mixed(shingles + np.uint64(1))], 1)
    votes = np.unpackbits(halves.view(np.uint8), axis=1).astype(np.int16) * 2 - 1
    sums = np.zeros((len(shingles) + 1, BITS), np.int16)
    np.cumsum(votes, axis=0, dtype=np.int16, out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of each run from ``starts`` to ``ends``, as blocks of ``BLOCK_BITS`` bits."""
    return np.packbits(sums[ends] - sums[starts] > 0, axis=1)


class HammingBlocks:
    """Finds all of some fingerprints that lie within a radius of a query.

    Of two fingerprints at most ``radius`` bits apart, some block differs in no more than its
    equal share of these bits. An index has, for each block and each value of it, the known
    fingerprints that are so close there. Only those that a query looks up are compared in full.
    """

    def __init__(self, known: np.ndarray, radius: int) -> None:
        self._known, self._radius = known, radius
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint8)[:, None]
        self._index = [np.packbits(np.bitwise_count(values ^ block) <= radius // known.shape[1], axis=1)
                       for block in known.T]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and of known fingerprints, for all pairs within the radius."""
        close = np.zeros((len(queries), self._index[0].shape[1]), np.uint8)
        for close_to, asked in zip(self._index, queries.T):
            close |= close_to[asked]
        query, known = np.nonzero(np.unpackbits(close, axis=1, count=len(self._known)))
        apart = np.bitwise_count(queries[query] ^ self._known[known]).sum(1)
        return query[apart <= self._radius], known[apart <= self._radius]
