"""SetSketch: compact registers from which the similarity of two sets can be told.

Every register draws an exponential value for each element and keeps the smallest, rounded to a
power of ``BASE``. Two sets agree in a register about as often as their Jaccard similarity says.
Registers of a union are the larger ones of both sets, so sketches of parts can be merged.
"""

from __future__ import annotations

import numpy as np

REGISTERS = 128
BASE = 1.001
_LARGEST = 2**16 - 2
_random = np.random.default_rng(3)
_FACTORS = (_random.integers(0, 2**32, REGISTERS, dtype=np.uint64) | 1).astype(np.uint32)[:, None]
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint64).astype(np.uint32)[:, None]


def sketch(elements: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of 64-bit hashes."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        drawn = _FACTORS * short[at : at + 1024] + _SHIFTS
        np.minimum(smallest, drawn.min(1), out=smallest)
    values = -np.log1p(-(smallest + 0.5) / 2**32)
    steps = np.floor(1 - np.log(values) / np.log(BASE)) + 8_000
    return np.clip(steps, 0, _LARGEST).astype(np.uint16)


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(one, other)


def _differs(share: np.ndarray) -> np.ndarray:
    """Chance that one register is larger, if ``share`` of the union is in that set alone."""
    return -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)


def likely_at_least(one: np.ndarray, other: np.ndarray, size_one: np.ndarray,
                    size_other: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely similarity of each pair of sketches reaches ``similarity``.

    The likelihood of the counts of larger, smaller and equal registers, given both set sizes,
    has one peak; it lies beyond ``similarity`` exactly if the likelihood still rises there.
    """
    larger, smaller = (one > other).sum(1), (one < other).sum(1)
    equal = one.shape[1] - larger - smaller
    share = size_one / (size_one + size_other)
    own = np.maximum(share - (1 - share) * similarity, 1e-9)
    others = np.maximum((1 - share) - share * similarity, 1e-9)
    slope = (equal / np.maximum(1 - _differs(own) - _differs(others), 1e-9)
             - larger * (1 - share) / _differs(own) - smaller * share / _differs(others))
    possible = np.minimum(size_one, size_other) >= similarity * np.maximum(size_one, size_other)
    return possible & (slope >= 0)
