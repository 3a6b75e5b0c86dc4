"""Text classifier over averaged hashed word and character n-gram embeddings.

Every word, pair of neighbouring words and run of characters inside a word is hashed to one of
``BUCKETS`` learned vectors. A text is the average of its vectors; a linear layer with softmax
turns the average into class probabilities. Both are learned together by stochastic gradient
descent. For scoring, each vector is multiplied by the linear layer once, beforehand, which
gives the same probabilities with one small table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from marquee.llm.text_arrays import (NOT_SPACE, TextBlock, find_words, mixed, rolled,
                                     text_blocks)

BUCKETS = 1 << 17
DIMENSIONS = 12
GRAM_SIZES = (3, 4)
#: Empty features that each average includes, so that a few words can't decide alone.
PRIOR_FEATURES = 16
_GRAM_VALUES = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint64).astype(np.uint32)
_GRAM_STEP = np.uint32(0x85EBCA6B)
_SAME_WORD_TWICE = 0


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 17)).astype(np.int64)


def features(block: TextBlock, lower: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of a block: bucket of each feature, and the range of each text.

    Words come first, then pairs of words (a word said twice has a bucket of its own), then
    runs of characters that lie in one word, the white space before or after it included.
    """
    words = find_words(block, lower=lower)
    yield _buckets(words.hashes), words.bounds
    pairs = _buckets(rolled(words.hashes, 2))
    pairs[words.hashes[1:] == words.hashes[:-1]] = _SAME_WORD_TWICE
    inside = np.ones(len(pairs) + 1, bool)
    inside[words.bounds[1:][words.counts > 0] - 1] = False
    kept = np.flatnonzero(inside[:-1])
    yield pairs[kept], np.searchsorted(kept, words.bounds)
    data = np.where(NOT_SPACE[block.data], block.data, np.uint8(0x20))
    if lower:
        data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
    values, solid = _GRAM_VALUES[data], data != 0x20
    grams = values
    whole = np.ones(len(data), bool)
    for size in range(2, max(GRAM_SIZES) + 1):
        count = max(0, len(data) - size + 1)
        grams = grams[:count] * _GRAM_STEP + values[size - 1 : size - 1 + count]
        whole = whole[:count]
        if size > 2:
            whole = whole & solid[size - 2 : size - 2 + count]
        if size in GRAM_SIZES:
            inner = whole.copy()
            for back in range(1, size):
                ends = block.bounds[1:] - back
                inner[ends[(ends >= 0) & (ends < count)]] = False
            kept = np.flatnonzero(inner)
            mixed_grams = grams[kept] ^ (grams[kept] >> np.uint32(15))
            yield ((mixed_grams * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 17)).astype(
                np.int64), np.searchsorted(kept, block.bounds)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    total = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float64)
    filled = np.diff(bounds) > 0
    if filled.any():
        total[filled] = np.add.reduceat(values, bounds[:-1][filled], axis=0)
    return total


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def fit(texts: pa.Array, labels: Sequence[str], lower: bool, epochs: int = 8,
        batch: int = 32, rate: float = 0.5, seed: int = 11) -> dict[str, np.ndarray]:
    """Learn the model from texts and their labels.

    Returns ``classes`` in ascending order, ``table`` with what each bucket adds to each class,
    and ``bias``. With no example there is one class, the empty text; with a single class,
    every text gets it.
    """
    classes = sorted(set(labels)) or [""]
    order = {name: at for at, name in enumerate(classes)}
    truth = np.array([order[name] for name in labels], np.int64)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for block in text_blocks(texts):
        kinds = list(features(block, lower))
        for row in range(block.rows):
            ids = np.concatenate([found[at[row] : at[row + 1]] for found, at in kinds])
            distinct, counts = np.unique(ids, return_counts=True)
            rows.append((distinct, (counts / (len(ids) + PRIOR_FEATURES)).astype(np.float32)))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, len(classes)), np.float32)
    bias = np.log((np.bincount(truth, minlength=len(classes)) + 1) / (len(truth) + 1))
    bias = bias.astype(np.float32)
    seen = np.full(BUCKETS, 1e-6, np.float32)
    weights_seen, bias_seen = np.full_like(weights, 1e-6), np.full_like(bias, 1e-6)
    for _ in range(epochs):
        shuffled = random.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = shuffled[start : start + batch]
            used, place = np.unique(np.concatenate([rows[i][0] for i in chosen]),
                                    return_inverse=True)
            share = np.zeros((len(chosen), len(used)), np.float32)
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            share[owner, place] = np.concatenate([rows[i][1] for i in chosen])
            hidden = share @ vectors[used]
            error = _softmax(hidden @ weights + bias).astype(np.float32)
            error[np.arange(len(chosen)), truth[chosen]] -= 1
            error /= len(chosen)
            to_vectors = share.T @ (error @ weights.T)
            to_weights, to_bias = hidden.T @ error, error.sum(0)
            seen[used] += (to_vectors**2).mean(1)
            weights_seen += to_weights**2
            bias_seen += to_bias**2
            vectors[used] -= rate * to_vectors / np.sqrt(seen[used])[:, None]
            weights -= 0.2 * rate * to_weights / np.sqrt(weights_seen)
            bias -= 0.2 * rate * to_bias / np.sqrt(bias_seen)
    learned = vectors @ weights
    learned[seen <= 1e-6] = learned.mean(0) if len(rows) else 0
    return {"classes": np.array(classes), "table": learned.astype(np.float32), "bias": bias}


def probabilities(texts: pa.Array, model: dict[str, np.ndarray], lower: bool) -> np.ndarray:
    """Class probabilities of each text, one row each; an empty text gets those of the bias."""
    table, parts = model["table"], []
    for block in text_blocks(texts, 1 << 18):
        total, count = np.zeros((block.rows, table.shape[1])), np.zeros(block.rows)
        for found, bounds in features(block, lower):
            for column in range(table.shape[1]):
                total[:, column] += _sums(table[:, column][found], bounds)
            count += np.diff(bounds)
        parts.append(_softmax(total / (count + PRIOR_FEATURES)[:, None] + model["bias"]))
    return np.concatenate(parts) if parts else np.zeros((0, table.shape[1]))
