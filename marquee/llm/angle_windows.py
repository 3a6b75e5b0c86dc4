"""Exact integer scores of vectors, worked out only where angles leave the outcome open.

A window is some vectors with similar angles to a few reference directions. It stores the range
of these angles and of the vectors' norms. By the triangle inequality, the angle between an
anchor and any vector of a window is at least the difference of their angles to a reference, and
at most the sum. Cosine times norms then bounds the inner product. Only anchors whose wanted
scores overlap these bounds, widened against rounding, are scored with the window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Widens angles (in radians) and norms (relative) beyond any rounding error.
ANGLE_SLACK = 1e-6
NORM_SLACK = 1e-9
_ANCHORS_AT_ONCE = 1024


def angles_to(references: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Angles between each vector and each reference; a right angle for vectors of zeros."""
    width = min(references.shape[1], vectors.shape[1])
    lengths = np.maximum(norms, 1)[:, None] * np.maximum(
        np.linalg.norm(references, axis=1), 1e-300)
    return np.arccos(np.clip(vectors[:, :width] @ references[:, :width].T / lengths, -1, 1))


@dataclass
class Window:
    """Vectors with integer components, and the ranges of their angles and norms."""

    vec_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    least_angles: np.ndarray
    most_angles: np.ndarray
    least_norm: float
    most_norm: float


@dataclass
class Anchors:
    vec_ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def score_bounds(self, window: Window) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each anchor's inner products with the vectors of a window."""
        apart = np.maximum(window.least_angles - self.angles, self.angles - window.most_angles)
        turned = np.minimum(self.angles + window.most_angles,
                            2 * np.pi - self.angles - window.least_angles)
        nearest = np.clip(apart.max(1, initial=0) - ANGLE_SLACK, 0, np.pi)
        farthest = np.clip(turned.min(1, initial=np.pi) + ANGLE_SLACK, nearest, np.pi)
        short, long = window.least_norm * (1 - NORM_SLACK), window.most_norm * (1 + NORM_SLACK)
        most, least = np.cos(nearest), np.cos(farthest)
        return (self.norms * least * np.where(least < 0, long, short) - 1,
                self.norms * most * np.where(most > 0, long, short) + 1)


def exact_products(anchors: np.ndarray, vectors: np.ndarray, limit: float) -> np.ndarray:
    """Inner products of integer vectors; no sum of products exceeds ``limit``."""
    width = min(anchors.shape[1], vectors.shape[1])
    kind = np.float32 if limit < 2**24 else np.float64 if limit < 2**53 else object
    if kind is object:
        anchors, vectors = (np.vectorize(int, otypes=[object])(side) for side in (anchors, vectors))
    return anchors[:, :width].astype(kind) @ vectors[:, :width].astype(kind).T


class Search:
    """The best rows for many requests, each a range of scores wanted by one anchor.

    ``owner`` holds each request's anchor, ascending. With ``alike``, rows must have the
    anchor's label and another id; otherwise another label. ``least`` rises while rows are found.
    """

    def __init__(self, anchors: Anchors, owner: np.ndarray, least: np.ndarray, most: np.ndarray,
                 alike: bool, count: int) -> None:
        self.anchors, self.owner, self.alike, self.count = anchors, owner, alike, count
        self.least, self.most = least.astype(np.float64), most.astype(np.float64)
        self._asked, self._first = np.unique(owner, return_index=True)
        self._requests = np.diff(np.append(self._first, len(owner)))
        self.found = np.zeros(0, np.int64), np.zeros(0, np.float64), np.zeros(0, np.int64)

    def look_into(self, window: Window) -> None:
        """Add the rows of a window that are among the best so far."""
        if not len(self.owner):
            return
        low = np.minimum.reduceat(self.least, self._first)
        high = np.maximum.reduceat(self.most, self._first)
        below, above = (side[self._asked] for side in self.anchors.score_bounds(window))
        open_ = np.flatnonzero((above >= low) & (below <= high))
        for at in range(0, len(open_), _ANCHORS_AT_ONCE):
            part = open_[at : at + _ANCHORS_AT_ONCE]
            self._score(window, part, low[part, None], high[part, None])

    def _score(self, window: Window, part: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        rows = self._asked[part]
        scores = exact_products(self.anchors.vectors[rows], window.vectors,
                                self.anchors.norms[rows].max() * window.most_norm)
        fits = (scores >= low) & (scores <= high)
        place, column = np.nonzero(fits)
        anchor = rows[place]
        same = self.anchors.labels[anchor] == window.labels[column]
        if self.alike:
            same &= self.anchors.vec_ids[anchor] != window.vec_ids[column]
        kept = np.flatnonzero(same == self.alike)
        place, column = place[kept], column[kept]
        times = self._requests[part][place]
        request = np.repeat(self._first[part][place] - np.cumsum(times) + times, times)
        request += np.arange(len(request))
        score = np.repeat(scores[place, column], times)
        wanted = (score >= self.least[request]) & (score <= self.most[request])
        self._keep_best(request[wanted], score[wanted],
                        np.repeat(window.vec_ids[column], times)[wanted])

    def _keep_best(self, *rows: np.ndarray) -> None:
        if not len(rows[0]):
            return
        request, score, vec_id = (np.concatenate(pair) for pair in zip(self.found, rows))
        order = np.lexsort((vec_id, -score, request))
        request, score, vec_id = request[order], score[order], vec_id[order]
        place = np.arange(len(request)) - np.searchsorted(request, request)
        last = place == self.count - 1
        self.least[request[last]] = score[last]
        best = place < self.count
        self.found = request[best], score[best], vec_id[best]
