"""Query-aware collision counting over one shard of vectors, for use inside a task.

After Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor
Search" (VLDB 2015). Each random projection of the vectors is kept as a sorted array. A vector
*collides* with a query in an array if it lies in the window around the query's own projection, and
is verified once it collides in enough arrays. Widening the windows searches a larger radius with
the same arrays: "virtual rehashing".

Inner products become distances by scaling the vectors into the unit ball and lifting them onto the
sphere with one more coordinate (Neyshabur and Srebro, ICML 2015).
"""

import math
from dataclasses import dataclass

import numpy as np

from tidestar.llm.odds import binomial_lower_bound

_HALF_WINDOW = 1.15
"""In radii. Near this width, collision counts best tell the radius from slightly larger ones."""

_LEAST_RADIUS, _DIAMETER = 2.0**-10, 2.0

_PROBES = 16
"""The first radius is fitted on this many of the shard's own vectors."""


@dataclass(frozen=True)
class LshConfig:
    """``risk`` is the chance of overlooking a vector that lies exactly at the searched radius."""

    projections: int = 128
    risk: float = 0.1
    growth: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.projections < 256 and 0 < self.risk < 1 and self.growth > 1):
            raise ValueError(f"not a valid hashing: {self}")

    @property
    def min_collisions(self) -> int:
        chance = math.erf(_HALF_WINDOW / math.sqrt(2))
        return binomial_lower_bound(self.projections, chance, risk=self.risk)

    def directions(self, dimensions: int) -> np.ndarray:
        """Gaussian directions, made orthogonal in batches because that steadies the counts."""
        drawn = np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions)
        )
        batches = np.split(drawn, range(dimensions, self.projections, dimensions))
        orthogonal = np.vstack([np.linalg.qr(batch.T).Q.T for batch in batches])
        return orthogonal * np.linalg.norm(drawn, axis=1, keepdims=True)


class ExactIndex:
    """Searches by scoring every vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best vectors with another id, best first."""
        rows = np.flatnonzero(self._ids != query_id)
        return self._best(self._ids[rows], self._scores(rows, query))

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Summed from left to right, so that equal vectors tie exactly wherever they are stored."""
        return np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best = np.lexsort((ids, -scores))[: self._k]
        return ids[best], scores[best]


class CollisionIndex(ExactIndex):
    """Scores only the vectors that collide with the query often enough."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, hashing: LshConfig
    ):
        super().__init__(ids, vectors, k)
        self._growth = hashing.growth
        self._min_collisions = hashing.min_collisions
        self._scale = _l2_norms(vectors).max()
        inside = vectors / self._scale
        height = np.sqrt(np.maximum(0, 1 - (inside**2).sum(axis=1)))
        self._directions = hashing.directions(vectors.shape[1] + 1)
        projected = self._directions @ np.column_stack([inside, height]).T

        self._order = projected.argsort(axis=1).astype(np.min_scalar_type(len(ids)))
        self._places = self._order.argsort(axis=1, kind="stable").astype(
            self._order.dtype
        )
        # The arrays are laid end to end, far enough apart for one binary search to serve them all.
        reach = (
            np.linalg.norm(self._directions, axis=1).max() + _HALF_WINDOW * _DIAMETER
        )
        self._origins = np.arange(hashing.projections) * 3 * reach
        self._sorted = (np.sort(projected, axis=1) + self._origins[:, None]).ravel()

        probes = vectors[:: math.ceil(len(ids) / _PROBES)]
        cosines = np.sort(probes / _l2_norms(probes)[:, None] @ inside.T, axis=1)
        self._first_radius = _cosine_to_radius(
            np.median(cosines[:, -min(k + 1, len(ids))])
        )

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Widens the radius until it holds ``k`` verified vectors, or else the whole sphere."""
        length = _l2_norms(query[None])[0]
        centres = self._directions[:, :-1] @ (query / length) + self._origins
        collisions = np.zeros(len(self._ids), np.uint8)
        unverified = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)

        radius, windows = self._first_radius, None
        while radius < _DIAMETER:
            wider = self._windows(centres, radius)
            collisions += self._newly_inside(windows, wider)
            rows = np.flatnonzero((collisions >= self._min_collisions) & unverified)
            unverified[rows], windows = False, wider
            ids, scores = self._best(
                np.append(ids, self._ids[rows]),
                np.append(scores, self._scores(rows, query)),
            )
            needed = (
                _cosine_to_radius(scores[-1] / length / self._scale)
                if len(ids) == self._k
                else math.inf
            )
            if needed <= radius:
                return ids, scores
            radius = min(radius * self._growth, needed)
        return super().search(query_id, query)

    def _windows(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Where each array's window starts (first row) and stops (second row)."""
        edges = centres + _HALF_WINDOW * radius * np.array([[-1], [1]])
        return np.searchsorted(self._sorted, edges) - np.arange(len(centres)) * len(
            self._ids
        )

    def _newly_inside(
        self, windows: np.ndarray | None, wider: np.ndarray
    ) -> np.ndarray:
        if windows is None:
            return self._count(*wider)
        return self._count(wider[0], windows[0]) + self._count(windows[1], wider[1])

    def _count(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """For each vector, in how many arrays it lies between ``starts`` and ``stops``.

        Narrow stretches are read off the arrays. For wide ones it is faster to test every vector's
        places; the unsigned subtraction wraps places before a start around to beyond the stop.
        """
        widths = stops - starts
        if 8 * widths.sum() < self._order.size:
            entries = [
                array[start:stop]
                for array, start, stop in zip(self._order, starts, stops)
            ]
            return np.bincount(
                np.concatenate(entries), minlength=len(self._ids)
            ).astype(np.uint8)
        starts, widths = (
            each.astype(self._places.dtype)[:, None] for each in (starts, widths)
        )
        return (
            (self._places - starts < widths).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths, also where the squares would overflow or vanish."""
    return np.hypot.reduce(np.abs(vectors), axis=1)


def _cosine_to_radius(cosine: float) -> float:
    return max(_LEAST_RADIUS, math.sqrt(max(0.0, 2 - 2 * cosine)))
