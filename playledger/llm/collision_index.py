"""Query-aware collision counting (QALSH; Huang et al., 2015) over one shard of vectors.

Vectors are sorted along many one-dimensional random projections. On each projection, a vector
collides if it falls in a window centred on the query. Virtual rehashing widens the windows
incrementally over the same sorted arrays. Vectors that reach the collision threshold are scored
exactly, and a query stops once its windows cover the distance to its current k-th neighbour.

For maximum inner product search, vectors are partitioned into slabs by descending norm and mapped
onto the unit sphere with an extra coordinate, so the nearest point has the largest inner product.
"""

import math
from dataclasses import dataclass

import numpy as np

from playledger.llm.batches import concat_ranges, run_starts

# Windows widen incrementally only until a query has neighbours, so the first slab is kept small.
FIRST_SLAB_VECTORS, SLAB_VECTORS = 256, 2048
TILE_QUERIES = 128
# Sorted projections are bucketed into cells whose ids fit in one byte. Windows cover whole cells.
CELLS = 256

# Distances on the unit sphere. Below the minimum radius, rounding error dominates.
_LEAST_RADIUS, _FIRST_RADIUS = 1e-6, 0.25


@dataclass(frozen=True)
class LshConfig:
    """QALSH settings. ``window`` is the half-width in search radii; ``growth`` is the radius multiplier."""

    projections: int = 128
    window: float = 1.4
    growth: float = 1.25
    recall: float = 0.97
    seed: int = 0

    def collision_threshold(self, directions: np.ndarray) -> int:
        """Return the collision count a vector at the search radius reaches with probability ``recall``.

        The directions are not independent, so this is estimated from random offsets of that length.
        """
        offsets = np.random.default_rng(self.seed + 1).standard_normal(
            (4096, directions.shape[1])
        )
        in_window = (
            np.abs(offsets @ directions.T) <= self.window * _lengths(offsets)[:, None]
        )
        return int(np.quantile(in_window.sum(axis=1), 1 - self.recall))

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate random directions in orthogonal blocks to reduce the variance of collision counts."""
        rng = np.random.default_rng(self.seed)
        shape = (dimensions, min(dimensions, self.projections))
        blocks = range(math.ceil(self.projections / dimensions))
        bases = [np.linalg.qr(rng.standard_normal(shape))[0].T for _ in blocks]
        return np.vstack(bases)[: self.projections] * math.sqrt(dimensions)


class TopKResults:
    """Running top-k verified vectors for each query. Empty slots have a score of ``-inf``."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.verified = 0

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.verified += len(query_idx)
        k = self.scores.shape[1]
        meets_cutoff = scores >= self.scores[query_idx, -1]
        affected = np.unique(query_idx[meets_cutoff])
        query_idx = np.concatenate([np.repeat(affected, k), query_idx[meets_cutoff]])
        ids = np.concatenate([self.ids[affected].ravel(), ids[meets_cutoff]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[meets_cutoff]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            concat_ranges(np.diff(run_starts(query_idx[order]), append=len(order))) < k
        ]
        self.scores[affected], self.ids[affected] = scores[top_k].reshape(-1, k), ids[
            top_k
        ].reshape(-1, k)


def search_shard(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
    config: LshConfig,
) -> TopKResults:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding its own id."""
    directions = config.directions(vectors.shape[1] + 1)
    threshold = config.collision_threshold(directions)
    query_norms = _lengths(queries)
    centres = directions[:, :-1] @ (queries / query_norms[:, None]).T
    norm_order = np.lexsort((ids, -_lengths(vectors)))
    results = TopKResults(len(queries), k)
    for vector_idx in np.split(
        norm_order, range(FIRST_SLAB_VECTORS, len(ids), SLAB_VECTORS)
    ):
        slab = _Slab(
            ids[vector_idx], vectors[vector_idx], directions, config, threshold
        )
        for start in range(0, len(queries), TILE_QUERIES):
            tile = np.arange(start, min(start + TILE_QUERIES, len(queries)))
            slab.search(tile, query_ids, queries, query_norms, centres, results)
    return results


class _Slab:
    def __init__(self, ids, vectors, directions, config: LshConfig, threshold: int):
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        self._threshold = threshold
        norms = _lengths(vectors)
        self._longest = norms.max()
        extra_coordinate = np.sqrt(1 - (norms / self._longest) ** 2)
        projected = (
            directions @ np.column_stack([vectors / self._longest, extra_coordinate]).T
        )
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._cell_at = (np.arange(len(ids)) * CELLS // len(ids)).astype(np.uint8)
        self._cells = np.empty(order.shape, np.uint8)
        np.put_along_axis(self._cells, order, self._cell_at, axis=1)

    def search(
        self, active, query_ids, queries, query_norms, centres, results: TopKResults
    ) -> None:
        """Widen the windows of the ``active`` queries until no better match can lie outside them."""

        def get_required_radius() -> np.ndarray:
            squared_dist = (
                2 - 2 * results.scores[active, -1] / query_norms[active] / self._longest
            )
            return np.where(
                squared_dist < -_LEAST_RADIUS,
                0,
                np.sqrt(squared_dist.clip(0)) + _LEAST_RADIUS,
            )

        seen = query_ids[active, None] == self._ids
        radius = np.zeros(len(active))
        while (
            pending := ((required_radius := get_required_radius()) > radius)
            & ~seen.all(axis=1)
        ).any():
            next_radius = np.maximum(radius * self._hashing.growth, _FIRST_RADIUS)
            # Jump straight to the required radius when neighbours from earlier slabs determine it.
            next_radius[(radius == 0) & np.isfinite(required_radius)] = np.inf
            active, seen, radius = (
                active[pending],
                seen[pending],
                np.minimum(next_radius, required_radius)[pending],
            )
            counts = self._collisions(centres[:, active], radius * self._hashing.window)
            query_idx, vector_idx = np.nonzero((counts >= self._threshold) & ~seen)
            seen[query_idx, vector_idx] = True
            self._verify(active[query_idx], vector_idx, queries, results)

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """Count how many of each query's windows contain each vector."""
        shape = (len(half_widths), len(self._ids))
        counts = np.zeros(shape, np.min_scalar_type(len(centres)))
        offsets = np.empty(shape, np.uint8)
        in_window = np.empty(shape, bool)
        bounds = np.stack([centres - half_widths, centres + half_widths], axis=1)[
            ..., None
        ]
        for values, cells, window in zip(self._sorted, self._cells, bounds):
            low, high = self._cell_at.take(values.searchsorted(window), mode="clip")
            # With uint8 subtraction, cells below the window wrap around to large offsets.
            np.less_equal(
                np.subtract(cells, low, out=offsets), high - low, out=in_window
            )
            counts += in_window.view(np.uint8)
        return counts

    def _verify(
        self,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        queries: np.ndarray,
        results: TopKResults,
    ):
        starts = run_starts(query_idx)
        scores = [
            np.einsum("ij,j->i", self._vectors[candidates], queries[index])
            for index, candidates in zip(
                query_idx[starts], np.split(vector_idx, starts[1:])
            )
        ]
        if scores:
            results.offer(query_idx, self._ids[vector_idx], np.concatenate(scores))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)
