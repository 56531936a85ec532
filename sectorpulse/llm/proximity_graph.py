"""Task-local edge pruning and range search on a flat proximity graph of unit vectors."""

from dataclasses import dataclass

import numpy as np

from sectorpulse.llm.batches import blocks, lengths_to_offsets, expand_ranges

# Prune an edge only if a selected neighbour is this many times closer to its target. Values above 1 keep some long edges.
_PRUNE_ALPHA = 1.2
_BLOCK_ROWS = 256
_BLOCK_COMPONENTS = 2**18


def robust_prune(points: np.ndarray, degree: int, seed: int) -> np.ndarray:
    """Select up to ``degree`` neighbours per point from its nearest points and a random sample, padding with -1.

    Each step selects the nearest remaining candidate and prunes the candidates it occludes, which keeps edge directions
    diverse even within a dense cluster.
    """
    rows = np.arange(len(points))
    distances = np.maximum(1 - points @ points.T, 0)
    num_nearest = min(2 * degree, len(points) - 1)
    nearest = [
        distances[block].argpartition(num_nearest)[:, : num_nearest + 1].copy()
        for block in blocks(len(points), _BLOCK_ROWS)
    ]
    random_candidates = np.random.default_rng(seed).integers(
        len(points), size=(len(points), degree)
    )
    candidates = np.hstack([np.vstack(nearest), random_candidates])
    candidates = np.take_along_axis(
        candidates, distances[rows[:, None], candidates].argsort(kind="stable"), 1
    )
    candidate_distances = distances[rows[:, None], candidates]
    remaining = candidates != rows[:, None]
    neighbours = np.empty((len(points), degree), np.intp)
    for slot in range(degree):
        selected = candidates[rows, remaining.argmax(axis=1)]
        neighbours[:, slot] = np.where(remaining.any(axis=1), selected, -1)
        remaining &= (
            _PRUNE_ALPHA**2 * distances[selected[:, None], candidates]
            > candidate_distances
        ) & (candidates != selected[:, None])
    return neighbours


@dataclass(frozen=True)
class Graph:
    """A graph of unit vectors in CSR format: ``bounds`` holds the offsets of each point's neighbours in ``targets``."""

    points: np.ndarray
    bounds: np.ndarray
    targets: np.ndarray
    medoid: int

    @classmethod
    def of_edges(cls, points: np.ndarray, src: np.ndarray, dst: np.ndarray) -> "Graph":
        """Build an undirected graph from an edge list, so that no point is left without an incoming edge."""
        sources, targets = np.divmod(
            np.union1d(src * len(points) + dst, dst * len(points) + src), len(points)
        )
        medoid = (points @ points.mean(axis=0)).argmax()
        return cls(
            points,
            lengths_to_offsets(np.bincount(sources, minlength=len(points))),
            targets,
            medoid,
        )

    def search(
        self,
        queries: np.ndarray,
        own_indices: np.ndarray,
        threshold: float,
        beam_width: int,
    ) -> np.ndarray:
        """Return each query's similarity to the points it visited, with negative infinity for unvisited points.

        Each query starts at the medoid, and at its own point in ``own_indices`` unless that is -1. A greedy beam search
        runs until the ``beam_width`` most similar points have been expanded. A range search then continues, with no
        limit on the number of points, while it finds new ones within twice the threshold's cosine distance.
        """
        similarities = np.full((len(queries), len(self.points)), -np.inf, np.float32)
        expanded = np.zeros(similarities.shape, bool)
        query_idx = np.tile(np.arange(len(queries)), 2)
        point_idx = np.concatenate(
            [
                np.full(len(queries), self.medoid),
                np.where(own_indices < 0, self.medoid, own_indices),
            ]
        )
        self._measure(queries, query_idx, point_idx, similarities)
        candidate_scores = similarities.copy()
        active = np.arange(len(queries))
        beam_scores = np.full((len(queries), beam_width), -np.inf, np.float32)
        while len(active):
            point_idx = candidate_scores.argmax(axis=1)[active]
            worst_slot = beam_scores[active].argmin(axis=1)
            improved = (
                candidate_scores[active, point_idx] > beam_scores[active, worst_slot]
            )
            active = active[improved]
            point_idx = point_idx[improved]
            (
                beam_scores[active, worst_slot[improved]],
                candidate_scores[active, point_idx],
            ) = (similarities[active, point_idx], -np.inf)
            query_idx, point_idx = self._expand(
                queries, active, point_idx, similarities, expanded
            )
            candidate_scores[query_idx, point_idx] = similarities[query_idx, point_idx]
        while (
            frontier := (similarities >= 2 * threshold - 1 - 1e-4) & ~expanded
        ).any():
            query_idx, point_idx = np.nonzero(frontier)
            for block in blocks(len(query_idx), 64 * _BLOCK_ROWS):
                self._expand(
                    queries, query_idx[block], point_idx[block], similarities, expanded
                )
        return similarities

    def _expand(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        similarities: np.ndarray,
        expanded: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the unvisited neighbours for each (query, point) pair and return the newly visited pairs."""
        expanded[query_idx, point_idx] = True
        pair_idx, edge_idx = expand_ranges(
            self.bounds[point_idx], self.bounds[point_idx + 1] - self.bounds[point_idx]
        )
        query_idx = query_idx[pair_idx]
        point_idx = self.targets[edge_idx]
        unvisited = similarities[query_idx, point_idx] == -np.inf
        self._measure(queries, query_idx[unvisited], point_idx[unvisited], similarities)
        return query_idx[unvisited], point_idx[unvisited]

    def _measure(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        point_idx: np.ndarray,
        similarities: np.ndarray,
    ) -> None:
        for block in blocks(len(query_idx), 1 + _BLOCK_COMPONENTS // queries.shape[1]):
            query_vectors = queries.take(query_idx[block], axis=0)
            point_vectors = self.points.take(point_idx[block], axis=0)
            similarities[query_idx[block], point_idx[block]] = np.einsum(
                "ij,ij->i", query_vectors, point_vectors
            )
