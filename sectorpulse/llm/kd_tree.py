"""A balanced kd-tree with vectorized batch queries."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree stored as internal node splits (``axis``, ``cut``) in heap order and leaf bounds (``low``, ``high``)."""

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Partition the whole space into at least ``min_leaves`` leaves by median splits on the highest-variance axis."""
        num_internal = 2 ** (max(min_leaves, 1) - 1).bit_length() - 1
        axis = np.zeros(num_internal, np.intp)
        cut = np.zeros(num_internal)
        high = np.full((2 * num_internal + 1, points.shape[1]), np.inf)
        low = -high
        points_by_node = {0: points}
        for node in range(num_internal):
            node_points = points_by_node.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            if len(node_points):
                axis[node] = node_points.var(axis=0).argmax()
                cut[node] = np.median(node_points[:, axis[node]])
            cut[node] = np.clip(
                cut[node], low[node, axis[node]], high[node, axis[node]]
            )
            right_mask = node_points[:, axis[node]] > cut[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~right_mask],
                node_points[right_mask],
            )
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis[node]] = low[right, axis[node]] = cut[node]
        return cls(axis, cut, low[num_internal:], high[num_internal:])

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        for _ in range(len(self.axis).bit_length()):
            node = 2 * node + 1 + (points[rows, self.axis[node]] > self.cut[node])
        return node - len(self.axis)

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point and leaf, a lower bound on the squared distance to any point in that leaf."""
        squared_distances = np.zeros((len(points), len(self.low)))
        for values, low, high in zip(
            points.T[:, :, None], self.low.T, self.high.T, strict=True
        ):
            squared_distances += (values - np.clip(values, low, high)) ** 2
        return squared_distances
