"""A balanced kd-tree over low-dimensional points."""

from __future__ import annotations

import numpy as np


class KdTree:
    """A kd-tree of ``depth`` levels that splits at the median of the highest-variance axis.

    ``leaves`` holds the point indices of each leaf. Requires at least ``2 ** depth`` points.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self._depth = depth
        self._axes = np.zeros(1 << depth, np.int64)
        self._cuts = np.zeros(1 << depth)
        self._lows = np.full((1, points.shape[1]), -np.inf)
        self._highs = -self._lows
        self.leaves = [np.arange(len(points))]
        for level in range(depth):
            self._lows, self._highs = self._lows.repeat(2, axis=0), self._highs.repeat(
                2, axis=0
            )
            children = []
            for index, members in enumerate(self.leaves):
                axis = points[members].var(axis=0).argmax()
                middle = len(members) // 2
                members = members[np.argsort(points[members, axis], kind="stable")]
                node = (1 << level) + index
                split_value = points[members[middle], axis]
                self._axes[node], self._cuts[node] = axis, split_value
                self._highs[2 * index, axis] = self._lows[2 * index + 1, axis] = (
                    split_value
                )
                children += [members[:middle], members[middle:]]
            self.leaves = children

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] >= self._cuts[nodes])
        return nodes - (1 << self._depth)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        total = np.zeros((len(points), len(self._lows)))
        for values, lows, highs in zip(
            points.T[:, :, None], self._lows.T, self._highs.T
        ):
            total += (values - np.clip(values, lows, highs)) ** 2
        return total
