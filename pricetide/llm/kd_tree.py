"""A balanced, array-backed kd-tree for low-dimensional points."""

import math
from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 128
_CHUNK_SIZE = 512


class KdTree:
    """Partitions space by median splits into leaves with roughly equal numbers of points."""

    def __init__(self, points: np.ndarray, min_leaves: float):
        self.levels = []
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = -self.low
        groups = [points]
        for _ in range(math.ceil(math.log2(max(min_leaves, 1)))):
            axes, thresholds = map(np.array, zip(*map(_median_split, groups)))
            self.levels.append((axes, thresholds))
            self.low, self.high = self.low.repeat(2, axis=0), self.high.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(groups))
            self.high[left_children, axes] = self.low[left_children + 1, axes] = (
                thresholds
            )
            groups = [
                group[(group[:, axis] > threshold) == is_right]
                for group, axis, threshold in zip(groups, axes, thresholds)
                for is_right in (False, True)
            ]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for axes, thresholds in self.levels:
            nodes = 2 * nodes + (points[rows, axes[nodes]] > thresholds[nodes])
        return nodes

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return squared_norms(
            np.maximum(np.maximum(self.low - point, point - self.high), 0)
        )


class PointIndex:
    """A kd-tree index for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.tree = KdTree(points, len(points) / _LEAF_SIZE)
        leaf_ids = self.tree.leaves_of(points)
        end_offsets = np.bincount(leaf_ids, minlength=len(self.tree.low)).cumsum()
        self.members = np.split(np.argsort(leaf_ids), end_offsets[:-1])

    def nearest_first(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield ``(lower_bound, row_indices)`` chunks in ascending distance from the query.

        The bound is a squared distance that holds for this chunk and all later ones. Leaves are
        visited nearest first, and a point is buffered until no unvisited leaf could contain a
        closer one. Traversal is lazy, so stopping early avoids scanning distant leaves.
        """
        leaf_distances = self.tree.gaps(query)
        unvisited = np.argsort(leaf_distances)
        pending, distances, step = np.zeros(0, np.int64), np.zeros(0), 1
        while len(unvisited):
            yield leaf_distances[unvisited[0]], pending[:0]
            new_rows = np.concatenate([self.members[leaf] for leaf in unvisited[:step]])
            unvisited, step = unvisited[step:], 2 * step
            pending = np.concatenate([pending, new_rows])
            distances = np.concatenate(
                [distances, squared_norms(self.points[new_rows] - query)]
            )
            is_ready = distances <= (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            for start in range(0, len(ready), _CHUNK_SIZE):
                yield distances[ready[start]], pending[
                    ready[start : start + _CHUNK_SIZE]
                ]
            pending = pending[~is_ready]
            distances = distances[~is_ready]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _median_split(points: np.ndarray) -> tuple[int, float]:
    if not len(points):
        return 0, 0.0
    axis = points.var(axis=0).argmax()
    return axis, np.median(points[:, axis])
