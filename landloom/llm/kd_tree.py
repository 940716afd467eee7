"""A k-d tree with vectorized batch queries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal tree node. Points below `threshold` on `axis` go to the left child.

    Each child is either another split or a leaf index.
    """

    axis: int
    threshold: float
    left: "Split | int"
    right: "Split | int"


class KdTree:
    """Splits points at the median of the highest-variance axis until leaves fit `leaf_size`."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(points, np.arange(len(points)), leaf_size)
        self.lows = np.array([points[leaf].min(axis=0) for leaf in self.leaves])
        self.highs = np.array([points[leaf].max(axis=0) for leaf in self.leaves])

    def _grow(
        self, points: np.ndarray, indices: np.ndarray, leaf_size: int
    ) -> Split | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        axis = int(points[indices].var(axis=0).argmax())
        halves = np.array_split(
            indices[np.argsort(points[indices, axis], kind="stable")], 2
        )
        children = [self._grow(points, half, leaf_size) for half in halves]
        return Split(axis, points[halves[1][0], axis], *children)

    def squared_gaps(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query point to each leaf's bounding box."""
        sq_dists = np.zeros((len(queries), len(self.leaves)))
        for values, low, high in zip(queries.T[:, :, None], self.lows.T, self.highs.T):
            sq_dists += (values - np.clip(values, low, high)) ** 2
        return sq_dists

    def regions_within(
        self, queries: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, query indices) for queries in a leaf's region or closer than their radius.

        Leaf regions partition the whole space, so a query with radius 0 matches exactly one leaf.
        """
        stack = [(self.root, np.arange(len(queries)), np.zeros(queries.shape))]
        while stack:
            node, indices, sq_dists = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            offsets = queries[indices, node.axis] - node.threshold
            for child, is_inside in (node.left, offsets < 0), (
                node.right,
                offsets >= 0,
            ):
                child_sq_dists = sq_dists.copy()
                child_sq_dists[~is_inside, node.axis] = offsets[~is_inside] ** 2
                in_range = is_inside | (
                    child_sq_dists.sum(axis=1) < squared_radii[indices]
                )
                if in_range.any():
                    stack.append((child, indices[in_range], child_sq_dists[in_range]))
