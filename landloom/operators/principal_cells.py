"""Exact k-nearest-neighbour search using k-d tree cells on the leading principal components.

An orthogonal projection never increases a distance, so the distance from a projected vector to a
cell's bounding box is a lower bound on its distance to every vector in that cell.
"""

from typing import NamedTuple

import numpy as np

AXES = 16
LEAF_ROWS = 64


class Cells(NamedTuple):
    """Principal `axes`, plus each cell's projected bounding box and fitted row indices (`rows`)."""

    axes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    rows: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(cls, vectors: np.ndarray, cell_rows: float) -> "Cells":
        """Partition the whole space by repeated median splits on the highest-variance axis."""
        centred = vectors - vectors.mean(axis=0)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -AXES:]
        points = vectors @ axes
        unbounded = np.full(axes.shape[1], np.inf)
        stack = [(-unbounded, unbounded, np.arange(len(points)))]
        cells = []
        while stack:
            low, high, rows = stack.pop()
            if len(rows) <= max(cell_rows, 1):
                cells.append((low, high, rows))
                continue
            axis = points[rows].var(axis=0).argmax()
            left, right = np.array_split(
                rows[np.argsort(points[rows, axis], kind="stable")], 2
            )
            is_split_axis = np.arange(len(low)) == axis
            split_value = points[right[0], axis]
            stack.append((low, np.where(is_split_axis, split_value, high), left))
            stack.append((np.where(is_split_axis, split_value, low), high, right))
        lows, highs, rows = zip(*cells)
        return cls(axes, np.array(lows), np.array(highs), rows)

    def tightened(self, vectors: np.ndarray) -> "Cells":
        """Shrink each cell to the minimum bounding box of its fitted vectors."""
        cell_points = (vectors[indices] @ self.axes for indices in self.rows)
        lows, highs = zip(
            *((points.min(axis=0), points.max(axis=0)) for points in cell_points)
        )
        return self._replace(lows=np.array(lows), highs=np.array(highs))

    def squared_gaps(self, vectors: np.ndarray) -> np.ndarray:
        """Return lower bounds on the squared distances, with shape (cells, vectors)."""
        sq_dists = np.zeros((len(self.lows), len(vectors)))
        for values, low, high in zip(
            (vectors @ self.axes).T, self.lows.T, self.highs.T
        ):
            sq_dists += np.square(values - np.clip(values, low[:, None], high[:, None]))
        return sq_dists


def find_k_nearest(
    queries: np.ndarray, refs: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the indices of each query's `k` nearest `refs`, and the number of pairs compared.

    Reference vectors outside a query's search radius may be omitted; unfilled slots contain -1.
    """
    cells = Cells.fit(refs, LEAF_ROWS).tightened(refs)
    lower_bounds = cells.squared_gaps(queries)
    upper_bounds = np.square(radii)
    num_pairs = 0
    is_nearest_cell = (
        lower_bounds.argmin(axis=0) == np.arange(len(lower_bounds))[:, None]
    )
    neighbours = np.full((len(queries), k), -1)
    best_sq_dists = np.full((len(queries), k), np.inf)
    query_sq_norms = np.square(queries).sum(axis=1)
    ref_sq_norms = np.square(refs).sum(axis=1)
    for visit_mask in is_nearest_cell, ~is_nearest_cell:
        for rows, lower_bound, should_visit in zip(
            cells.rows, lower_bounds, visit_mask
        ):
            active = np.flatnonzero(should_visit & (lower_bound < upper_bounds))
            sq_dists = (
                query_sq_norms[active, None]
                - 2 * queries[active] @ refs[rows].T
                + ref_sq_norms[rows]
            )
            num_pairs += sq_dists.size
            candidates = np.hstack(
                [neighbours[active], np.broadcast_to(rows, sq_dists.shape)]
            )
            sq_dists = np.hstack([best_sq_dists[active], sq_dists])
            top_k = sq_dists.argpartition(k - 1)[:, :k]
            neighbours[active] = np.take_along_axis(candidates, top_k, axis=1)
            best_sq_dists[active] = np.take_along_axis(sq_dists, top_k, axis=1)
            upper_bounds[active] = np.minimum(
                upper_bounds[active], best_sq_dists[active, -1]
            )
    return neighbours, num_pairs
