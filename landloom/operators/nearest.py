"""Exact nearest-feature join with no search radius, for any number of layers at once.

Each Spark task receives a block of points and their candidate segments, and recursively bisects the
points. At each step it picks a vertex near their centre as a pivot, and prunes the segments that
are farther than the pivot from all four corners of the points' bounding box.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.operators.blocks import BlockLimits, Items, arrays
from landloom.operators.search_cells import TOLERANCE_FACTOR, partition_into_cells

SEGMENT_COLUMNS = ["x1", "y1", "x2", "y2"]

# Below this many point-segment distances, brute force is faster than further pruning.
MAX_BRUTE_FORCE_DISTANCES = 12_000


class SegmentIndex:
    """An index of deduplicated segments by layer, reusable across multiple point tables."""

    def __init__(self, segments: DataFrame, limits: BlockLimits = BlockLimits()):
        """Index rows with layer, x1, y1, x2, y2 and `feature` (a scalar or a flat struct).

        Points are represented as zero-length segments. Ties go to the smallest feature.
        """
        self._segments = Items.store(_deduplicate_segments(segments), limits)

    def nearest(self, points: DataFrame) -> DataFrame:
        """Add a `nearest` column to `points`, which must be distinct rows with id, lon and lat.

        The column maps each layer to the `feature` of its nearest segment and `dist2`, the squared
        planar distance. The map is empty for points without coordinates.
        """
        segments = self._segments
        point_cols = points.columns
        dtypes = dict(segments.rows.dtypes)
        nearest_schema = f"nearest map<{dtypes['layer']}, struct<dist2: double, feature: {dtypes['feature']}>>"
        if segments.shared:
            return segments.search_shared(
                points, _search_block, point_cols, nearest_schema
            )

        cells = partition_into_cells(points, segments.rows, segments.limits)
        matches = cells.uncrowded().apply(_search_block, point_cols, nearest_schema)
        if not cells.splits_items:
            return matches
        return matches.union(
            cells.crowded()
            .apply(_search_block, point_cols, nearest_schema)
            .selectExpr(*point_cols, "explode(nearest) AS (_layer, _hit)")
            .groupBy(*point_cols, "_layer")
            .agg(F.min("_hit").alias("_hit"))
            .groupBy(*point_cols)
            .agg(F.map_from_entries(F.collect_list(F.struct("_layer", "_hit"))))
        )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Normalize endpoint order and deduplicate segments per layer, keeping the smallest feature."""
    endpoints = "named_struct('x', x1, 'y', y1), named_struct('x', x2, 'y', y2)"
    return (
        segments.selectExpr(
            "layer",
            "feature",
            f"least({endpoints}) AS a",
            f"greatest({endpoints}) AS b",
        )
        .selectExpr(
            "layer", "feature", "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
        )
        .groupBy(*SEGMENT_COLUMNS, "layer")
        .agg(F.min("feature").alias("feature"))
    )


def _search_block(points: pa.Table, segments: pa.Table) -> dict[str, pa.Array]:
    lon, lat = arrays(points, "lon", "lat")
    has_coordinates = np.isfinite(lon) & np.isfinite(lat)
    lon = lon[has_coordinates]
    lat = lat[has_coordinates]
    sort_table = segments.select(["layer", "feature"]).flatten()
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    segments = segments.take(
        pc.sort_indices(sort_table, sort_keys, null_placement="at_start")
    )
    layers = segments["layer"].combine_chunks()
    features = segments["feature"].combine_chunks()
    endpoints = np.array(arrays(segments, *SEGMENT_COLUMNS))
    layer_ends = pc.run_end_encode(layers).run_ends.to_pylist() if len(lon) else []

    nearest_idx = np.empty((len(lon), len(layer_ends)), np.int64)
    dist2 = np.empty((len(lon), len(layer_ends)))
    with np.errstate(over="ignore", invalid="ignore"):
        for layer_idx, (start, stop) in enumerate(zip([0, *layer_ends], layer_ends)):
            local_idx, dist2[:, layer_idx] = _find_nearest_segments(
                lon, lat, endpoints[:, start:stop]
            )
            nearest_idx[:, layer_idx] = start + local_idx
    nearest_idx = nearest_idx.ravel()
    matches = pa.StructArray.from_arrays(
        [dist2.ravel(), features.take(nearest_idx)], ["dist2", "feature"]
    )
    offsets = np.append(0, has_coordinates.cumsum()).astype(np.int32) * len(layer_ends)
    return {
        "nearest": pa.MapArray.from_arrays(offsets, layers.take(nearest_idx), matches)
    }


def _find_nearest_segments(
    lon: np.ndarray, lat: np.ndarray, endpoints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest segment index (lowest on ties) and squared distance."""
    nearest_idx = np.empty(len(lon), np.int64)
    dist2 = np.empty(len(lon))
    stack = [(np.arange(len(lon)), np.arange(endpoints.shape[1]), endpoints)]
    while stack:
        point_idx, candidates, endpoints = stack.pop()
        x, y = lon[point_idx], lat[point_idx]
        west = x.min()
        east = x.max()
        south = y.min()
        north = y.max()
        x1, y1, x2, y2 = endpoints
        pivot = np.argmin(
            (x1 - (west + east) / 2) ** 2 + (y1 - (south + north) / 2) ** 2
        )
        margin = _min_distance_margin(x1, x2, pivot, west, east) + _min_distance_margin(
            y1, y2, pivot, south, north
        )
        keep_idx = np.flatnonzero(~(margin > 0))
        candidates = candidates[keep_idx]
        endpoints = endpoints.take(keep_idx, axis=1)
        if west == east and south == north:
            x, y = x[:1], y[:1]
        if len(x) == 1 or len(x) * len(keep_idx) <= MAX_BRUTE_FORCE_DISTANCES:
            distances = _squared_distances(x[:, None], y[:, None], *endpoints)
            nearest_idx[point_idx], dist2[point_idx] = candidates[
                distances.argmin(1)
            ], distances.min(1)
        else:
            mid = len(point_idx) // 2
            point_idx = point_idx[
                np.argpartition(x if east - west > north - south else y, mid)
            ]
            stack += [
                (point_idx[:mid], candidates, endpoints),
                (point_idx[mid:], candidates, endpoints),
            ]
    return nearest_idx, dist2


def _min_distance_margin(
    start: np.ndarray, end: np.ndarray, pivot: int, *bounds: float
) -> np.ndarray:
    """Return each segment's squared-distance margin over the pivot along one axis.

    The margin is the minimum across the bounding box sides in `bounds`.
    """
    bound = np.array(bounds)[:, None]
    delta = (
        np.minimum(np.maximum(bound, np.minimum(start, end)), np.maximum(start, end))
        - bound
    )
    return (delta * delta - TOLERANCE_FACTOR * (bound - start[pivot]) ** 2).min(0)


def _squared_distances(x, y, x1, y1, x2, y2) -> np.ndarray:
    dx = x - x1
    dy = y - y1
    seg_dx = x2 - x1
    seg_dy = y2 - y1
    length2 = seg_dx * seg_dx + seg_dy * seg_dy
    if length2.any():
        t = np.clip(
            (dx * seg_dx + dy * seg_dy) / np.where(length2 > 0, length2, 1), 0, 1
        )
        dx = np.where(t < 1, dx - t * seg_dx, x - x2)
        dy = np.where(t < 1, dy - t * seg_dy, y - y2)
    return dx * dx + dy * dy
