"""Point-in-polygon join by ray casting over an equi-join, entirely in Spark SQL.

Each ring is split into horizontal strips a few edges high. A point is joined only to the strips
that cover it and tested only against their edges. Grid resolution is chosen per ring, so a large
polygon overlapping many small ones neither inflates the index nor causes skewed cells.
"""

from bisect import bisect
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.functions.geometry import edges, total
from landloom.functions.values import constant, drop_missing_coordinates
from landloom.storage import (
    BROADCAST_BYTES,
    broadcast_if_small,
    materialize,
    total_bytes_expr,
)

_GRID_KEY = ["cell_width", "cell_height"]
_CELL_KEY = [*_GRID_KEY, "cell_x", "cell_y"]
_GRIDS_TYPE = "array<struct<cell_width: double, cell_height: double>>"
_EDGE_BYTES = 48

# Positive if the point lies to the left of the edge.
_CROSS_PRODUCT = "((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1))"
_ON_EDGE = (
    "(lat >= least(y1, y2) AND lat <= greatest(y1, y2) AND "
    f"lon >= least(x1, x2) AND lon <= greatest(x1, x2) AND {_CROSS_PRODUCT} = 0)"
)
_CROSSES_RAY = f"((y1 > lat) != (y2 > lat) AND ({_CROSS_PRODUCT} > 0) = (y2 > y1))"
# Even-odd rule: XOR cancels a ring's hash unless the ray crosses it an odd number of times. Only
# the exterior ring's hash remains if the point is inside that ring and outside every hole.
_CONTAINED = "bit_xor(xxhash64(ring_no)) = xxhash64(0) AND NOT bool_or(on_edge)"


def _grid_step(length: str) -> str:
    """Return SQL that rounds a length up to a power of eight, to limit the number of grids."""
    return f"pow(8, ceil(log(8, least(greatest({length}, 1e-6), 1e307))))"


def _build_edge_strips(shapes: DataFrame, attributes: list[str]) -> DataFrame:
    """Group each ring's edges into one strip per grid row, replicated to every cell it spans."""
    ring_key = [*attributes, "part_no", "ring_no"]
    mean_edge_height = f"{total('edges', 'abs(e.y2 - e.y1)')} / size(edges)"
    cell_y_expr = (
        "explode(sequence(floor(y1 / cell_height), floor(y2 / cell_height))) AS cell_y"
    )
    cell_x_expr = "explode(sequence(floor(west / cell_width), floor(east / cell_width))) AS cell_x"
    return (
        shapes.selectExpr(*attributes, "posexplode(parts) AS (part_no, part)")
        .selectExpr(*attributes, "part_no", "posexplode(part) AS (ring_no, ring)")
        .selectExpr(
            *ring_key,
            "array_max(ring.x) - array_min(ring.x) width",
            f"{edges('ring')} edges",
        )
        .selectExpr(
            *ring_key,
            f"{_grid_step('width / 4')} AS cell_width",
            f"{_grid_step(mean_edge_height)} AS cell_height",
            "edges",
        )
        .selectExpr(*ring_key, *_GRID_KEY, "inline(edges)")
        .selectExpr("*", cell_y_expr)
        .groupBy(*ring_key, *_GRID_KEY, "cell_y")
        .agg(
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            F.expr("min(least(x1, x2)) AS west"),
            F.expr("max(greatest(x1, x2)) AS east"),
        )
        .selectExpr("*", cell_x_expr)
    )


def _find_ray_crossings(
    points: DataFrame, grids: Column, strips: DataFrame, kept: list[str]
) -> DataFrame:
    """Return one row for each edge that a point lies on or that its eastward ray crosses."""
    return (
        drop_missing_coordinates(points)
        .select("*", F.inline(grids))
        .selectExpr(
            "*",
            "floor(lon / cell_width) AS cell_x",
            "floor(lat / cell_height) AS cell_y",
        )
        .join(strips, _CELL_KEY)
        .filter("lon >= west AND lon <= east")
        .selectExpr(*kept, "ring_no", "lon", "lat", "inline(edges)")
        .filter(f"{_CROSSES_RAY} OR {_ON_EDGE}")
        .selectExpr(*kept, "ring_no", f"{_ON_EDGE} AS on_edge")
    )


class PolygonIndex:
    """A grid index of polygon edge strips, reusable across joins with multiple point tables."""

    def __init__(self, shapes: DataFrame):
        """Index shapes by `parts` (in degrees); the other columns must uniquely identify a shape."""
        self._attributes = [name for name in shapes.columns if name != "parts"]
        strips = materialize(_build_edge_strips(shapes, self._attributes))
        size_expr = f"{total_bytes_expr(strips.drop('edges'))} + {_EDGE_BYTES} * sum(size(edges)) AS size"
        grids = sorted(
            strips.groupBy(*_GRID_KEY).agg(F.expr(size_expr)).collect(),
            key=lambda g: g.size,
        )
        # Broadcast the grids with the least data, so points are shuffled only for the few large ones.
        num_broadcast = bisect(
            list(accumulate(grid.size for grid in grids)), BROADCAST_BYTES
        )
        self._joins = []
        for group in filter(None, (grids[:num_broadcast], grids[num_broadcast:])):
            grid_array = constant(
                [{name: grid[name] for name in _GRID_KEY} for grid in group],
                _GRIDS_TYPE,
            )
            group_strips = strips.filter(
                F.array_contains(grid_array, F.struct(*_GRID_KEY))
            )
            self._joins.append(
                (
                    grid_array,
                    broadcast_if_small(group_strips, sum(g.size for g in group)),
                )
            )
        self._joins = self._joins or [(constant([], _GRIDS_TYPE), strips)]

    def summarize(self, points: DataFrame, aggregates: dict[str, str]) -> DataFrame:
        """Aggregate, for each point, the attributes of the polygons that contain it.

        `points` must have id, lon and lat. All columns except lon and lat are preserved and must
        uniquely identify a point. A polygon contains the points inside its exterior ring and
        outside its holes, excluding boundary points. A shape counts twice if two of its polygons
        overlap at the point. Each point also gets one row of null attributes, so that unmatched
        points are retained.
        """
        point_key = [name for name in points.columns if name not in ("lon", "lat")]
        group_cols = [*point_key, *self._attributes, "part_no"]
        crossings = [
            _find_ray_crossings(points, grids, strips, group_cols)
            for grids, strips in self._joins
        ]
        return (
            reduce(DataFrame.union, crossings)
            .unionByName(points.select(point_key), allowMissingColumns=True)
            .repartition("id")
            .groupBy(*group_cols)
            .agg(F.expr(f"{_CONTAINED} AS contained"))
            .filter("contained OR part_no IS NULL")
            .groupBy(*point_key)
            .agg(*[F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()])
        )
