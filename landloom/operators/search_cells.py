"""Partition points into spatial cells, each with all candidate nearest segments for its points.

Any vertex of a layer gives an upper bound on the distance to that layer's nearest segment. A cell
with too many segments for one task is split into child cells, and each child uses such *reference
vertices* to prune its candidate segments. There is no fixed search radius, so the result is exact.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import HAS_COORDINATES, is_finite
from landloom.operators.blocks import BlockJoin, BlockLimits
from landloom.storage import prepare_lookup_table, materialize, materialize_columns

# Grid size per axis for splitting an oversized cell into children, and each child into patches.
FAN_OUT = 6
# Cells that are still oversized after this many splits are searched in multiple blocks instead.
MAX_SPLIT_DEPTH = 11
# Prevents rounding error from pruning segments that are as close as a reference vertex.
TOLERANCE_FACTOR = 1 + 1e-9

_NUM_PATCHES = FAN_OUT * FAN_OUT
_BOUND_COLUMNS = ["west", "east", "south", "north"]


def partition_into_cells(
    points: DataFrame, segments: DataFrame, limits: BlockLimits
) -> BlockJoin:
    """Assign a `cell` join key to points (id, lon, lat) and segments (layer, x1, y1, x2, y2).

    Cell 1 is the root. Points without valid coordinates stay in cell 0, which has no segments.
    """
    join_sides = (
        points.selectExpr("*", f"bigint({HAS_COORDINATES}) AS cell"),
        segments.selectExpr("*", f"bigint({is_finite('x1')}) AS cell"),
    )
    leaf_sides = []
    for _ in range(MAX_SPLIT_DEPTH):
        cell_join = BlockJoin.measure(*join_sides, ["cell"], limits)
        if not cell_join.splits_items:
            break
        points, segments = cell_join.crowded().sides()
        extents = prepare_lookup_table(_compute_extents(points, "cell"))
        if extents.filter("west < east OR south < north").isEmpty():
            break
        leaf_sides.append(cell_join.uncrowded().sides())
        join_sides = _split_cells(points, segments, extents)
    points, segments = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(join_sides, *leaf_sides)
    )
    return BlockJoin.measure(points, segments, ["cell"], limits)


def _compute_extents(points: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        "min(lon) AS west",
        "max(lon) AS east",
        "min(lat) AS south",
        "max(lat) AS north",
    )
    return points.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _with_patch(df: DataFrame, extents: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add the nearest grid `patch` and `child`, and `off_centre` (distance to the patch centre)."""

    def to_grid_coord(coord: str, origin: str) -> str:
        fraction = (
            f"try_divide({coord} - {origin}, greatest(east - west, north - south))"
        )
        return f"nanvl(coalesce({fraction}, 0), 0) * {_NUM_PATCHES}"

    return (
        df.join(extents, "cell")
        .selectExpr(
            *df.columns,
            f"{to_grid_coord(x_col, 'west')} AS u",
            f"{to_grid_coord(y_col, 'south')} AS v",
        )
        .selectExpr(
            "*",
            f"floor(least(greatest(u, 0), {_NUM_PATCHES - 1})) AS i",
            f"floor(least(greatest(v, 0), {_NUM_PATCHES - 1})) AS j",
        )
        .selectExpr(
            *df.columns,
            f"(cell * {FAN_OUT} + i DIV {FAN_OUT}) * {FAN_OUT} + j DIV {FAN_OUT} AS child",
            f"i * {_NUM_PATCHES} + j AS patch",
            "abs(u - i - 0.5D) + abs(v - j - 0.5D) AS off_centre",
        )
    )


def _find_reference_vertices(patches: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each child cell's extent and, per layer, the vertex (x, y) closest to its centre."""
    agg_exprs = (
        "min(west) AS west",
        "max(east) AS east",
        "min(south) AS south",
        "max(north) AS north",
    )
    child_extents = prepare_lookup_table(
        patches.groupBy("cell", "child").agg(*map(F.expr, agg_exprs))
    )
    centre_distance = "abs(x - (west + east) / 2) + abs(y - (south + north) / 2)"
    return (
        vertices.drop("child")
        .join(child_extents, "cell")
        .groupBy(*child_extents.columns, "layer")
        .agg(F.expr(f"min_by(struct(x, y), {centre_distance}) AS witness"))
        .select(*child_extents.columns, "layer", "witness.*")
    )


def _compute_search_bounds(patches: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return a bounding box per child and layer that intersects every point's nearest segment."""
    max_distance = "hypot(greatest(x - west, east - x), greatest(y - south, north - y))"
    return (
        patches.join(vertices, "child")
        .groupBy("child", "layer", *_BOUND_COLUMNS)
        .agg(F.expr(f"min({max_distance}) * {TOLERANCE_FACTOR}D AS reach"))
        .groupBy("child", "layer")
        .agg(
            F.expr("min(west - reach) AS x_from"),
            F.expr("max(east + reach) AS x_to"),
            F.expr("min(south - reach) AS y_from"),
            F.expr("max(north + reach) AS y_to"),
        )
    )


def _min_distance_margin(axis: str, *edges: str) -> str:
    """Build SQL for the minimum distance margin over a cell's edges on one axis.

    The margin is the segment's squared distance to an edge minus that of the reference vertex.
    """
    low = f"least({axis}1, {axis}2)"
    high = f"greatest({axis}1, {axis}2)"
    margins = []
    for edge in edges:
        seg_dist = f"greatest({low} - {edge}, {edge} - {high}, 0D)"
        ref_dist = f"({edge} - {axis})"
        margins.append(
            f"nanvl({seg_dist} * {seg_dist} - {TOLERANCE_FACTOR}D * {ref_dist} * {ref_dist}, double('-inf'))"
        )
    return f"least({', '.join(margins)})"


def _split_cells(
    points: DataFrame, segments: DataFrame, extents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign points to child cells, and replicate segments to the children that need them.

    The search bounds prune most of a dense layer. A distant layer is pruned by the reference
    vertex: a segment that is farther than that vertex from all four corners of a child is also
    farther from every point inside it.
    """

    def rekey_by_child(df: DataFrame, template_df: DataFrame) -> DataFrame:
        return df.selectExpr(*template_df.drop("cell").columns, "child AS cell")

    assigned_points = materialize_columns(
        _with_patch(points, extents, "lon", "lat").drop("off_centre")
    )
    patches = materialize(_compute_extents(assigned_points, "cell", "child", "patch"))
    vertices = materialize(
        _with_patch(segments, extents, "x1", "y1")
        .groupBy("cell", "child", "layer", "patch")
        .agg(
            F.expr("min_by(x1, off_centre) AS x"), F.expr("min_by(y1, off_centre) AS y")
        )
    )
    ref_vertices = materialize(_find_reference_vertices(patches, vertices))
    vertex_dfs = [
        df.select("child", "layer", "x", "y") for df in (vertices, ref_vertices)
    ]
    bounds = ref_vertices.join(
        _compute_search_bounds(patches, vertex_dfs[0].union(vertex_dfs[1])),
        ["child", "layer"],
    )
    candidates = segments.join(prepare_lookup_table(bounds), ["cell", "layer"]).filter(
        "greatest(x1, x2) >= x_from AND least(x1, x2) <= x_to"
        " AND greatest(y1, y2) >= y_from AND least(y1, y2) <= y_to"
        f" AND {_min_distance_margin('x', 'west', 'east')} <= -{_min_distance_margin('y', 'south', 'north')}"
    )
    return rekey_by_child(assigned_points, points), materialize_columns(
        rekey_by_child(candidates, segments)
    )
