"""Count the targets in each point's bounding box without materializing point-target pairs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.functions.values import HAS_COORDINATES, double, drop_missing_coordinates
from landloom.operators.blocks import BlockJoin, BlockLimits, Items, arrays
from landloom.operators.boxes import KM_PER_DEGREE, BOUND_COLUMNS, TILE_KEY, Box
from landloom.operators.rectangles import count_inside
from landloom.storage import prepare_lookup_table, materialize_columns

# Maximum number of slabs per axis when partitioning a skewed group.
MAX_SLABS = 1024
# Slab partitioning sends a rectangle to up to five blocks, so it only pays off for larger groups.
SLAB_BLOCKS = 5

_COUNTS = "counts array<bigint>"


class SiteIndex:
    """An index of distinct positions (sites) per layer, each weighted by its target count."""

    def __init__(
        self, targets: DataFrame, layers: int, limits: BlockLimits = BlockLimits()
    ):
        """Index targets with lon, lat and `layer` columns, where `0 <= layer < layers`."""
        positions = drop_missing_coordinates(targets).selectExpr(
            "layer", "lon AS x", "lat AS y"
        )
        sites = positions.groupBy("layer", "x", "y").agg(F.expr("count(*) AS weight"))
        self._sites = Items.store(sites, limits)
        self._layers = layers

    @property
    def reads_once(self) -> bool:
        """Whether the sites are broadcast, so the points need no sizing pass or shuffle."""
        return self._sites.shared is not None

    def count_near(self, points: DataFrame, km: float) -> DataFrame:
        """Add `counts`, the exact number of targets per layer within `km` of each point.

        `points` must be distinct rows with id, lon and lat. Points without coordinates get zeros.
        """
        box = Box(km)
        sites = self._sites
        layers = self._layers
        if sites.shared:
            count_fn = partial(_count_block, layers)
            return sites.search_shared(
                box.around(points), count_fn, points.columns, _COUNTS
            )
        positions = sites.rows.withColumnsRenamed({"x": "lon", "y": "lat"})
        tiled_sites = box.spread(positions, "layer", "weight")
        tile_join = BlockJoin.measure(
            box.around(points), tiled_sites, TILE_KEY, sites.limits
        )
        return count_in_rectangles(tile_join, layers, points.columns)


def count_in_rectangles(
    block_join: BlockJoin, layers: int, keep_cols: Sequence[str]
) -> DataFrame:
    """Sum, per layer, the weights of the sites (x, y) inside each rectangle of the same group.

    Returns `counts` and the rectangles' `keep_cols`, which must uniquely identify each rectangle.
    """
    count_fn = partial(_count_block, layers)
    unskewed_counts = block_join.uncrowded().apply(count_fn, keep_cols, _COUNTS)
    if not block_join.splits_items:
        return unskewed_counts
    row_expr = f"struct({', '.join(keep_cols)}) AS row"
    rectangles = block_join.probes.selectExpr(
        "id", *block_join.keys, *BOUND_COLUMNS, row_expr
    )
    skewed_join = replace(block_join.crowded(), probes=rectangles)
    if block_join.most_items > SLAB_BLOCKS * block_join.limits.items:
        skewed_join = _partition_into_slabs(skewed_join)
    sum_expr = f"array({', '.join(f'sum(counts[{layer}])' for layer in range(layers))}) AS counts"
    skewed_counts = (
        skewed_join.apply(count_fn, ["row"], _COUNTS)
        .groupBy("row")
        .agg(F.expr(sum_expr))
    )
    return unskewed_counts.union(skewed_counts.select("row.*", "counts"))


def _count_block(
    layers: int, rectangles: pa.Table, sites: pa.Table
) -> dict[str, pa.Array]:
    bounds = arrays(rectangles, *BOUND_COLUMNS)
    site_layers, *columns = arrays(sites, "layer", "x", "y", "weight")
    counts = np.zeros((rectangles.num_rows, layers), np.int64)
    for layer in np.unique(site_layers):
        site_indices = np.flatnonzero(site_layers == layer)
        counts[:, layer] = count_inside(
            *[column[site_indices] for column in columns], *bounds
        )
    offsets = np.arange(rectangles.num_rows + 1, dtype=np.int32) * layers
    return {"counts": pa.ListArray.from_arrays(offsets, counts.ravel())}


def _compute_slab_boundaries(block_join: BlockJoin) -> DataFrame:
    """Compute the x and y quantiles that split each group into slabs of about half a block."""
    percentiles = (
        f"array({', '.join(double(i / MAX_SLABS) for i in range(1, MAX_SLABS))})"
    )
    stride = f"greatest(floor({MAX_SLABS * block_join.limits.items}L / (2 * sites)), 1)"
    _, sites = block_join.sides()
    quantiles = sites.groupBy(*block_join.keys).agg(
        F.count("*").alias("sites"),
        *[
            F.expr(f"percentile_approx({axis}, {percentiles}) AS {axis}")
            for axis in "xy"
        ],
    )
    boundaries = [
        f"filter({axis}, (cut, i) -> (i + 1) % {stride} = 0) AS {axis}_cuts"
        for axis in "xy"
    ]
    return prepare_lookup_table(quantiles.selectExpr(*block_join.keys, *boundaries))


def _slab_index(value_col: str, boundaries_col: str) -> str:
    """Build a SQL expression that counts the boundaries at or below a value by binary search."""
    steps = ", ".join(
        str(MAX_SLABS >> shift) for shift in range(1, MAX_SLABS.bit_length())
    )
    step_expr = f"if(get({boundaries_col}, passed + step - 1) <= {value_col}, passed + step, passed)"
    return f"aggregate(array({steps}), 0, (passed, step) -> {step_expr})"


def _partition_into_slabs(block_join: BlockJoin) -> BlockJoin:
    """Decompose each range count on a skewed group into at most five counts on small groups.

    Sites are partitioned into grid columns and grid rows. Each rectangle then consists of the two
    columns containing its west and east edges, the two rows containing its south and north edges
    (between those columns), and the fully covered interior cells, which need only their totals.
    """
    keys = block_join.keys
    boundaries = _compute_slab_boundaries(block_join)
    sites = (
        block_join.items.join(boundaries, keys)
        .selectExpr(
            "*",
            f"{_slab_index('x', 'x_cuts')} AS i",
            f"{_slab_index('y', 'y_cuts')} AS j",
        )
        .selectExpr(
            *keys,
            "layer",
            "weight",
            """stack(3,
                'column', i, x, y,
                'row', j, double(i), y,
                'grid', 0, double(i), double(j)
            ) AS (sheet, slab, x, y)""",
        )
        .groupBy(*keys, "sheet", "slab", "layer", "x", "y")
        .agg(F.sum("weight").alias("weight"))
    )
    rectangles = (
        block_join.probes.join(boundaries, keys)
        .selectExpr(
            *block_join.probes.columns,
            f"{_slab_index('west', 'x_cuts')} AS i0",
            f"{_slab_index('east', 'x_cuts')} AS i1",
            f"{_slab_index('south', 'y_cuts')} AS j0",
            f"{_slab_index('north', 'y_cuts')} AS j1",
        )
        .selectExpr(
            *[name for name in block_join.probes.columns if name not in BOUND_COLUMNS],
            """stack(5,
                true, 'column', i0, west, east, south, north,
                i1 > i0, 'column', i1, west, east, south, north,
                i1 > i0 + 1, 'row', j0, i0 + 1D, i1 - 1D, south, north,
                i1 > i0 + 1 AND j1 > j0, 'row', j1, i0 + 1D, i1 - 1D, south, north,
                i1 > i0 + 1 AND j1 > j0 + 1, 'grid', 0, i0 + 1D, i1 - 1D, j0 + 1D, j1 - 1D
            ) AS (needed, sheet, slab, west, east, south, north)""",
        )
        .filter("needed")
        .drop("needed")
    )
    keys = [*keys, "sheet", "slab"]
    return BlockJoin.measure(
        rectangles, materialize_columns(sites), keys, block_join.limits
    )


def approximate_neighbour_counts(
    points: DataFrame, km: float, tolerance: float = 0.05
) -> DataFrame:
    """Estimate the number of points within `km` of each point from grid cell counts.

    The estimate is the exact count for a box whose edges are off by at most `tolerance * km`.
    Returns id and neighbours, which is 0 for points without coordinates.
    """
    radius = int(1 / (2 * tolerance) + 0.5)
    cell_km = km / (radius + 0.5)
    points = points.selectExpr(
        "id",
        *[
            f"if({HAS_COORDINATES}, rint({axis} * {double(scale / cell_km)}) + 0D, NULL) AS cell_{axis}"
            for axis, scale in KM_PER_DEGREE.items()
        ],
    )
    cell_key = ["cell_lon", "cell_lat"]
    nearby_lons = f"array_distinct(transform(sequence({-radius}, {radius}), step -> cell_lon + step))"
    strip_counts = (
        points.dropna(subset=cell_key)
        .groupBy(*cell_key)
        .count()
        .selectExpr(
            "cell_lon AS source",
            f"explode({nearby_lons}) AS cell_lon",
            "cell_lat",
            "count",
        )
        .groupBy(*cell_key)
        .agg(
            F.sum("count").alias("strip"),
            F.expr("bool_or(source = cell_lon) AS occupied"),
        )
    )
    lat_window = (
        Window.partitionBy("cell_lon").orderBy("cell_lat").rangeBetween(-radius, radius)
    )
    totals = strip_counts.withColumn("total", F.sum("strip").over(lat_window)).filter(
        "occupied"
    )
    return points.join(
        prepare_lookup_table(totals.select(*cell_key, "total")), cell_key, "left"
    ).selectExpr("id", "coalesce(total, 0) AS neighbours")
