"""Compute medians over each point's bounding box without materializing point-neighbour pairs."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions.values import (
    HAS_COORDINATES,
    double,
    finite_or_null,
    drop_missing_coordinates,
)
from landloom.operators.blocks import BlockJoin, BlockLimits, arrays
from landloom.operators.box_counts import count_in_rectangles
from landloom.operators.boxes import KM_PER_DEGREE, BOUND_COLUMNS, TILE_KEY, Box
from landloom.operators.ranking import ordered_rank, random_fraction
from landloom.operators.rectangles import (
    RangeQueryIndex,
    median_inside,
    select_kth_inside,
)
from landloom.storage import prepare_lookup_table, materialize_columns

DEFAULT_BLOCK_LIMITS = BlockLimits(probes=250_000, items=2_000_000)
# Each pass over a skewed tile narrows the value range by up to this factor.
NARROWING_FACTOR = 16
# Sampling this many values per cell keeps the median's average rank error below 1%.
CELL_SAMPLE_SIZE = 4096

_RUN_KEY = [*TILE_KEY, "variable", "run"]


def box_medians(
    points: DataFrame,
    neighbours: DataFrame,
    variables: Sequence[str],
    km: float,
    limits: BlockLimits = DEFAULT_BLOCK_LIMITS,
) -> DataFrame:
    """Add the number of `neighbours` within `km` of each point, and their exact medians.

    Both DataFrames need a unique id, lon and lat. Each variable produces a `<variable>_median`
    column, which ignores missing values and averages the two middle values if the count is even.
    """
    box, keep_cols = Box(km), points.columns
    values = box.spread(
        neighbours,
        "hash(id) AS tie",
        *[f"{finite_or_null(v)} AS {v}" for v in variables],
    )
    tile_join = BlockJoin.measure(box.around(points), values, TILE_KEY, limits)
    result_ddl = f"neighbours bigint, {_median_schema(variables)}"
    medians = tile_join.uncrowded().apply(
        partial(_exact_block_medians, variables), keep_cols, result_ddl
    )
    if not tile_join.splits_items:
        return medians

    boxes, values = tile_join.crowded().sides()
    sites = values.groupBy(*TILE_KEY, "x", "y").agg(
        F.expr("0 AS layer"), F.expr("count(*) AS weight")
    )
    sites = BlockJoin.measure(boxes, materialize_columns(sites), TILE_KEY, limits)
    counts = count_in_rectangles(sites, 1, keep_cols).selectExpr(
        *keep_cols, "counts[0] AS neighbours"
    )
    skewed_medians = _skewed_tile_medians(
        boxes, values, variables, tile_join.most_items, limits
    )
    return medians.unionByName(counts.join(skewed_medians, "id", "left"))


def approximate_box_medians(
    points: DataFrame,
    variables: Sequence[str],
    km: float,
    cell_sample: int = CELL_SAMPLE_SIZE,
) -> DataFrame:
    """Estimate each point's neighbourhood medians, with bounded cost regardless of density.

    The map is divided into square cells of side `km`. Where a cell has many more than `cell_sample`
    values of a variable, they are sampled at a rate of 1/n and given weight n. Sparse areas stay
    exact, and an estimate always lies within the range of the true neighbours' values.
    """
    box, keep_cols = Box(km), points.columns
    cell_exprs = {
        f"cell_{axis}": f"floor({axis} / {double(box.reach(axis))})"
        for axis in KM_PER_DEGREE
    }
    values = drop_missing_coordinates(points).selectExpr(
        "id",
        "lon",
        "lat",
        *[f"{sql} AS {name}" for name, sql in cell_exprs.items()],
        *[f"{finite_or_null(name)} AS {name}" for name in variables],
    )
    weights = [
        f"greatest(count({name}) DIV {cell_sample}, 1) {name}_weight"
        for name in variables
    ]
    weights = prepare_lookup_table(
        values.groupBy(*cell_exprs).agg(*map(F.expr, weights))
    )
    sample_exprs = [
        f"if(draw * {name}_weight < 1, {name}, NULL) AS {name}" for name in variables
    ]
    sample = box.spread(
        values.join(weights, list(cell_exprs)).withColumn(
            "draw", random_fraction(0, "id")
        ),
        *sample_exprs,
        *[f"{name}_weight" for name in variables],
    ).dropna("all", subset=list(variables))
    tile_join = BlockJoin.measure(
        box.around(points), sample, TILE_KEY, DEFAULT_BLOCK_LIMITS
    )
    if tile_join.splits_items:
        return box_medians(points, points, variables, km).drop("neighbours")

    estimates = tile_join.apply(
        partial(_sampled_block_medians, variables), keep_cols, _median_schema(variables)
    )
    estimates = materialize_columns(estimates)
    # A box that barely overlaps a dense cell may miss its sample, so recompute null medians exactly.
    needs_exact = f"{HAS_COORDINATES} AND ({' OR '.join(f'{name}_median IS NULL' for name in variables)})"
    if estimates.filter(needs_exact).isEmpty():
        return estimates
    exact_medians = box_medians(
        estimates.filter(needs_exact).select(keep_cols), points, variables, km
    )
    return estimates.filter(f"NOT ({needs_exact})").unionByName(
        exact_medians.drop("neighbours")
    )


def _median_schema(variables: Sequence[str]) -> str:
    return ", ".join(f"{name}_median double" for name in variables)


def _skewed_tile_medians(
    boxes: DataFrame,
    values: DataFrame,
    variables: Sequence[str],
    max_items: int,
    limits: BlockLimits,
) -> DataFrame:
    """Compute medians by id for tiles too large for one task, with up to `max_items` neighbours.

    Each tile is range-partitioned by value into runs of one block each. Distributed box counts
    narrow down which runs contain each box's median, until one run remains and a single task can
    select the value from it.
    """
    unpivot_expr = f"posexplode(array({', '.join(variables)})) AS (variable, value)"
    values = values.selectExpr(*TILE_KEY, "x", "y", "tie", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    values = materialize_columns(
        ordered_rank(values, [*TILE_KEY, "variable"], ["value", "tie"])
    )
    variable_expr = f"explode(sequence(0, {len(variables) - 1})) AS variable"
    boxes = boxes.selectExpr(
        "id", *TILE_KEY, *BOUND_COLUMNS, "0L AS run", variable_expr
    )

    num_blocks = math.ceil(max_items / limits.items)
    num_passes = math.ceil(math.log(num_blocks, NARROWING_FACTOR))
    fanout = math.ceil(num_blocks ** (1 / num_passes))
    run_size = limits.items * fanout**num_passes
    for _ in range(num_passes):
        run_expr = f"rank DIV {run_size} AS run"
        layer_expr = f"rank % {run_size} DIV {run_size // fanout} AS layer"
        sites = values.selectExpr("*", run_expr, layer_expr).groupBy(
            *_RUN_KEY, "layer", "x", "y"
        )
        sites = materialize_columns(sites.agg(F.expr("count(*) AS weight")))
        run_join = BlockJoin.measure(boxes, sites, _RUN_KEY, limits)
        boxes = materialize_columns(
            _narrow_median_search(
                count_in_rectangles(run_join, fanout, boxes.columns), fanout
            )
        )
        run_size //= fanout

    values = values.selectExpr(
        *TILE_KEY, "variable", f"rank DIV {run_size} AS run", "x", "y", "value"
    )
    boxes = boxes.selectExpr(
        "id", *_RUN_KEY, *BOUND_COLUMNS, "explode(places) AS place"
    )
    run_join = BlockJoin.measure(boxes, values, _RUN_KEY, limits)
    middle_values = run_join.apply(
        _select_kth_in_block, ["id", "variable"], "value double"
    )
    median_exprs = [
        f"avg(value) FILTER (WHERE variable = {index}) AS {name}_median"
        for index, name in enumerate(variables)
    ]
    return middle_values.groupBy("id").agg(*map(F.expr, median_exprs))


def _narrow_median_search(counts_df: DataFrame, fanout: int) -> DataFrame:
    """Assign each box to the sub-runs holding its median ranks (`places`) and rebase the ranks."""

    def prefix_sum_expr(layer: int) -> str:
        return f"({' + '.join(['0L', *[f'counts[{i}]' for i in range(layer)]])})"

    if "places" not in counts_df.columns:
        total = prefix_sum_expr(fanout)
        counts_df = counts_df.selectExpr(
            "*", f"sequence(({total} - 1) DIV 2, {total} DIV 2) AS places"
        )
    stack_args = ", ".join(
        f"{n}, {prefix_sum_expr(n)}, counts[{n}]" for n in range(fanout)
    )
    ranks_expr = "filter(transform(places, p -> p - before), p -> p >= 0 AND p < inside) AS places"
    return (
        counts_df.selectExpr(
            "*", f"stack({fanout}, {stack_args}) AS (layer, before, inside)"
        )
        .filter(
            "inside > 0 AND before <= array_max(places) AND before + inside > places[0]"
        )
        .selectExpr(
            "id",
            *TILE_KEY,
            "variable",
            *BOUND_COLUMNS,
            f"run * {fanout} + layer AS run",
            ranks_expr,
        )
    )


def _median(
    boxes: pa.Table, values: pa.Table, name: str, weights: np.ndarray
) -> pa.Array:
    x, y, data = arrays(values, "x", "y", name)
    medians = median_inside(x, y, weights, data, *arrays(boxes, *BOUND_COLUMNS))
    return pa.array(medians, mask=np.isnan(medians))


def _exact_block_medians(
    variables: Sequence[str], boxes: pa.Table, values: pa.Table
) -> dict:
    unit_weights = np.ones(values.num_rows, np.int64)
    index = RangeQueryIndex(*arrays(values, "x", "y"), *arrays(boxes, *BOUND_COLUMNS))
    results = {"neighbours": index.counts(unit_weights)}
    for name in variables:
        medians = index.medians(
            unit_weights, *arrays(values, name), results["neighbours"]
        )
        results[f"{name}_median"] = pa.array(medians, mask=np.isnan(medians))
    return results


def _sampled_block_medians(
    variables: Sequence[str], boxes: pa.Table, values: pa.Table
) -> dict:
    return {
        f"{name}_median": _median(
            boxes, values, name, *arrays(values, f"{name}_weight")
        )
        for name in variables
    }


def _select_kth_in_block(boxes: pa.Table, values: pa.Table) -> dict:
    x, y, data = arrays(values, "x", "y", "value")
    unit_weights = np.ones(values.num_rows, np.int64)
    return {
        "value": select_kth_inside(
            x, y, unit_weights, data, *arrays(boxes, "place", *BOUND_COLUMNS)
        )
    }
