"""Tests for the spatial operators, using tiny block limits to force the large-data code paths."""

import numpy as np
import pandas as pd
import pytest

from landloom import storage
from landloom.functions.geometry import POLYGONS, parse_geometries
from landloom.operators import containment, rectangles
from landloom.operators.blocks import BlockJoin, BlockLimits
from landloom.operators.box_counts import SiteIndex
from landloom.operators.box_medians import approximate_box_medians, box_medians
from landloom.operators.containment import PolygonIndex
from landloom.operators.nearest import SEGMENT_COLUMNS, SegmentIndex
from landloom.storage import materialize
from tests.brute_force import places
from tests.compare import assert_frames_equal, collect_as_pandas
from tests.plain_geometry import (
    distance_to_shape,
    bounding_box_mask,
    compute_masked_medians,
)

SINGLE_BLOCK_LIMITS = BlockLimits()


def make_skewed_points(size: int, seed: int) -> pd.DataFrame:
    """Generate equal shares of coincident, clustered and scattered points.

    The first five points are outliers or have a missing coordinate.
    """
    rng = np.random.default_rng(seed)
    stddev = np.resize([0, 0.01, 0.15], size)[:, None]
    coords = (rng.normal(size=(size, 2)) * stddev + (-3.7, 40.4)).round(4)
    coords[:5] = [(0, 0), (-179, 89), (1e15, -1e15), (np.nan, 40.4), (-3.7, np.nan)]
    points = (
        pd.DataFrame(coords, columns=["lon", "lat"]).rename_axis("id").reset_index()
    )
    return points.astype({"id": str})


def test_block_join_respects_limits_and_joins_each_pair_once(spark):
    probes_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id % 40) AS key")
    items_df = spark.range(6000).selectExpr(
        "id AS item", "if(id % 3 = 0, 0, id % 30) AS key"
    )

    def get_block_sizes(probes, items):
        return {
            "probes": [probes.num_rows] * len(probes),
            "items": [items.num_rows] * len(probes),
        }

    block_join = BlockJoin.measure(
        probes_df, items_df, ["key"], BlockLimits(probes=200, items=400)
    )
    block_sizes = collect_as_pandas(
        block_join.apply(get_block_sizes, ["id", "key"], "probes bigint, items bigint")
    )
    assert (
        block_sizes["probes"].max() < 1.2 * 200
        and block_sizes["items"].max() < 1.2 * 400
    )
    match_counts = block_sizes.groupby(["id", "key"], as_index=False)["items"].sum()
    assert len(match_counts) == 3000
    assert (
        match_counts["items"]
        == match_counts.key.map(collect_as_pandas(items_df).key.value_counts()).fillna(
            0
        )
    ).all()


@pytest.mark.parametrize(
    "limits", [SINGLE_BLOCK_LIMITS, BlockLimits(100, 250)], ids=["shared", "cells"]
)
def test_nearest_segments(spark, limits):
    points = make_skewed_points(600, 1)
    starts = places(make_skewed_points(900, 2)[5:])
    lengths = np.resize([0, 0.002, 0, 0.05], len(starts))[:, None]
    ends = starts + np.random.default_rng(3).normal(size=starts.shape) * lengths
    segments = pd.DataFrame(np.hstack([starts, ends]), columns=SEGMENT_COLUMNS)
    segments["layer"] = np.resize(["stops", "lines"], len(ends))
    segments["feature"] = segments.index
    segments.loc[0, "layer"] = "lone"

    index = SegmentIndex(spark.createDataFrame(segments), limits)
    result = index.nearest(spark.createDataFrame(points))
    result = collect_as_pandas(
        result.selectExpr("id", "explode_outer(nearest)").select("id", "key", "value.*")
    )
    assert sorted(result[result.key.isna()].id) == ["3", "4"]
    for layer, layer_segments in segments.groupby("layer"):
        matches = points.dropna().merge(result[result.key == layer], how="left")
        lines = layer_segments[SEGMENT_COLUMNS].to_numpy().reshape(-1, 2, 2)
        dist2 = (
            np.array([distance_to_shape(places(matches), [[line]]) for line in lines])
            ** 2
        )
        matched_dist2 = dist2[
            layer_segments.index.get_indexer(matches.feature), range(len(matches))
        ]
        np.testing.assert_allclose(
            [matches.dist2, matched_dist2], [dist2.min(axis=0)] * 2, 1e-9, 1e-20
        )


def test_nearest_breaks_ties_across_blocks_by_smallest_feature_id(spark):
    circle = [
        (x, y) for x in range(-25, 26) for y in range(-25, 26) if x * x + y * y == 625
    ]
    rows = [("ring", *map(float, point * 2), 100 - i) for i, point in enumerate(circle)]
    segments_df = spark.createDataFrame(rows, ["layer", *SEGMENT_COLUMNS, "feature"])
    centre_df = spark.createDataFrame([("centre", 0.0, 0.0)], ["id", "lon", "lat"])
    (result,) = (
        SegmentIndex(segments_df, BlockLimits(10, 4)).nearest(centre_df).collect()
    )
    assert result.nearest == {"ring": (625, 101 - len(circle))}


@pytest.mark.parametrize(
    "limits",
    [SINGLE_BLOCK_LIMITS, BlockLimits(200, 200), BlockLimits(200, 40)],
    ids=["shared", "blocks", "slabs"],
)
def test_box_counts(spark, limits):
    points = make_skewed_points(600, 4)
    sites = make_skewed_points(1200, 5)
    sites["layer"] = np.resize([0, 2], len(sites))
    sites.loc[5:8, ["lon", "lat"]] = [
        (2 / 85, 0),
        (-2 / 85, 2 / 111),
        (2.0001 / 85, 0),
        (0, 0),
    ]
    index = SiteIndex(spark.createDataFrame(sites), 3, limits)
    counts_df = index.count_near(spark.createDataFrame(points), 2)
    result = points.merge(collect_as_pandas(counts_df.select("id", "counts")))
    in_box = bounding_box_mask(places(points), places(sites), 2)
    np.testing.assert_array_equal(
        np.stack(result.counts), in_box @ np.eye(3)[sites.layer]
    )


@pytest.mark.parametrize(
    "limits", [SINGLE_BLOCK_LIMITS, BlockLimits(500, 60)], ids=["tiles", "crowded"]
)
def test_box_medians(spark, limits):
    points = make_skewed_points(300, 6)
    neighbours = make_skewed_points(900, 7)
    rng = np.random.default_rng(8)
    neighbours["year"] = rng.choice(
        [1950, 1980, 1981, 2000, np.nan, np.inf], len(neighbours)
    )
    neighbours["size"] = rng.normal(neighbours.lon, 0.05)
    neighbours["absent"] = np.nan
    value_columns = ["year", "size", "absent"]

    in_box = bounding_box_mask(places(points), places(neighbours), 7)
    expected_df = points[["id"]].assign(neighbours=in_box.sum(axis=1))
    for column in value_columns:
        expected_df[f"{column}_median"] = compute_masked_medians(
            neighbours[column], in_box
        )
    input_dfs = (
        materialize(spark.createDataFrame(pdf)) for pdf in (points, neighbours)
    )
    assert_frames_equal(
        box_medians(*input_dfs, value_columns, 7, limits).drop("lon", "lat"),
        expected_df,
    )


def test_approximate_medians_have_low_rank_error_in_dense_areas(spark):
    points = make_skewed_points(12_000, 9)
    points["size"] = np.random.default_rng(10).normal(points.lon, 0.01)
    points["rare"] = points["size"].where((points.lon + 3.7).abs() < 0.03)
    points_df = materialize(spark.createDataFrame(points))
    medians_df = approximate_box_medians(
        points_df, ["size", "rare"], 7, cell_sample=1000
    )
    sample = points.merge(
        collect_as_pandas(medians_df.select("id", "size_median", "rare_median"))
    )[::10]
    in_box = bounding_box_mask(places(sample), places(points), 7)
    for column in ("size", "rare"):
        values = np.where(in_box, points[column], np.nan)
        estimates = sample[[f"{column}_median"]].values
        valid_counts = np.isfinite(values).sum(axis=1)
        min_tail_counts = np.minimum(
            (values <= estimates).sum(1), (values >= estimates).sum(1)
        )
        np.testing.assert_array_equal(min_tail_counts > 0, valid_counts > 0)
        np.testing.assert_array_equal(np.isnan(estimates[:, 0]), valid_counts == 0)
        assert (min_tail_counts >= 0.45 * valid_counts).mean() >= 0.99


@pytest.mark.parametrize("size", [0, 1, 2, 64, 700])
def test_weighted_medians_in_rectangles(size):
    rng = np.random.default_rng(size)
    x, y, values = rng.integers(0, 20, (3, size)).astype(float)
    weights = rng.integers(1, 4, size)
    (west, south), (east, north) = np.sort(rng.integers(0, 20, (2, 2, 500)), axis=0)
    medians = rectangles.median_inside(x, y, weights, values, west, east, south, north)
    for i, median in enumerate(medians):
        in_box = (west[i] <= x) & (x <= east[i]) & (south[i] <= y) & (y <= north[i])
        np.testing.assert_equal(
            median, pd.Series(values.repeat(weights * in_box)).median()
        )


def test_lower_and_upper_medians_share_range_counts(monkeypatch):
    rng = np.random.default_rng(1)
    (x, y, values), unit_weights = rng.random((3, 4000)), np.ones(4000, np.int64)
    values[::7] = np.nan
    west, south = rng.random((2, 1000)) / 2
    east, north = west + 0.5, south + 0.5
    query_counts = []
    original_weigh = rectangles._weigh

    def weigh_spy(x_axis, y_axis, weights):
        query_counts.append(x_axis.spans.shape[1])
        return original_weigh(x_axis, y_axis, weights)

    monkeypatch.setattr(rectangles, "_weigh", weigh_spy)
    medians = rectangles.median_inside(
        x, y, unit_weights, values, west, east, south, north
    )
    assert max(query_counts) == len(west)
    for i, median in enumerate(medians):
        in_box = (west[i] <= x) & (x <= east[i]) & (south[i] <= y) & (y <= north[i])
        assert median == np.nanmedian(values[in_box])


def test_containment_with_partial_shuffle_join_and_mixed_polygon_sizes(
    spark, monkeypatch
):
    for module in (storage, containment):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 1500)
    diamonds = [
        (r, f"POLYGON (({r} 0, 0 {r}, -{r} 0, 0 -{r}, {r} 0))")
        for r in (2**-30, 1.0, 1e9)
    ]
    polygons_df = parse_geometries(
        spark.createDataFrame(diamonds, "r double, wkt string"), POLYGONS, False
    )
    coords = [
        (0.0, 0.0),
        (0.25, 0.0),
        (0.5, -0.5),
        (0.0, 1.0),
        (1e9, 0.0),
        (1e300, 0.0),
    ]
    points_df = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(coords)], ["id", "lon", "lat"]
    )
    counts_df = PolygonIndex(polygons_df.select("r", "parts")).summarize(
        points_df, {"areas": "count(r)"}
    )
    assert [row.areas for row in sorted(counts_df.collect())] == [3, 2, 1, 1, 0, 0]
