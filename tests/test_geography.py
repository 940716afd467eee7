"""Tests for the spatial queries against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from landloom.queries import geography
from landloom.schema import SHAPE_COLUMNS
from tests.brute_force import Expected, places
from tests.compare import assert_frames_equal, collect_as_pandas
from tests.plain_geometry import bounding_box_mask, compute_masked_medians

PER_PLOT_REFERENCES = {
    geography.nearest_transit_station: Expected.transit,
    geography.nearest_brand_stores: Expected.stores,
    geography.nearest_noise_zone: Expected.noise,
    geography.nearest_traffic_sensor: Expected.traffic,
    geography.plot_altitudes: Expected.altitudes,
    geography.road_distances: Expected.roads,
    geography.plot_zone_labels: Expected.zones,
    geography.plot_postal_codes: Expected.postal_codes,
    geography.plot_census_attributes: Expected.census_attributes,
    geography.neighbour_median_residuals: Expected.residuals,
    geography.new_plot_neighbour_residuals: lambda expected: expected.residuals("test"),
}


def nearby_plots_mask(expected, km: float) -> np.ndarray:
    return bounding_box_mask(places(expected.plots()), places(expected.plots()), km)


@pytest.mark.parametrize("query", PER_PLOT_REFERENCES, ids=lambda query: query.__name__)
def test_per_plot_query_matches_reference_without_cross_join(
    spark, inputs, expected, query, capsys
):
    result = query(spark, inputs)
    assert_frames_equal(result, PER_PLOT_REFERENCES[query](expected))
    result.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_nearest_poi_by_layer(spark, inputs, expected):
    layers = []
    for layer, pois in expected.anchors().groupby("layer"):
        nearest = expected.nearest(pois)
        layers.append(
            expected.per_plot(
                layer=layer, poi_fid=nearest.fid, poi_dist2=nearest.dist**2
            )
        )
    result = geography.nearest_poi_by_layer(spark, inputs)
    assert_frames_equal(result, pd.concat(layers).dropna(), ["id", "layer"])


def test_noise_percentiles(spark, inputs, expected):
    values = np.sort(expected.noise().noise_dist2.dropna())
    result = collect_as_pandas(geography.noise_distance_percentiles(spark, inputs))
    assert result.percentile_no.tolist() == list(range(1, 100))
    assert set(result.value_count) == {len(values)}
    assert set(result.within_threshold) == {(values <= 0.0016).sum()}
    low, high = (
        values[
            round_fn((result.percentile_no + offset) * len(values) / 100)
            .clip(1)
            .astype(int)
            - 1
        ]
        for round_fn, offset in ((np.floor, -0.5), (np.ceil, 0.5))
    )
    assert result.dist2_estimate.between(low * 0.999, high * 1.001).all()


def test_poi_counts_by_layer_also_writes_pivoted_table(spark, inputs, expected, output):
    wide_df = expected.poi_counts()
    long_df = (
        wide_df.set_axis(expected.plots().id).stack().reset_index(name="poi_count")
    )
    result = geography.poi_counts_by_layer(spark, inputs, output.path)
    assert_frames_equal(result, long_df.query("poi_count > 0"), ["id", "layer"])

    names = output.read_document("poi_columns")
    assert all(name.isascii() and name.isidentifier() for name in names.values())
    assert_frames_equal(
        output.read_table("poi_counts"),
        expected.per_plot(**wide_df.rename(columns=names)),
    )


def test_poi_counts_by_postal_code(spark, inputs, expected):
    result = geography.poi_counts_by_postal_code(spark, inputs)
    assert_frames_equal(result, expected.poi_counts_by_code(), ["postal_code", "layer"])


def test_postal_codes_without_census(spark, inputs, expected):
    counts = {
        f"{dataset}_plots": expected.postal_codes(dataset).postal_code.value_counts()
        for dataset in ("train", "test")
    }
    census_codes = expected.table("census").codigo_postal
    unmatched_df = (
        pd.DataFrame(counts).fillna(0).drop(census_codes, errors="ignore").reset_index()
    )
    assert_frames_equal(
        geography.postal_codes_without_census(spark, inputs),
        unmatched_df,
        ["postal_code"],
    )


def test_postal_code_profiles(spark, inputs, expected):
    profiles = (
        expected.plots()
        .groupby(expected.postal_codes().postal_code)
        .agg(
            plot_count=("id", "size"),
            top_class=("clase", lambda classes: classes.mode().min()),
            residential_share=(
                "clase",
                lambda classes: (classes == "RESIDENTIAL").mean(),
            ),
            median_year=("contructionyear", "median"),
        )
    )
    poi_totals = expected.poi_counts_by_code().groupby("postal_code").poi_count.sum()
    population = expected.sql("load_census").set_index("codigo_postal").poblacion_cp
    profiles["poi_total"] = poi_totals.reindex(profiles.index, fill_value=0)
    profiles["postal_area"] = expected.postal_areas().postal_area
    profiles["population_density"] = population / profiles.postal_area.replace(
        0, np.nan
    )
    result = geography.postal_code_profiles(spark, inputs)
    assert_frames_equal(result, profiles.reset_index(), ["postal_code"])


def test_plot_density(spark, inputs, expected):
    counts = nearby_plots_mask(expected, 5).sum(axis=1)
    population = expected.census_attributes().poblacion_cp.replace(0, np.nan)
    density = expected.per_plot(
        neighbours=counts,
        plot_share=counts / len(counts),
        per_inhabitant=counts / population,
    )
    assert_frames_equal(geography.plot_density(spark, inputs), density)


def test_approx_density_is_within_bounding_box_tolerance(spark, inputs, expected):
    result = expected.per_plot().merge(
        collect_as_pandas(geography.approx_plot_density(spark, inputs))
    )
    low, high = (nearby_plots_mask(expected, km).sum(axis=1) for km in (4.75, 5.25))
    assert result.neighbours_estimate.between(low, high).all()
    np.testing.assert_allclose(result.plot_share, result.neighbours_estimate / len(low))


def test_approx_medians_are_exact_for_sparse_plots(spark, inputs, expected):
    neighbour_mask = nearby_plots_mask(expected, 7)
    features = []
    for name in ["contructionyear", *SHAPE_COLUMNS]:
        values = expected.plots()[name]
        median = compute_masked_medians(values, neighbour_mask)
        feature_df = expected.per_plot(
            feature=name, own_value=values, median_estimate=median
        )
        features.append(feature_df.assign(residual=(values - median).fillna(0)))
    result = geography.approx_neighbour_medians(spark, inputs)
    assert_frames_equal(result, pd.concat(features), ["id", "feature"])


def test_plot_surroundings(spark, inputs, expected):
    counts = expected.poi_counts("test")
    surroundings = expected.zones("test")[["id", "metro_zone"]].assign(
        poi_total=counts.sum(axis=1),
        layer_count=(counts > 0).sum(axis=1),
        top_layer=counts.idxmax(axis=1).where(counts.any(axis=1)),
        nearest_dist2=expected.nearest(expected.anchors(), "test").dist ** 2,
    )
    assert_frames_equal(geography.plot_surroundings(spark, inputs), surroundings)
