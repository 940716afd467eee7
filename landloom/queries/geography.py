"""Queries that spatially join plots to map layers and to neighbouring plots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.operators.box_counts import approximate_neighbour_counts
from landloom.operators.statistics import percentiles
from landloom.plans import neighbourhood, postal
from landloom.plans.geography import (
    MAX_NOISE_DIST2,
    ZONE_COLUMNS,
    AmenityCounts,
    ContainingAreas,
    NearestFeatures,
    nearest_pois,
    poi_columns,
)
from landloom.schema import CENSUS_VALUE_COLUMNS
from landloom.session import map_concurrently, run_concurrently
from landloom.sources.map_layers import MapLayers
from landloom.sources.tables import DATASETS, Tables
from landloom.storage import Folder, materialize_columns


def _load_inputs(
    spark: SparkSession, sf_dir: str, plots: str = "plots"
) -> tuple[MapLayers, DataFrame]:
    tables = Tables(spark, sf_dir)
    return MapLayers(tables), tables.spread(plots)


def _nearest(spark: SparkSession, sf_dir: str, topic: str) -> DataFrame:
    layers, plots = _load_inputs(spark, sf_dir)
    return NearestFeatures(layers, [topic]).of(plots)


def nearest_bus_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plot's distance to the nearest bus stop in either feed."""
    return _nearest(spark, sf_dir, "bus")


def nearest_transit_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each plot's nearest metro entrance or rail station, preferring the metro on ties."""
    return _nearest(spark, sf_dir, "transit")


def nearest_brand_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plot's squared distance to the retail brand's nearest store and home store."""
    return _nearest(spark, sf_dir, "brands")


def nearest_noise_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the noise level of each plot's nearest noise zone, if within the distance threshold."""
    return _nearest(spark, sf_dir, "noise")


def nearest_traffic_sensor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the readings of each plot's nearest traffic sensor and the distance to it."""
    return _nearest(spark, sf_dir, "traffic")


def plot_altitudes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the elevation of each plot's nearest contour line."""
    return _nearest(spark, sf_dir, "altitude")


def road_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plot's distance to the main lines of the two ring roads and the avenue."""
    return _nearest(spark, sf_dir, "roads")


def noise_distance_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of squared distance to the nearest noise zone, to choose a threshold."""
    estimates = percentiles(
        nearest_noise_zone(spark, sf_dir), "noise_dist2", MAX_NOISE_DIST2
    )
    return estimates.withColumnRenamed("estimate", "dist2_estimate")


def nearest_poi_by_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the nearest point of interest per layer for each plot with coordinates."""
    layers, plots = _load_inputs(spark, sf_dir)
    return nearest_pois(plots, layers.anchors("pois"))


def plot_zone_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the metropolitan, school and air-quality zone of each plot."""
    layers, plots = _load_inputs(spark, sf_dir)
    return ContainingAreas(layers, list(ZONE_COLUMNS)).of(plots)


def plot_postal_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plot's postal code and the number of postal areas that contain the plot."""
    layers, plots = _load_inputs(spark, sf_dir)
    return ContainingAreas(layers, ["postal"]).of(plots)


def bus_stop_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bus stops within 2 km of each plot."""
    layers, plots = _load_inputs(spark, sf_dir)
    return AmenityCounts(stops=layers.bus_stops()).of(plots).select("id", "bus_stops")


def poi_counts_by_layer(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count points of interest per layer within 2 km of each plot, omitting zero counts.

    Also writes the counts in wide format (one column per layer), along with the column names.
    """
    layers, plots = _load_inputs(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    pois = materialize_columns(layers.anchors("pois").select("layer", "lon", "lat"))
    amenities = AmenityCounts(anchors=pois, columns=poi_columns(pois))
    folder.write_document("poi_columns", amenities.columns)
    wide_counts = folder.write_table(
        "poi_counts", amenities.of(plots).drop("bus_stops", "poi_total")
    )
    unpivot_expr = "inline(arrays_zip(layers, counts)) AS (layer, poi_count)"
    return (
        amenities.with_layer_arrays(wide_counts)
        .selectExpr("id", unpivot_expr)
        .filter("poi_count > 0")
    )


def poi_counts_by_postal_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count points of interest by postal code and layer."""
    return postal.poi_counts(MapLayers(Tables(spark, sf_dir)))


def plot_census_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each plot to its postal code's area, census attributes and population density."""
    layers, plots = _load_inputs(spark, sf_dir)
    codes, census = run_concurrently(
        spark,
        lambda: ContainingAreas(layers, ["postal"]).of(plots),
        lambda: postal.CensusFigures(layers),
    )
    density_expr = f"{postal.POPULATION_DENSITY} AS population_density"
    return census.attach(codes).selectExpr(
        "id", "postal_code", "postal_area", *CENSUS_VALUE_COLUMNS, density_expr
    )


def postal_codes_without_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find postal codes that contain plots but are missing from the census."""
    tables = Tables(spark, sf_dir)
    points = tables.all_plots("lon", "lat", spread=True)
    codes = ContainingAreas(MapLayers(tables), ["postal"]).of(points, "dataset")
    count_exprs = [
        F.expr(f"count_if(dataset = '{name}') AS {name}_plots") for name in DATASETS
    ]
    return postal.missing_from_census(
        codes.groupBy("postal_code").agg(*count_exprs), tables
    )


def postal_code_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize plots, land-use distribution, amenities and population by postal code."""
    return postal.build_postal_profiles(*_load_inputs(spark, sf_dir))


def _compute_residuals(tables: Tables, table_name: str) -> DataFrame:
    transit = NearestFeatures(MapLayers(tables), ["transit"])

    def load_with_transit(name: str) -> DataFrame:
        plots = transit.of(
            tables.spread(name), "lon", "lat", *neighbourhood.AGE_AND_SHAPE_COLUMNS
        )
        return materialize_columns(neighbourhood.select_comparison_columns(plots))

    names = sorted({table_name, "plots"})
    plots_by_table = dict(
        zip(names, map_concurrently(tables.spark, load_with_transit, names))
    )
    return neighbourhood.residuals(plots_by_table[table_name], plots_by_table["plots"])


def neighbour_median_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subtract the median within 7 km from each labelled plot's age, shape and transit distance."""
    return _compute_residuals(Tables(spark, sf_dir), "plots")


def new_plot_neighbour_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Subtract the median of labelled plots within 7 km from each unlabelled plot's values."""
    return _compute_residuals(Tables(spark, sf_dir), "new_plots")


def approx_neighbour_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute age and shape medians within 7 km, approximating them in dense areas."""
    return neighbourhood.estimated_residuals(Tables(spark, sf_dir)["plots"])


def plot_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each plot's neighbour count within 5 km, also as a share of all plots and per capita."""
    tables = Tables(spark, sf_dir)
    counts, census, total_plots = run_concurrently(
        spark,
        lambda: neighbourhood.neighbour_counts(tables.spread("plots")),
        lambda: plot_census_attributes(spark, sf_dir),
        tables["plots"].count,
    )
    return counts.join(census, "id").selectExpr(
        "id",
        "neighbours",
        f"try_divide(neighbours, {total_plots}) AS plot_share",
        "try_divide(neighbours, poblacion_cp) AS per_inhabitant",
    )


def approx_plot_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each plot's neighbour count within 5 km, with a 250 m bounding box tolerance."""
    plots = Tables(spark, sf_dir)["plots"]
    return approximate_neighbour_counts(plots, neighbourhood.DENSITY_KM).selectExpr(
        "id",
        "neighbours AS neighbours_estimate",
        f"try_divide(neighbours, {plots.count()}) AS plot_share",
    )


def plot_surroundings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each unlabelled plot's zone, POI counts within 2 km and squared nearest-POI distance."""
    layers, plots = _load_inputs(spark, sf_dir, "new_plots")
    pois = materialize_columns(
        layers.anchors("pois").select("fid", "layer", "lon", "lat")
    )

    def count_amenities() -> DataFrame:
        amenities = AmenityCounts(anchors=pois, columns=poi_columns(pois))
        top_layer_expr = (
            "get(layers, int(array_position(counts, array_max(counts))) - 1)"
        )
        return amenities.with_layer_arrays(amenities.of(plots)).selectExpr(
            "id",
            "poi_total",
            "bigint(size(array_remove(counts, 0))) AS layer_count",
            f"if(poi_total > 0, {top_layer_expr}, NULL) AS top_layer",
        )

    zones, counts, nearest = run_concurrently(
        spark,
        lambda: ContainingAreas(layers, ["metropolitan"]).of(plots),
        count_amenities,
        lambda: nearest_pois(plots, pois, layer="'all'"),
    )
    nearest = nearest.selectExpr("id", "poi_dist2 AS nearest_dist2")
    return zones.join(counts, "id").join(nearest, "id", "left")
