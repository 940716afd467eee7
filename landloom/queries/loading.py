"""Queries that read, validate and clean the inputs."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.geometry import VERTICES
from landloom.operators.calibration import Calibration
from landloom.plans import deliveries
from landloom.plans.enrich import validate_layers
from landloom.schema import CENSUS_VALUE_COLUMNS
from landloom.session import map_concurrently
from landloom.sources.bus_feeds import bus_stops
from landloom.sources.census import clean_census, impute_from_donors
from landloom.sources.map_layers import MapLayers, vertices
from landloom.sources.plot_files import LINE_COLUMNS, LINE_KEY, get_valid_lines
from landloom.sources.tables import Tables
from landloom.storage import Folder

CALIBRATED_COLUMNS = [
    *LINE_KEY,
    "file_kind",
    "id",
    "lat",
    "lon",
    "dist_eucl",
    "dist_taxi",
]
CURRENT_COLUMNS = ["id", *LINE_COLUMNS, "x", "y", "area", "clase"]


def parse_plot_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the parse status of every input line, with the main fields for valid lines."""
    folder = Folder.for_output(spark, output)
    parsed = deliveries.ingest(Tables(spark, sf_dir)["plot_lines"], folder)
    folder.write_table("typed_plots", get_valid_lines(parsed))
    return parsed.selectExpr(
        *LINE_KEY,
        *[
            "status",
            "id",
            "x",
            "y",
            "q_r_4_0_0",
            "q_nir_8_1_0",
            "area",
            "contructionyear",
        ],
        *["maxbuildingfloor", "cadastralqualityid", "clase", "absent_measures"],
    )


def calibrate_plot_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute calibrated coordinates and centre distances for every well-formed line."""
    train, test = deliveries.calibrate(
        Tables(spark, sf_dir), Folder.for_output(spark, output)
    )
    return train.select(CALIBRATED_COLUMNS).union(test.select(CALIBRATED_COLUMNS))


def calibration_residuals(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the calibration and return its coefficients and the residuals at each control point."""
    control_points = Tables(spark, sf_dir)["control_points"]
    calibration = Calibration.fit(control_points)
    calibration.save(Folder.for_output(spark, output))
    return calibration.residuals(control_points)


def upsert_plot_deliveries(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the input lines in three batches and return the latest version of each plot."""
    lines = Tables(spark, sf_dir)["plot_lines"]
    current_plots = deliveries.upsert(
        lines, Folder.for_output(spark, output), deliveries=3
    )
    return current_plots.select(*CURRENT_COLUMNS, "versions")


def load_poi_layers(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce each valid POI to a single lon/lat point and write the result partitioned by layer."""
    pois = MapLayers(Tables(spark, sf_dir)).anchors("pois")
    # Some file systems reject accents, punctuation or long names; `layer` keeps the original name.
    partition_expr = "left(url_encode(layer), 120) AS layer_folder"
    pois = pois.hint("rebalance", "layer").selectExpr("*", partition_expr)
    saved_pois = Folder.for_output(spark, output).write_table(
        "anchors", pois, ["layer_folder"]
    )
    return saved_pois.select("fid", "layer", "etiqueta", "kind", "lon", "lat")


def layer_load_report(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Report counts and extents for all map layers, flagging those with no valid geometry."""
    layers = MapLayers.parsed_once(Tables(spark, sf_dir))
    return validate_layers(layers, Folder.for_output(spark, output))


def load_bus_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the stops from both bus feeds."""
    return bus_stops(Tables(spark, sf_dir)["bus_triples"])


def load_census(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load one row of numeric census data per postal code; also write complete rows separately."""
    folder = Folder.for_output(spark, output)
    census = folder.write_table("census", clean_census(Tables(spark, sf_dir)["census"]))
    folder.write_table("complete_census", census.filter("complete"))
    return census


def patch_census_from_donors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute known missing census values from neighbouring postal codes."""
    census = clean_census(Tables(spark, sf_dir)["census"])
    return impute_from_donors(census, census).select(
        "codigo_postal", *CENSUS_VALUE_COLUMNS, "donor"
    )


def load_traffic_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the traffic sensors that have readings."""
    sensors = MapLayers(Tables(spark, sf_dir)).traffic_sites()
    return sensors.selectExpr(
        "* EXCEPT (parts)", f"bigint(size({VERTICES})) AS vertices"
    )


def reproject_map_layers(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Reproject zones and contours to lon/lat, write the geometries and return their vertices."""
    layers = MapLayers(Tables(spark, sf_dir))
    folder = Folder.for_output(spark, output)

    def reproject(name: str) -> DataFrame:
        geometries = folder.write_table(f"converted_{name}", layers.shapes(name))
        tagged_geometries = geometries.selectExpr("*", f"'{name}' AS source_table")
        return vertices(tagged_geometries, "source_table", "fid")

    zones, contours = map_concurrently(spark, reproject, ["zones", "contours"])
    return zones.union(contours)


def postal_code_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the area covered by each postal code."""
    return MapLayers(Tables(spark, sf_dir)).postal_code_areas()
