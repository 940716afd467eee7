"""Column names and types of the land register and its map layers."""

from dataclasses import dataclass

# Short band name -> its name in the register's columns.
BANDS = {"r": "r_4", "g": "g_3", "b": "b_2", "nir": "nir_8"}
QUANTILES = [f"{decile // 10}_{decile % 10}" for decile in range(11)]


def band_column(band: str, quantile: str) -> str:
    """Return the column name for a band's reflectance quantile."""
    return f"q_{BANDS[band]}_{quantile}"


BAND_COLUMNS = [band_column(band, quantile) for band in BANDS for quantile in QUANTILES]
SHAPE_COLUMNS = ["geom_r1", "geom_r2", "geom_r3", "geom_r4"]
MEASURE_COLUMNS = [
    *BAND_COLUMNS,
    "area",
    *SHAPE_COLUMNS,
    "contructionyear",
    "maxbuildingfloor",
]
NUMERIC_COLUMNS = ["x", "y", *MEASURE_COLUMNS]
CATEGORY_COLUMNS = ["cadastralqualityid", "codigo_municipio"]
# Categorical features derived from a plot's location.
GEO_CATEGORIES = ["noise", "postal_code", "metro_zone", "air_zone"]

# Class order of the `probabilities` array in stored predictions.
LAND_USES = (
    "AGRICULTURE",
    "INDUSTRIAL",
    "OFFICE",
    "OTHER",
    "PUBLIC",
    "RESIDENTIAL",
    "RETAIL",
)
# The majority class, and the percentage kept when undersampling to balance the classes.
MAJORITY_CLASS = "RESIDENTIAL"
MAJORITY_SAMPLE_PERCENT = 11

# Census values stored as strings, followed by those that are already numeric.
CENSUS_TEXT_COLUMNS = (
    "edad_media",
    "p_poblacion_menor_de_18",
    "p_poblacion_mayor_65",
    "media_personas_por_hogar",
    "p_hogares_unipersonales",
    "poblacion_cp",
    "poblacion_municipio",
    "renta_media_por_hogar",
)
MARITAL_SHARE_COLUMNS = (
    "p_solteros",
    "p_casados",
    "p_viudos",
    "p_separados",
    "p_divorciados",
)
CENSUS_VALUE_COLUMNS = CENSUS_TEXT_COLUMNS + MARITAL_SHARE_COLUMNS

# Plot file fields, in file order. Unlabelled files omit the last one.
PLOT_FILE_FIELDS = {
    "id": "string",
    "x": "bigint",
    "y": "bigint",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
    "cadastralqualityid": "string",
    "clase": "string",
}


def _ddl_fields(names, data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_PLOT_SCHEMA = (
    "id string, codigo_municipio bigint, x bigint, y bigint, lon double, lat double, "
    f"{_ddl_fields(MEASURE_COLUMNS, 'double')}, cadastralqualityid string"
)

TABLE_SCHEMAS = {
    "plots": f"{_PLOT_SCHEMA}, clase string",
    "new_plots": _PLOT_SCHEMA,
    "plot_lines": (
        "file_name string, line_no bigint, file_kind string, exported_at timestamp, "
        "line_text string"
    ),
    "control_points": "lugar string, x bigint, y bigint, lat double, lon double",
    "census": (
        "row_no bigint, codigo_postal bigint, codigo_municipio bigint, "
        f"{_ddl_fields(CENSUS_TEXT_COLUMNS, 'string')}, {_ddl_fields(MARITAL_SHARE_COLUMNS, 'double')}"
    ),
    "postal_areas": "fid bigint, geocodigo bigint, wkt string",
    "zones": "fid bigint, layer string, zone_label string, wkt string",
    "contours": "fid bigint, nm_cota double, wkt string",
    "roads": "fid bigint, road string, wkt string",
    "traffic_sensors": "fid bigint, hp_t string, valor_hp_t string, wkt string",
    "pois": "fid bigint, layer string, etiqueta string, wkt string",
    "bus_triples": "subj string, pred string, obj string, is_literal boolean, feed string",
    "predictions": (
        "prediction_no bigint, run_name string, id string, clase string, predicted string, "
        "probabilities array<double>"
    ),
}

POINTS = ("POINT",)
LINES = ("LINESTRING", "MULTILINESTRING")
POLYGONS = ("POLYGON", "MULTIPOLYGON")


@dataclass(frozen=True)
class MapTableSpec:
    """Allowed geometry types and optional layer column of a map table.

    A `projected` table is in metres (EPSG:25830); all others are in degrees (EPSG:4326).
    """

    kinds: tuple[str, ...]
    projected: bool
    layer_column: str | None = None


MAP_TABLES = {
    "pois": MapTableSpec(POINTS + POLYGONS, projected=True, layer_column="layer"),
    "zones": MapTableSpec(POLYGONS, projected=True, layer_column="layer"),
    "postal_areas": MapTableSpec(POLYGONS, projected=False),
    "contours": MapTableSpec(LINES, projected=True),
    "roads": MapTableSpec(LINES, projected=False, layer_column="road"),
    "traffic_sensors": MapTableSpec(POINTS + LINES, projected=False),
}
# All lookup tables used to enrich plots with geographic features.
ENRICHMENT_TABLES = (*MAP_TABLES, "census", "bus_triples")
