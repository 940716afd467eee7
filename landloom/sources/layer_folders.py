"""Readers for map tables in their raw source layout: one folder per layer."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landloom.schema import MAP_TABLES, TABLE_SCHEMAS
from landloom.sources.shapefiles import layer_name_from_uri, read_shapefile_folders
from landloom.storage import Folder

LOG = logging.getLogger(__name__)

# Offset for shapefile fids, to avoid collisions with the fids supplied by CSV layers.
FIRST_SHAPEFILE_FID = 2**48

# Same projection as EPSG:25830 on an older datum. No datum shift is applied, so coordinates are
# off by about 200 metres.
ED50_UTM_30N = "EPSG:23030"

# Column name -> alternative attribute names used in the source shapefiles.
ATTRIBUTE_NAMES = {
    "etiqueta": ["ETIQUETA"],
    "zone_label": ["DESCCODIGO", "CD_ZONA", "ZonaSupera"],
    "geocodigo": ["GEOCODIGO"],
    "nm_cota": ["NM_COTA"],
    "hp_t": ["HP T"],
    "valor_hp_t": ["Valor HP T"],
}


def read_layer_folders(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read `<layer>/*.csv` and `<layer>/*.shp` into the schema of the given map table.

    CSV files contain every column except the layer, which comes from the folder name. Malformed
    rows have no valid geometry and appear in the layer report. Shapefiles that are unreadable or
    use a different CRS from the table are logged and skipped; those without a CRS are assumed to
    match. None of these problems prevent other layers from loading.
    """
    folder = Folder(spark, path)
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    readers = {"*/*.csv": _read_text_layers, "*/*.shp": _read_shapefile_layers}
    layers = [
        reader(folder, table, schema)
        for pattern, reader in readers.items()
        if folder.names(pattern)
    ]
    if not layers:
        raise FileNotFoundError(f"No layer folder with .csv or .shp files in {path}")
    return reduce(DataFrame.union, layers)


def _cast_to_schema(
    df: DataFrame, schema: StructType, column_exprs: dict[str, str]
) -> DataFrame:
    return df.selectExpr(
        *[
            f"try_cast({column_exprs[f.name]} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        ]
    )


def _read_text_layers(folder: Folder, table: str, schema: StructType) -> DataFrame:
    layer_column = MAP_TABLES[table].layer_column
    csv_schema = StructType([field for field in schema if field.name != layer_column])
    df = folder.spark.read.csv(
        folder.path_of("*/*.csv"), csv_schema, header=True, escape='"'
    )
    column_exprs = {name: name for name in csv_schema.names}
    column_exprs |= {
        layer_column: layer_name_from_uri("_metadata.file_path"),
        "wkt": "if(fid IS NULL, NULL, wkt)",
    }
    return _cast_to_schema(df, schema, column_exprs)


def _read_shapefile_layers(folder: Folder, table: str, schema: StructType) -> DataFrame:
    features, failures = read_shapefile_folders(folder.spark, folder.path)
    allowed_crs = (
        ["EPSG:25830", ED50_UTM_30N] if MAP_TABLES[table].projected else ["EPSG:4326"]
    )
    for layer, error in failures.toLocalIterator():
        LOG.warning("Skipping layer %s of %s: %s", layer, table, error)
    for layer, crs in (
        features.select("layer", "crs").dropna().distinct().toLocalIterator()
    ):
        if crs not in allowed_crs:
            LOG.warning("Skipping layer %s of %s: it is in %s", layer, table, crs)
        elif crs == ED50_UTM_30N:
            LOG.warning(
                "Layer %s of %s is on the ED50 datum, which is not shifted",
                layer,
                table,
            )

    column_exprs = {
        column: "coalesce({})".format(
            ", ".join(f"attributes['{name}']" for name in [*aliases, column])
        )
        for column, aliases in ATTRIBUTE_NAMES.items()
    }
    # dBASE may store integers with decimal places.
    column_exprs["geocodigo"] = f"try_cast({column_exprs['geocodigo']} AS double)"
    column_exprs |= {"fid": f"{FIRST_SHAPEFILE_FID} + feature_no", "wkt": "wkt"}
    column_exprs[MAP_TABLES[table].layer_column] = "layer"
    accepted_features = features.filter(
        features.crs.isNull() | features.crs.isin(allowed_crs)
    )
    return _cast_to_schema(accepted_features, schema, column_exprs)
