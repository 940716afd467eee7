"""Postal code statistics: area, census data, and plot and POI aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.operators.statistics import grouped_median
from landloom.plans.geography import ContainingAreas
from landloom.schema import CENSUS_VALUE_COLUMNS, MAJORITY_CLASS
from landloom.session import run_concurrently
from landloom.sources.census import (
    MARITAL_IMPUTATION_RULE,
    FULL_ROW_IMPUTATION_RULE,
    clean_census,
    impute_from_donors,
)
from landloom.sources.map_layers import MapLayers
from landloom.sources.tables import Tables
from landloom.storage import prepare_lookup_table, materialize_columns

# Remap the postal code with an unusable census row to its neighbouring donor code.
RECODED_POSTAL_CODE = f"if(postal_code = {FULL_ROW_IMPUTATION_RULE.target}, {FULL_ROW_IMPUTATION_RULE.donor}, postal_code)"
POPULATION_DENSITY = "try_divide(poblacion_cp, postal_area)"


class CensusFigures:
    """Lookup table of area and census values for each code in the postal map."""

    def __init__(self, layers: MapLayers):
        census = clean_census(layers.tables["census"])
        postal_areas = layers.postal_code_areas().selectExpr(
            "*", f"{RECODED_POSTAL_CODE} AS codigo_postal"
        )
        lookup_df = postal_areas.join(census, "codigo_postal", "left")
        lookup_df = impute_from_donors(lookup_df, census, [MARITAL_IMPUTATION_RULE])
        columns = "postal_code", "codigo_postal", "postal_area", *CENSUS_VALUE_COLUMNS
        self._table = prepare_lookup_table(lookup_df.selectExpr(*columns))

    def attach(self, plots: DataFrame) -> DataFrame:
        """Left join postal_area and the census values on `postal_code`, then recode that key."""
        joined = plots.join(self._table, "postal_code", "left").drop("postal_code")
        return joined.withColumnRenamed("codigo_postal", "postal_code")


def missing_from_census(postal_codes_df: DataFrame, tables: Tables) -> DataFrame:
    """Filter a table with one row per postal code to the non-null codes missing from the census."""
    census_codes = (
        tables["census"].selectExpr("codigo_postal AS postal_code").distinct()
    )
    return postal_codes_df.filter("postal_code IS NOT NULL").join(
        census_codes, "postal_code", "anti"
    )


def _load_postal_map_and_pois(layers: MapLayers) -> list:
    pois = layers.anchors("pois").selectExpr(
        "fid AS id", "layer AS poi_layer", "lon", "lat"
    )
    return run_concurrently(
        layers.tables.spark,
        lambda: ContainingAreas(layers, ["postal"]),
        lambda: materialize_columns(pois),
    )


def _count_pois_by_postal_code(
    postal_map: ContainingAreas, pois: DataFrame, *group_cols: str
) -> DataFrame:
    matched_pois = postal_map.of(pois, *group_cols).filter("postal_code IS NOT NULL")
    return matched_pois.groupBy("postal_code", *group_cols).agg(
        F.expr("count(*) AS poi_count")
    )


def poi_counts(layers: MapLayers) -> DataFrame:
    """Count points of interest by postal code and layer."""
    counts = _count_pois_by_postal_code(*_load_postal_map_and_pois(layers), "poi_layer")
    return counts.withColumnRenamed("poi_layer", "layer")


def build_postal_profiles(layers: MapLayers, plots: DataFrame) -> DataFrame:
    """Summarize each postal code by its plots, land-use mix, amenities and population."""
    postal_map, pois = _load_postal_map_and_pois(layers)
    matched_plots = postal_map.of(plots, "clase", "contructionyear").filter(
        "postal_code IS NOT NULL"
    )
    matched_plots = materialize_columns(
        matched_plots.select("postal_code", "clase", "contructionyear")
    )
    class_counts = matched_plots.groupBy("postal_code", "clase").count()
    profiles = class_counts.groupBy("postal_code").agg(
        F.expr("sum(count) AS plot_count"),
        F.expr("min(struct(-count, clase)).clase AS top_class"),
        F.expr(
            f"sum(if(clase = '{MAJORITY_CLASS}', count, 0)) / sum(count) AS residential_share"
        ),
    )
    for stats_df in (
        grouped_median(matched_plots, "postal_code", "contructionyear"),
        _count_pois_by_postal_code(postal_map, pois),
        layers.postal_code_areas(),
        clean_census(layers.tables["census"]).withColumnRenamed(
            "codigo_postal", "postal_code"
        ),
    ):
        profiles = profiles.join(stats_df, "postal_code", "left")
    return profiles.selectExpr(
        "postal_code",
        "plot_count",
        "top_class",
        "residential_share",
        "median AS median_year",
        "coalesce(poi_count, 0) AS poi_total",
        "postal_area",
        f"{POPULATION_DENSITY} AS population_density",
    )
