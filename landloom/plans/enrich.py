"""Enrich a table of plots with all geographic features."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.operators.clusters import LocationClusters
from landloom.operators.statistics import missing_counts
from landloom.plans.geography import (
    AmenityCounts,
    ContainingAreas,
    NearestFeatures,
    poi_columns,
)
from landloom.plans.postal import CensusFigures, missing_from_census
from landloom.schema import CENSUS_VALUE_COLUMNS
from landloom.session import release_unused_resources, run_concurrently
from landloom.sources.map_layers import MapLayers
from landloom.sources.tables import Tables
from landloom.storage import Folder, materialize_columns

LOG = logging.getLogger(__name__)

MODES = ("train", "test")
STATE_NAME = "enrichment_state"
# Columns added by enrichment, besides the remaining census columns and per-layer POI counts.
GEO_FEATURES = [
    "bus_stops",
    "poi_total",
    "peak_hour",
    "peak_volume",
    "traffic_dist",
    "transit_dist2",
    "bus_dist2",
    "noise",
    "noise_dist2",
    "postal_code",
    "postal_area",
    "poblacion_cp",
    "renta_media_por_hogar",
    "metro_zone",
    "air_zone",
    "altitude",
    "inner_ring_dist",
    "outer_ring_dist",
    "avenue_dist",
    "brand_dist2",
    "brand_home_dist2",
    "cluster_no",
    "centroid_dist",
]


def validate_layers(layers: MapLayers, output: Folder) -> DataFrame:
    """Write rejected features with their reasons and a per-layer report; return the report."""
    report, _ = run_concurrently(
        output.spark,
        lambda: output.write_table("layer_report", layers.report()),
        lambda: output.write_table("unusable_features", layers.unusable_features()),
    )
    return report


@dataclass(frozen=True)
class EnrichmentState:
    """Fitted state shared by train and test data: clusters and per-layer count column names."""

    clusters: LocationClusters
    columns: dict[str, str]

    def save(self, output: Folder) -> None:
        """Save the state for scoring. The column mapping is written last as a completion marker."""
        self.clusters.save(output / STATE_NAME)
        (output / STATE_NAME).write_document("poi_columns", self.columns)

    @staticmethod
    def is_saved(output: Folder) -> bool:
        """Return whether a complete saved state exists."""
        return (output / STATE_NAME).has_document("poi_columns")

    @classmethod
    def load(cls, output: Folder) -> "EnrichmentState":
        """Load the saved state."""
        if not cls.is_saved(output):
            raise FileNotFoundError(
                f"No saved state in {output.path}; run train mode first"
            )
        state_dir = output / STATE_NAME
        return cls(
            LocationClusters.load(state_dir), state_dir.read_document("poi_columns")
        )


class PlotEnricher:
    """Enrich any number of plot tables from map layers that are validated and indexed once."""

    def __init__(
        self,
        tables: Tables,
        output: Folder,
        train_df: DataFrame | None = None,
        saved_in: Folder | None = None,
    ):
        """Fit and save the state on `train_df`, or load the existing state if it is None.

        The state is stored under `saved_in`, which defaults to `output`.
        """
        self._tables = tables
        self._output = output
        saved_in = saved_in or output
        if train_df is None:
            self._index_layers(EnrichmentState.load(saved_in).columns)
        else:
            fitted = run_concurrently(
                tables.spark, lambda: LocationClusters.fit(train_df), self._index_layers
            )
            EnrichmentState(*fitted).save(saved_in)
        self._state = EnrichmentState.load(saved_in)

    def _index_layers(self, columns: dict[str, str] | None = None) -> dict[str, str]:
        """Build the lookups and return the count column mapping, deriving it if not provided."""
        layers = MapLayers.parsed_once(self._tables)

        def index_amenities() -> AmenityCounts:
            anchors = materialize_columns(
                layers.anchors("pois").select("layer", "lon", "lat")
            )
            count_columns = poi_columns(anchors) if columns is None else columns
            return AmenityCounts(layers.bus_stops(), anchors, count_columns)

        def report_layers() -> None:
            for row in (
                validate_layers(layers, self._output).filter("failed").toLocalIterator()
            ):
                LOG.warning(
                    "Skipping layer %s of %s: no usable shape",
                    row.layer,
                    row.source_table,
                )

        self._nearest, self._areas, self._counts, self._census, _ = run_concurrently(
            self._tables.spark,
            lambda: NearestFeatures(layers),
            lambda: ContainingAreas(layers, ["postal", "metropolitan", "air"]),
            index_amenities,
            lambda: CensusFigures(layers),
            report_layers,
        )
        return self._counts.columns

    def _nearby(self, plots: DataFrame) -> DataFrame:
        """Chain the nearest-feature, amenity count and cluster lookups on a narrow projection."""
        with_counts = self._counts.added_to(
            self._nearest.of(plots, "lon", "lat"), materialize_columns
        )
        return self._state.clusters.assign(with_counts).drop("lon", "lat")

    def write(self, plots: DataFrame, mode: str) -> DataFrame:
        """Write the `enriched_<mode>` table and its missing-data reports; return the table."""
        spark, output = self._tables.spark, self._output
        release_unused_resources(spark)
        areas, nearby = run_concurrently(
            spark,
            lambda: materialize_columns(self._areas.of(plots).drop("matches")),
            lambda: self._nearby(plots),
        )
        # Join the narrow feature tables first so the plot columns are shuffled only once.
        features = self._census.attach(areas).join(nearby, "id")
        feature_columns = dict.fromkeys(
            [*GEO_FEATURES, *CENSUS_VALUE_COLUMNS, *self._state.columns.values()]
        )
        enriched = plots.join(features, "id").selectExpr(
            *plots.columns, *feature_columns
        )
        plot_counts = areas.groupBy("postal_code").agg(F.expr("count(*) AS plots"))
        unmatched_codes = missing_from_census(plot_counts, self._tables)
        enriched, _ = run_concurrently(
            spark,
            lambda: output.write_table(f"enriched_{mode}", enriched),
            lambda: output.write_table(f"codes_without_census_{mode}", unmatched_codes),
        )
        release_unused_resources(spark)
        output.write_document(
            f"missing_values_enriched_{mode}", missing_counts(enriched)
        )
        return enriched

    def write_both(self, train_df: DataFrame, test_df: DataFrame) -> list[DataFrame]:
        """Write and return the enriched train and test tables.

        The writes run sequentially so only one dataset's wide query plans are in memory at a time.
        """
        return [self.write(train_df, "train"), self.write(test_df, "test")]


def enrich(
    tables: Tables, plots: DataFrame, mode: str, output: Folder, reuse: bool = False
) -> DataFrame:
    """Enrich plots in 'train' or 'test' mode; `reuse` resumes with previously saved clusters."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}")
    should_fit = mode == "train" and not (reuse and EnrichmentState.is_saved(output))
    return PlotEnricher(tables, output, plots if should_fit else None).write(
        plots, mode
    )
