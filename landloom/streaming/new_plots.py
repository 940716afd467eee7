"""Streaming queries over unlabelled plots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landloom.models.land_use import LandUseModel
from landloom.plans.geography import AmenityCounts, ContainingAreas, NearestFeatures
from landloom.session import run_concurrently
from landloom.sources.map_layers import MapLayers
from landloom.sources.tables import Tables
from landloom.storage import Folder, ScratchTables
from landloom.streaming.runner import (
    append_batch,
    create_checkpointed_writer,
    start_foreach_batch,
)

STREAMED_FEATURES = [
    "postal_code",
    "metro_zone",
    "air_zone",
    "bus_stops",
    "poi_total",
    "transit_dist2",
    "noise",
    "altitude",
]


def start_enrichment(
    plots_df: DataFrame,
    tables: Tables,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enrich incoming plots with geographic features and append them to `enriched`.

    The map layers are parsed and indexed once, before the first micro-batch.
    """
    spark, layers = tables.spark, MapLayers(tables)
    areas, amenity_counts, nearest_features = run_concurrently(
        spark,
        lambda: ContainingAreas(layers, ["postal", "metropolitan", "air"]),
        lambda: AmenityCounts(layers.bus_stops(), layers.anchors("pois")),
        lambda: NearestFeatures(layers, ["transit", "noise", "altitude"]),
    )

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchTables(spark) as scratch:
            points_df = scratch.store(
                batch_df.select("id", "lon", "lat").repartition("id")
            )
            nearby_df = amenity_counts.added_to(
                nearest_features.of(points_df, "lon", "lat"), scratch.store
            )
            enriched_df = batch_df.join(
                areas.of(points_df).join(nearby_df.drop("lon", "lat"), "id"), "id"
            )
            enriched_df = enriched_df.selectExpr(*batch_df.columns, *STREAMED_FEATURES)
            append_batch(output, "enriched", enriched_df, batch_id)

    return start_foreach_batch(
        plots_df, enrich_batch, output, "enrichment", trigger_interval
    )


def start_classification(
    plots_df: DataFrame,
    model_folder: Folder,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append predictions to `classified`, using a saved model trained on `register` features."""
    model = LandUseModel.load(model_folder)
    if model.feature_set != "register":
        raise ValueError(
            "Arriving plots can only be scored by a model of the register features"
        )
    writer = create_checkpointed_writer(
        model.predict(plots_df), output, "classification", trigger_interval
    )
    return writer.format("parquet").start(output.path_of("classified"))
