"""Streaming queries that process all available files and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from landloom.models.catalog import MODELS, with_settings
from landloom.models.land_use import LandUseModel, TrainingSet
from landloom.operators.calibration import Calibration
from landloom.plans.deliveries import CurrentPlots
from landloom.queries.loading import CALIBRATED_COLUMNS, CURRENT_COLUMNS
from landloom.session import release_unused_resources
from landloom.sources.tables import Tables
from landloom.storage import Folder
from landloom.streaming import deliveries, new_plots
from landloom.streaming.runner import read_batches, read_published


def stream_calibrate_plot_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the calibrated position and centre distances of each valid, deduplicated line."""
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    calibration = Calibration.fit(tables["control_points"])
    lines = tables.stream("plot_lines")
    deliveries.start_calibration(lines, calibration, folder).awaitTermination()
    return read_batches(folder, "calibrated").select(CALIBRATED_COLUMNS)


def stream_upsert_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert incoming plots and return the latest version of each."""
    folder = Folder.for_output(spark, output)
    deliveries.start_plot_upserts(
        Tables(spark, sf_dir).stream("plot_lines"), folder
    ).awaitTermination()
    return CurrentPlots(folder / "current_plots").read().select(CURRENT_COLUMNS)


def stream_daily_class_mix(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the land-use class distribution of labelled deliveries by export date."""
    folder = Folder.for_output(spark, output)
    lines = Tables(spark, sf_dir).stream("plot_lines")
    deliveries.start_class_distribution(lines, folder).awaitTermination()
    return read_published(folder, "daily_class_mix")


def stream_enrich_new_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich unlabelled plots with geographic features."""
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    new_plots.start_enrichment(
        tables.stream("new_plots"), tables, folder
    ).awaitTermination()
    return read_batches(folder, "enriched").select("id", *new_plots.STREAMED_FEATURES)


def stream_classify_new_plots(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: dict | None = None,
) -> DataFrame:
    """Return a saved random forest's streaming and batch predictions for new plots.

    The model is only trained on the first run, so restarts reuse the same model.
    """
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    model_folder = folder / "stream_model"
    if LandUseModel.is_saved(model_folder):
        model = LandUseModel.load(model_folder)
    else:
        model_spec = with_settings(MODELS["random_forest"], settings)
        model = TrainingSet.of(tables["plots"], "register").train(model_spec)
        model.save(model_folder)
        release_unused_resources(spark)
    new_plots.start_classification(
        tables.stream("new_plots"), model_folder, folder
    ).awaitTermination()
    batch_predictions = model.predict(tables["new_plots"]).selectExpr(
        "id", "predicted AS batch_predicted"
    )
    return read_batches(folder, "classified").join(batch_predictions, "id")
