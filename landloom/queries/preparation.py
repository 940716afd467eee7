"""Queries that run the enrichment and build the feature matrices."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions.names import get_option
from landloom.plans.enrich import GEO_FEATURES, PlotEnricher, EnrichmentState, enrich
from landloom.plans.matrix import build_feature_matrices, training_matrix
from landloom.schema import GEO_CATEGORIES
from landloom.sources.tables import DATASETS, Tables
from landloom.storage import Folder

# One representative feature per group; the saved matrices contain the full feature set.
MAIN_FEATURES = [
    "area",
    "maxbuildingfloor",
    "quality",
    "mean_nir",
    "spread_nir",
    "geom_r1_x_area",
    "year_residual",
    "pca1",
    "x_rot_90",
    "bus_stops",
    "altitude",
    "renta_media_por_hogar",
    "population_density",
    *GEO_CATEGORIES,
]


def enrich_plots(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    mode: str = "train",
    reuse: bool = False,
) -> DataFrame:
    """Compute geographic features for the labelled ('train') or unlabelled ('test') plots.

    Train mode fits and saves the location clusters, unless `reuse` is set and an interrupted run
    already saved them. Test mode loads them from the output folder and fails if they are missing.
    """
    tables = Tables(spark, sf_dir)
    plots = tables.spread(get_option(DATASETS, mode, "mode"))
    enriched = enrich(tables, plots, mode, Folder.for_output(spark, output), reuse)
    return enriched.select("id", *GEO_FEATURES)


def enrich_labeled_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute geographic features for labelled plots using newly fitted clusters."""
    return enrich_plots(spark, sf_dir, output, "train")


def enrich_new_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute geographic features for unlabelled plots using clusters fitted on labelled plots.

    The clusters are loaded from the output folder; if missing, they are fitted and saved first.
    """
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    training_plots = None if EnrichmentState.is_saved(folder) else tables["plots"]
    enriched = PlotEnricher(tables, folder, training_plots).write(
        tables.spread("new_plots"), "test"
    )
    return enriched.select("id", *GEO_FEATURES)


def prepare_training_matrix(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    reuse: bool = False,
    scaler: str = "standard",
    sample: int = 0,
    keep_gaps: bool = False,
) -> DataFrame:
    """Return the main features of labelled plots, imputed and scaled (standard, minmax or none).

    Processes all plots unless `sample` sets a sample size for a quick experiment. `keep_gaps`
    leaves missing floor and quality values null, for external models that handle nulls natively.
    """
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    matrix = training_matrix(
        tables, folder, reuse, sample, scaler=scaler, keep_gaps=keep_gaps
    )
    return matrix.select("id", "label_code", *MAIN_FEATURES)


def prepare_scoring_matrix(
    spark: SparkSession, sf_dir: str, output: str | None = None, reuse: bool = False
) -> DataFrame:
    """Return the main features of unlabelled plots, transformed with saved training statistics."""
    _, matrix = build_feature_matrices(
        Tables(spark, sf_dir), Folder.for_output(spark, output), reuse
    )
    return matrix.select("id", *MAIN_FEATURES)
