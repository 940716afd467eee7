"""Queries that derive, clean, scale and encode features from the plot columns."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import plot_features
from landloom.functions.values import (
    category_or_placeholder,
    finite_or_null,
    with_expressions,
)
from landloom.operators import encoding, spectral
from landloom.operators.clusters import CLUSTER_COLUMNS, LocationClusters
from landloom.operators.components import Components
from landloom.operators.drift import compute_drift
from landloom.operators.statistics import Statistics, clip, exact_means, profile_columns
from landloom.plans.geography import ContainingAreas, NearestFeatures
from landloom.plans.postal import RECODED_POSTAL_CODE
from landloom.schema import (
    BAND_COLUMNS,
    BANDS,
    CATEGORY_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SHAPE_COLUMNS,
)
from landloom.session import map_concurrently, run_concurrently
from landloom.sources.map_layers import MapLayers
from landloom.sources.tables import DATASETS, Tables
from landloom.storage import Folder, materialize

_REGISTER_ENCODINGS = {
    "codigo_municipio": "municipio_enc",
    "cadastralqualityid": "grade_enc",
}
_GEO_ENCODINGS = {
    "noise": "noise_enc",
    "postal_code": "postal_enc",
    "metro_zone": "metro_enc",
    "air_zone": "air_enc",
}


def _select_derived_features(
    plots: DataFrame, features: dict[str, str], *keys: str
) -> DataFrame:
    return plots.selectExpr(
        *keys, "id", *[f"{sql} AS {name}" for name, sql in features.items()]
    )


def coordinate_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute centre distances and spherical, rotated and quadratic coordinate features."""
    tables = Tables(spark, sf_dir)
    features = plot_features.coordinate_features(exact_means(tables["plots"], "x", "y"))
    return _select_derived_features(
        tables.all_plots("x", "y", "lon", "lat"), features, "dataset"
    )


def shape_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute interaction terms of the shape descriptors with each other and with the area."""
    return _select_derived_features(
        Tables(spark, sf_dir)["plots"], plot_features.shape_interactions()
    )


def band_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and spread of each satellite band."""
    return _select_derived_features(
        Tables(spark, sf_dir)["plots"], plot_features.band_summaries()
    )


def quality_grades(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Map building grades to numeric scores. If `strict` is set, fail on unknown grades."""
    return _select_derived_features(
        Tables(spark, sf_dir)["plots"], plot_features.quality_grades(strict)
    )


def _mean_bands(tables: Tables) -> DataFrame:
    """Materialize the band means of all plots so the 44 band columns are read only once."""
    return materialize(spectral.mean_bands(tables.all_plots(*BAND_COLUMNS), "dataset"))


def vegetation_indices(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute 22 vegetation, soil and water indices from band means scaled to the training range."""
    bands = _mean_bands(Tables(spark, sf_dir))
    indices = spectral.MeanIndices.fit(bands.filter("dataset = 'train'"))
    indices.save(Folder.for_output(spark, output))
    return indices.transform(bands)


def vegetation_indices_by_quantile(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute 23 spectral indices at each of ten band quantiles."""
    plots = Tables(spark, sf_dir).spread("plots")
    indices = spectral.QuantileIndices.fit(plots)
    indices.save(Folder.for_output(spark, output))
    return indices.transform(plots)


def vegetation_index_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each spectral index over a plot's band quantiles."""
    plots = Tables(spark, sf_dir).spread("plots")
    return spectral.QuantileIndices.fit(plots).averages(plots)


def yuv_colours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each plot's mean colour to YUV (luma and two chroma components)."""
    bands = _mean_bands(Tables(spark, sf_dir))
    return spectral.with_yuv_colours(
        bands, Statistics.fit(bands.filter("dataset = 'train'"), BANDS)
    )


def _principal_components(
    tables: Tables, columns: list[str], output: str | None
) -> DataFrame:
    pca = Components.fit(tables["plots"], columns)
    pca.save(Folder.for_output(tables.spark, output), "components")
    return pca.transform(tables.all_plots(*columns)).drop(*columns)


def band_principal_components(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the 44 band columns to three components with PCA fitted on labelled plots."""
    return _principal_components(Tables(spark, sf_dir), BAND_COLUMNS, output)


def shape_principal_components(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the four shape descriptors to three components with PCA fitted on labelled plots."""
    return _principal_components(Tables(spark, sf_dir), SHAPE_COLUMNS, output)


def profile_plot_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing values and summary statistics for every numeric column in both datasets."""
    tables = Tables(spark, sf_dir)
    columns = ["x", "y", "lon", "lat", *MEASURE_COLUMNS]
    train, test = (
        profile_columns(tables[name], columns).selectExpr(
            f"'{dataset}' AS dataset", "*"
        )
        for dataset, name in DATASETS.items()
    )
    return train.union(test)


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank numeric columns by drift between labelled and unlabelled plots, highest first."""
    tables = Tables(spark, sf_dir)
    drift = compute_drift(tables["plots"], tables["new_plots"], NUMERIC_COLUMNS)
    return drift.orderBy(drift["stability_index"].desc(), "column_name")


def distinct_category_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows per dataset for each distinct value of the categorical columns."""
    plots = Tables(spark, sf_dir).all_plots(*CATEGORY_COLUMNS)
    return encoding.category_counts(plots, CATEGORY_COLUMNS)


def impute_and_clip(
    spark: SparkSession, sf_dir: str, output: str | None = None, impute_all: bool = True
) -> DataFrame:
    """Impute missing measures and quality with training means, then clip to valid ranges.

    If `impute_all` is false, missing floor and quality values stay null.
    """
    columns = [*MEASURE_COLUMNS, "quality"]
    plots = Tables(spark, sf_dir).all_plots(
        *MEASURE_COLUMNS, f"{plot_features.quality_grades()['quality']} AS quality"
    )
    statistics = Statistics.fit(plots.filter("dataset = 'train'"), columns)
    statistics.save(Folder.for_output(spark, output), "means")
    missing_count_expr = " + ".join(
        f"int({finite_or_null(name)} IS NULL)" for name in columns
    )
    skip_columns = [] if impute_all else list(plot_features.VALID_RANGES)
    imputed = statistics.impute(
        plots.selectExpr("*", f"{missing_count_expr} AS imputed"), skip_columns
    )
    return clip(imputed, plot_features.VALID_RANGES)


def fill_missing_constants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing measures (except floors) with zero and missing categories with a placeholder."""
    fill_exprs = {
        "codigo_municipio": category_or_placeholder("codigo_municipio"),
        **{name: f"coalesce({finite_or_null(name)}, 0D)" for name in MEASURE_COLUMNS},
        "maxbuildingfloor": finite_or_null("maxbuildingfloor"),
        "cadastralqualityid": category_or_placeholder("cadastralqualityid"),
    }
    return _select_derived_features(Tables(spark, sf_dir)["plots"], fill_exprs)


def _get_saved_scaling_stats(tables: Tables, output: str | None) -> Statistics:
    statistics = Statistics.fit(tables["plots"], NUMERIC_COLUMNS)
    statistics.save(Folder.for_output(tables.spark, output), "scaling")
    return statistics


def standard_scale_features(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize the numeric columns using the training mean and standard deviation."""
    tables = Tables(spark, sf_dir)
    return _get_saved_scaling_stats(tables, output).standardize(
        tables.all_plots(*NUMERIC_COLUMNS)
    )


def minmax_scale_features(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the numeric columns using their range in the training data."""
    tables = Tables(spark, sf_dir)
    return _get_saved_scaling_stats(tables, output).normalize(
        tables.all_plots(*NUMERIC_COLUMNS)
    )


def class_balance(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the label code, row count, proportion and class weight of each land use."""
    labels = encoding.Labels.fit(Tables(spark, sf_dir)["plots"])
    labels.save(Folder.for_output(spark, output))
    return labels.balance(spark)


def category_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the municipality and building grade as dense integer codes."""
    code_columns = {
        "codigo_municipio": "municipio_code",
        "cadastralqualityid": "grade_code",
    }
    return encoding.with_dense_codes(
        Tables(spark, sf_dir)["plots"].select("id", *code_columns), code_columns
    )


def one_hot_categories(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the one-hot train and test matrices and return each plot's active indicators."""
    tables = Tables(spark, sf_dir)
    folder = Folder.for_output(spark, output)
    encoder = encoding.Indicators.fit(tables["plots"], CATEGORY_COLUMNS)

    def write_matrix(dataset: str) -> None:
        matrix = encoder.transform(tables[DATASETS[dataset]]).select("id", "indicators")
        folder.write_table(f"one_hot_{dataset}", matrix)

    map_concurrently(spark, write_matrix, DATASETS)
    encoder.save(folder)
    return encoder.listed(tables.all_plots(*CATEGORY_COLUMNS), "dataset", "id")


def _with_label_codes(plots: DataFrame) -> DataFrame:
    return plots.withColumn("label_code", encoding.Labels.fit(plots).code())


def target_encode_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ordered target encoding to labelled plots, using earlier rows in the same category."""
    plots = _with_label_codes(Tables(spark, sf_dir)["plots"])
    return encoding.TargetMeans.fit(plots, _REGISTER_ENCODINGS).transform_ordered(plots)


def target_encode_new_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Target-encode unlabelled plots using smoothed label means from the training data."""
    tables = Tables(spark, sf_dir)
    encoder = encoding.TargetMeans.fit(
        _with_label_codes(tables["plots"]), _REGISTER_ENCODINGS
    )
    encoder.save(Folder.for_output(spark, output))
    return encoder.transform(tables["new_plots"]).select(
        "id", *_REGISTER_ENCODINGS.values()
    )


def encode_geo_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode the noise level, postal code, metropolitan zone and air zone of all plots."""
    tables = Tables(spark, sf_dir)
    layers = MapLayers(tables)
    noise, areas, labelled = run_concurrently(
        spark,
        lambda: NearestFeatures(layers, ["noise"]),
        lambda: ContainingAreas(layers, ["postal", "metropolitan", "air"]),
        lambda: _with_label_codes(tables["plots"].select("id", "clase")),
    )
    points = tables.all_plots("lon", "lat", spread=True)
    categories = noise.of(points, "dataset").join(
        areas.of(points, "dataset"), ["id", "dataset"]
    )
    categories = with_expressions(categories, {"postal_code": RECODED_POSTAL_CODE})
    categories = materialize(categories.select("dataset", "id", *_GEO_ENCODINGS))
    train = categories.filter("dataset = 'train'").join(labelled, "id")
    encoder = encoding.TargetMeans.fit(train, _GEO_ENCODINGS)
    columns = ["id", *_GEO_ENCODINGS.values()]
    test = encoder.transform(categories.filter("dataset = 'test'")).select(
        "dataset", *columns
    )
    return (
        encoder.transform_ordered(train)
        .selectExpr("'train' AS dataset", *columns)
        .union(test)
    )


def _get_saved_clusters(tables: Tables, output: str | None) -> LocationClusters:
    state_folder = Folder.for_output(tables.spark, output)
    LocationClusters.fit(tables["plots"]).save(state_folder)
    return LocationClusters.load(state_folder)


def cluster_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each labelled plot to one of 100 location clusters, with its centroid distance."""
    tables = Tables(spark, sf_dir)
    plots = tables["plots"].select("id", "lon", "lat")
    return _get_saved_clusters(tables, output).assign(plots).drop("lon", "lat")


def cluster_new_plots(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign plots from both datasets to clusters fitted on the labelled plots."""
    tables = Tables(spark, sf_dir)
    return (
        _get_saved_clusters(tables, output)
        .assign(tables.all_plots("lon", "lat"))
        .drop("lon", "lat")
    )


def cluster_pois(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign points of interest to clusters fitted on the labelled plots."""
    tables = Tables(spark, sf_dir)
    clustered_pois = LocationClusters.fit(tables["plots"]).assign(
        MapLayers(tables).anchors("pois")
    )
    return clustered_pois.select("fid", "layer", *CLUSTER_COLUMNS)
