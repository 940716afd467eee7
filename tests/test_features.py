"""Tests for spectral indices, PCA, encodings and clustering against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from landloom.functions.names import normalize_names
from landloom.operators.clusters import CLUSTER_COLUMNS, LocationClusters
from landloom.operators.encoding import Indicators
from landloom.operators.spectral import MeanIndices, mean_bands
from landloom.operators.statistics import Statistics
from landloom.queries import features
from landloom.schema import BAND_COLUMNS, BANDS, QUANTILES, SHAPE_COLUMNS, band_column
from landloom.sources.tables import Tables
from tests.brute_force import compute_principal_components
from tests.compare import assert_frames_equal, collect_as_pandas

DATASET_PLOT_KEYS = ["dataset", "id"]


def indices(r, g, b, n, posinf_fill: float) -> pd.DataFrame:
    index_values = pd.DataFrame(
        {
            "mgrvi": (g**2 - r**2) / (g**2 + r**2),
            "grvi": (g - r) / (g + r),
            "rgbvi": (g**2 - r * b) / (g**2 + r * b),
            "exg": 2 * g - r - b,
            "exgr": g - 2.4 * r - b,
            "ndvi": (n - r) / (n + r),
            "savi": 1.5 * (n - r) / (n + r + 0.5),
            "msavi": n + 0.5 - ((2 * n + 1) ** 2 - 8 * (n - r)) ** 0.5 / 2,
            "gndvi": (n - g) / (n + g),
            "osavi": 1.16 * (n - r) / (n + r + 0.16),
            "gci": n / (g + 0.001) - 1,
            "ndwi": (g - n) / (n + g),
            "bai": 1 / ((0.01 - r) ** 2 + (0.06 - n) ** 2),
            "npcri": (r - b) / (r + b),
            "avi": (n * (1 - r) * (n - r)) ** (1 / 3),
            "si": ((1 - r) * (1 - g) * (1 - b)) ** (1 / 3),
            "rvi": n / r,
            "sr": r / n,
            "tvi": 60 * n + 140 * g - 200 * r,
            "wii": 0.91 * r + 0.43 * n,
            "dvw": (n - r) / (n + r) + (n - g) / (n + g),
            "ifw": n - g,
            "ipvi": n / (n + r),
        }
    )
    return index_values.replace({np.inf: posinf_fill, -np.inf: np.nan})


def test_vegetation_indices_from_band_means(spark, inputs, expected, output):
    bands = expected.sql("scaled_band_means")
    expected_df = indices(*[bands[band] for band in BANDS], np.nan).drop(
        columns="mgrvi"
    )
    expected_df = expected_df.fillna(
        expected_df.loc[bands.dataset == "train", ["npcri", "avi"]].mean()
    )
    expected_df = bands[DATASET_PLOT_KEYS].join(expected_df)
    assert_frames_equal(
        features.vegetation_indices(spark, inputs, output.path),
        expected_df,
        DATASET_PLOT_KEYS,
        1e-9,
    )

    test_df = MeanIndices.load(output).transform(
        mean_bands(Tables(spark, inputs)["new_plots"])
    )
    assert_frames_equal(
        test_df.select("id", "avi"),
        expected_df.query("dataset == 'test'")[["id", "avi"]],
    )


def test_indices_by_quantile_and_their_averages(spark, inputs, expected):
    bands = expected.plots()[BAND_COLUMNS]
    scaled = (bands - bands.min()) / (bands.max() - bands.min()).replace(0, 1)
    rows = []
    for quantile in set(QUANTILES) - {"0_5"}:
        index_values = indices(
            *[scaled[band_column(band, quantile)] for band in BANDS], 0
        )
        rows.append(
            expected.per_plot(
                band_quantile=quantile, **index_values.fillna(index_values.mean())
            )
        )
    rows = pd.concat(rows)
    result = features.vegetation_indices_by_quantile(spark, inputs)
    assert_frames_equal(result, rows, ["id", "band_quantile"], 1e-9)
    averages = rows.drop(columns="band_quantile").groupby("id").mean().reset_index()
    assert_frames_equal(
        features.vegetation_index_averages(spark, inputs), averages, atol=1e-9
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (features.band_principal_components, BAND_COLUMNS),
        (features.shape_principal_components, SHAPE_COLUMNS),
    ],
)
def test_principal_components(spark, inputs, expected, query, columns):
    plots = expected.sql("all_plots")
    expected_df = plots[DATASET_PLOT_KEYS].join(
        compute_principal_components(expected.plots()[columns], plots[columns])
    )
    assert_frames_equal(query(spark, inputs), expected_df, DATASET_PLOT_KEYS, 1e-8)


def test_strict_mode_raises_on_unknown_grade(spark, inputs):
    with pytest.raises(PySparkException, match="Unknown building grade"):
        features.quality_grades(spark, inputs, strict=True).collect()


def test_floor_and_quality_imputation_can_be_disabled(spark, inputs, expected):
    result = features.impute_and_clip(spark, inputs, impute_all=False)
    plots = expected.sql("graded_plots")
    expected_df = plots[[*DATASET_PLOT_KEYS, "quality"]].assign(
        maxbuildingfloor=plots.maxbuildingfloor.clip(0, 25)
    )
    assert_frames_equal(
        result.select(*expected_df.columns), expected_df, DATASET_PLOT_KEYS
    )


def test_scaling_handles_constant_and_all_missing_columns(spark):
    rows = [(0.1, None, 1e9 + n % 2) for n in range(30)] + [(np.nan, np.inf, None)]
    df = spark.createDataFrame(rows, "constant double, absent double, offset double")
    statistics = Statistics.fit(df, df.columns)
    null_rows = {(None, None, None)}
    assert (
        set(statistics.normalize(df).collect())
        == {(0, None, 0), (0, None, 1)} | null_rows
    )
    scaled = statistics.standardize(df).selectExpr(
        "constant", "absent", "round(offset, 6)"
    )
    assert set(scaled.collect()) == {(0, None, -1), (0, None, 1)} | null_rows


def test_category_codes_are_dense_and_one_to_one(spark, inputs, expected):
    result = collect_as_pandas(features.category_codes(spark, inputs))
    columns = ["id", "codigo_municipio", "cadastralqualityid"]
    assert_frames_equal(result[columns], expected.plots()[columns])
    for column, code_column in zip(columns[1:], ["municipio_code", "grade_code"]):
        pairs = result[[column, code_column]].drop_duplicates()
        assert sorted(pairs[code_column]) == list(
            range(result[column].nunique(dropna=False))
        )


def test_one_hot_encodes_unseen_categories_as_zeros(spark, output):
    train_df = spark.createDataFrame(
        [("b", 1), ("a", None)], "grade string, town bigint"
    )
    Indicators.fit(train_df, ["town", "grade"]).save(output)
    test_df = spark.createDataFrame([("a", 1), ("c", None), ("d", 2)], train_df.schema)
    vectors = Indicators.load(output).transform(test_df).orderBy("grade").collect()
    assert [list(row.indicators) for row in vectors] == [
        [1, 0, 1, 0],
        [0, 0, 0, 1],
        [0, 0, 0, 0],
    ]


def test_normalized_names_are_unique_and_order_independent():
    names = ["café", "cafe", "CAFE", "cafe_2", "", "日本"]
    normalized = normalize_names(names)
    assert normalized == normalize_names(reversed(names))
    assert len(set(normalized.values())) == len(names)
    assert (normalized["cafe"], normalized["cafe_2"]) == ("cafe", "cafe_2")


def test_geographic_categories_are_target_encoded(spark, inputs, expected):
    train = expected.enriched("train")
    test = expected.enriched("test")
    target = expected.plots().clase.rank(method="dense") - 1
    encoded = [
        expected.plots(dataset)[DATASET_PLOT_KEYS].copy()
        for dataset in ("train", "test")
    ]
    for column in ("noise", "postal_code", "metro_zone", "air_zone"):
        name = f"{column.split('_')[0]}_enc"
        groups = target.groupby(train[column].fillna(-1))
        encoded[0][name] = (groups.cumsum() - target + target.mean()) / (
            groups.cumcount() + 1
        )
        means = (groups.sum() + target.mean()) / (groups.size() + 1)
        encoded[1][name] = test[column].fillna(-1).map(means).fillna(target.mean())
    assert_frames_equal(
        features.encode_geo_categories(spark, inputs),
        pd.concat(encoded),
        DATASET_PLOT_KEYS,
    )


def assert_assigned_to_nearest_centres(
    df: pd.DataFrame, train_df: pd.DataFrame
) -> None:
    """Assert that each located row of `df` is assigned its nearest centroid, using `train_df` scaling."""
    train_coords = train_df[["lat", "lon"]].dropna()
    located = df.dropna(subset=["lat", "lon"])
    assert df.drop(located.index)[CLUSTER_COLUMNS].isna().all(axis=None)
    points = (
        (located[["lat", "lon"]] - train_coords.mean()) / train_coords.std(ddof=0)
    ).to_numpy()
    np.testing.assert_allclose(located[["lat_z", "lon_z"]], points, atol=1e-7)
    assigned_centroids = located[["centre_lat_z", "centre_lon_z"]]
    centroids = assigned_centroids.drop_duplicates().to_numpy()
    assert (
        len(centroids) == located.cluster_no.nunique()
        and located.cluster_no.between(0, 99).all()
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    for distances in (
        min_distances,
        np.linalg.norm(points - assigned_centroids, axis=1),
    ):
        np.testing.assert_allclose(located.centroid_dist, distances, atol=1e-7)


def assert_centres_are_means(df: pd.DataFrame) -> None:
    means = df.groupby("cluster_no").mean(numeric_only=True)
    assert (
        np.hypot(
            means.lat_z - means.centre_lat_z, means.lon_z - means.centre_lon_z
        ).max()
        < 0.02
    )


def test_clusters_are_fitted_on_labelled_plots_only(spark, inputs, expected):
    result = collect_as_pandas(features.cluster_new_plots(spark, inputs))
    assert_assigned_to_nearest_centres(
        result.merge(expected.sql("all_plots")), expected.plots()
    )
    train = result.query("dataset == 'train'").drop(columns="dataset")
    assert_centres_are_means(train)
    assert train.cluster_no.nunique() == 100
    assert_frames_equal(features.cluster_plots(spark, inputs), train)


def test_pois_are_assigned_to_nearest_cluster(spark, inputs, expected):
    result = expected.anchors().merge(
        collect_as_pandas(features.cluster_pois(spark, inputs)), how="outer"
    )
    assert len(result) == len(expected.anchors())
    assert_assigned_to_nearest_centres(result, expected.plots())


def reference_kmeans_inertia(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> float:
    def squared_distances(centroids) -> np.ndarray:
        return np.square(points[:, None] - centroids).sum(axis=2)

    centroids, min_sq_dist = [], np.ones(len(points))
    for i in range(num_clusters):
        centroids.append(rng.choice(points, p=min_sq_dist / min_sq_dist.sum()))
        min_sq_dist = np.minimum(
            min_sq_dist if i else np.inf, squared_distances(centroids[-1:])[:, 0]
        )
    for _ in range(20):
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances(centroids).argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances(centroids).min(axis=1).sum()


def test_inertia_is_at_most_twice_the_best_reference_run(spark, inputs):
    result = collect_as_pandas(features.cluster_plots(spark, inputs)).dropna()
    points = result[["lat_z", "lon_z"]].to_numpy()
    rng = np.random.default_rng(0)
    best_inertia = min(reference_kmeans_inertia(points, 100, rng) for _ in range(10))
    assert np.square(result.centroid_dist).sum() <= 2 * best_inertia


@pytest.mark.parametrize(
    ("lons", "numbers"), [([2.0, 1.0, 2.0], [1, 0, 1]), ([None], [None])]
)
def test_distinct_points_become_centroids_when_fewer_than_k(spark, lons, numbers):
    plots = spark.createDataFrame(
        [(lon, 40.0) for lon in lons], "lon double, lat double"
    )
    assigned = LocationClusters.fit(plots).assign(plots).collect()
    assert [row.cluster_no for row in assigned] == numbers
    assert not any(row.centroid_dist for row in assigned)
