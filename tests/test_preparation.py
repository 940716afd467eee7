"""End-to-end tests for enrichment and the feature matrices, run in train mode and then test mode."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest

from landloom import storage
from landloom.functions.values import ABSENT
from landloom.operators import blocks, containment
from landloom.operators.statistics import Statistics
from landloom.plans.enrich import GEO_FEATURES, STATE_NAME, enrich
from landloom.plans.matrix import prepare_scoring, prepare_training, training_matrix
from landloom.queries import preparation
from landloom.schema import (
    BAND_COLUMNS,
    CENSUS_VALUE_COLUMNS,
    GEO_CATEGORIES,
    NUMERIC_COLUMNS,
)
from landloom.sources.tables import Tables
from landloom.storage import Folder
from tests.brute_force import compute_principal_components
from tests.compare import assert_frames_equal, collect_as_pandas
from tests.odd_rows import copy_tables

FIXED_FEATURES = [
    name for name in GEO_FEATURES if name not in ("cluster_no", "centroid_dist")
]
MAP_TABLES = (
    "census postal_areas zones contours roads traffic_sensors pois bus_triples".split()
)


@pytest.fixture(scope="module")
def prepared(spark, inputs, tmp_path_factory) -> Folder:
    output = Folder(spark, str(tmp_path_factory.mktemp("prepared")))
    preparation.prepare_training_matrix(spark, inputs, output.path)
    preparation.prepare_scoring_matrix(spark, inputs, output.path, reuse=True)
    return output


def expected_raw_features(expected, dataset: str) -> pd.DataFrame:
    plots = expected.plots(dataset)
    enriched = expected.enriched(dataset)
    geo_columns = {*FIXED_FEATURES, *CENSUS_VALUE_COLUMNS, "population_density"} - set(
        GEO_CATEGORIES
    )
    feature_groups = [
        plots[[*NUMERIC_COLUMNS, "quality"]],
        enriched[sorted(geo_columns)],
        plots[["dataset", "id"]].merge(expected.sql("coordinate_features")),
        plots[["dataset", "id"]].merge(expected.sql("band_means")),
        expected.residuals(dataset),
        compute_principal_components(
            expected.plots()[BAND_COLUMNS], plots[BAND_COLUMNS]
        ),
    ]
    features = (
        pd.concat(feature_groups, axis=1).drop(columns=["dataset", "id"]).astype(float)
    )
    return features.assign(
        spread_nir=plots.q_nir_8_0_9 - plots.q_nir_8_0_1,
        geom_r1_x_area=plots.geom_r1 * plots.area,
    )


def expected_final_features(expected, dataset: str) -> pd.DataFrame:
    def impute_and_clip(dataset_name: str) -> pd.DataFrame:
        pdf = expected_raw_features(expected, dataset_name).fillna(
            expected_raw_features(expected, "train").mean()
        )
        return pdf.assign(maxbuildingfloor=pdf.maxbuildingfloor.clip(0, 25))

    train = impute_and_clip("train")
    scaled = (
        (impute_and_clip(dataset) - train.mean()) / train.std(ddof=0).replace(0, 1)
    ).fillna(0)
    categoricals = expected.enriched(dataset)[GEO_CATEGORIES].astype(
        {"postal_code": "Int64"}
    )
    categoricals = categoricals.astype("string").fillna(
        {name: f"{name}_{ABSENT}" for name in GEO_CATEGORIES}
    )
    return pd.concat([expected.per_plot(dataset), scaled, categoricals], axis=1)


@pytest.mark.parametrize("dataset", ["train", "test"])
def test_enriched_tables_match_reference(prepared, expected, dataset):
    layer_columns = (prepared / STATE_NAME).read_document("poi_columns")
    expected_pdf = expected.enriched(dataset)[
        ["id", *sorted({*FIXED_FEATURES, *CENSUS_VALUE_COLUMNS})]
    ]
    expected_pdf = expected_pdf.join(
        expected.poi_counts(dataset).rename(columns=layer_columns)
    )
    assert_frames_equal(
        prepared.read_table(f"enriched_{dataset}").select(*expected_pdf.columns),
        expected_pdf,
    )
    null_counts = prepared.read_document(f"missing_values_enriched_{dataset}")
    assert expected_pdf.isna().sum().to_dict().items() <= null_counts.items()


@pytest.mark.parametrize(
    ("dataset", "name"), [("train", "training"), ("test", "scoring")]
)
def test_feature_matrices_match_reference(prepared, expected, dataset, name):
    expected_pdf = expected_final_features(expected, dataset)
    assert_frames_equal(
        prepared.read_table(f"{name}_matrix").select(*expected_pdf.columns),
        expected_pdf,
        atol=1e-7,
    )


def test_enrichment_is_unchanged_with_broadcast_disabled(
    spark, inputs, expected, prepared, monkeypatch
):
    for module in (storage, blocks, containment):
        monkeypatch.setattr(module, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result = collect_as_pandas(preparation.enrich_labeled_plots(session, inputs))
    assert_frames_equal(
        result[["id", *FIXED_FEATURES]], expected.enriched()[["id", *FIXED_FEATURES]]
    )
    assert_frames_equal(
        prepared.read_table("enriched_train").select(*result.columns), result
    )


def test_train_and_test_schemas_match(prepared):
    train = prepared.read_table("enriched_train")
    test = prepared.read_table("enriched_test")
    assert train.drop("clase").dtypes == test.dtypes
    training = prepared.read_table("training_matrix").drop("clase", "label_code")
    assert training.dtypes == prepared.read_table("scoring_matrix").dtypes


def test_saved_matrix_is_reused_when_requested(spark, prepared, tmp_path):
    matrix = training_matrix(
        Tables(spark, str(tmp_path / "no inputs")), prepared, reuse=True
    )
    assert matrix.count() == prepared.read_table("enriched_train").count()


def test_scoring_reproduces_training_features_on_shared_columns(prepared, output):
    enriched = prepared.read_table("enriched_train")
    training = prepare_training(
        enriched.selectExpr("*", "area AS `Superfície`"), output, "minmax"
    )
    scoring = prepare_scoring(
        enriched.drop("clase").selectExpr("*", "1 AS extra"), output
    )
    schema_diff = {"training_only": ["superficie"], "scoring_only": ["extra"]}
    assert output.read_document("one_sided_columns") == schema_diff
    training_pdf = collect_as_pandas(training.select(scoring.columns))
    assert_frames_equal(scoring, training_pdf)
    np.testing.assert_allclose(
        [training_pdf.area.min(), training_pdf.area.max()], [0, 1]
    )


def test_training_matrix_can_be_sampled_unscaled_and_keep_nulls(
    spark, inputs, expected
):
    options = {"scaler": "none", "sample": 300, "keep_gaps": True}
    matrix = collect_as_pandas(
        preparation.prepare_training_matrix(spark, inputs, **options)
    )
    plots = expected.plots().set_index("id")
    areas = matrix.id.map(plots.area)
    has_floors = np.isfinite(matrix.id.map(plots.maxbuildingfloor))
    assert len(matrix) == 300
    assert (
        matrix.maxbuildingfloor.notna() == has_floors
    ).all() and not has_floors.all()
    np.testing.assert_allclose(matrix.area, areas.fillna(areas.mean()))


def test_enrich_in_test_mode_requires_saved_state(spark, inputs, output):
    tables = Tables(spark, inputs)
    with pytest.raises(FileNotFoundError, match="run train mode first"):
        enrich(tables, tables["new_plots"], "test", output)


def test_enrichment_preserves_rows_when_all_layers_are_empty(
    spark, test_data, tmp_path
):
    inputs = copy_tables(test_data / "sf0.001", tmp_path, *MAP_TABLES)
    result = collect_as_pandas(preparation.enrich_new_plots(spark, inputs))
    assert len(result) == Tables(spark, inputs)["new_plots"].count()
    (distinct_row,) = (
        result[FIXED_FEATURES].dropna(axis=1, how="all").drop_duplicates().values
    )
    assert list(distinct_row) == [
        0,
        0,
        "ruido_No_Registrado",
        "no_registrada",
        "No_Registrada",
    ]


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_statistics_fit_wide_matches_fit(spark, size):
    df = spark.range(size, numPartitions=4).selectExpr(
        "2e9 + id AS far_from_zero",
        "0.1D AS constant",
        "double(NULL) AS absent",
        "if(id < 600, NULL, sin(id)) AS late",
        "array(double('nan'), double('-inf'), id)[int(id % 3)] AS odd",
        "id % 5 = 0 AS flag",
    )
    wide_stats = Statistics.fit_wide(df, df.columns)
    for name, summary in Statistics.fit(df, df.columns).items():
        for actual, expected in zip(astuple(wide_stats[name]), astuple(summary)):
            assert actual == (
                None if expected is None else pytest.approx(expected, rel=1e-9)
            )


def test_derived_features_are_not_carried_through_joins(prepared, output, monkeypatch):
    train, test = (
        prepared.read_table(f"enriched_{mode}") for mode in ("train", "test")
    )
    joined_columns = set()
    original_join = type(train).join

    def recording_join(left, right, *args, **kwargs):
        joined_columns.update(left.columns, right.columns)
        return original_join(left, right, *args, **kwargs)

    monkeypatch.setattr(type(train), "join", recording_join)
    derived_columns = {"pca1", "mean_nir", "x_rot_90"}
    for matrix in prepare_training(train, output), prepare_scoring(test, output):
        assert derived_columns <= set(matrix.columns)
    assert "year_residual" in joined_columns and not derived_columns & joined_columns
