"""Tests for calibration, map layer loading and census loading against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from landloom.queries import loading
from landloom.schema import (
    CENSUS_VALUE_COLUMNS,
    MARITAL_SHARE_COLUMNS,
    PLOT_FILE_FIELDS,
    TABLE_SCHEMAS,
)
from landloom.sources.census import clean_census, impute_from_donors
from landloom.storage import create_small_dataframe
from tests.brute_force import MAP_TABLES
from tests.compare import assert_frames_equal


def calibrate_least_squares(
    control_points: pd.DataFrame, df: pd.DataFrame
) -> dict[str, np.ndarray]:
    def build_design_matrix(points: pd.DataFrame, predictor: str) -> np.ndarray:
        scaled = (
            points[predictor] - control_points[predictor].mean()
        ) / control_points[predictor].std()
        flags = points.y > 165724537, points.x > 2208137136
        return np.column_stack([np.ones(len(points)), scaled, *flags])

    return {
        target: build_design_matrix(df, predictor)
        @ np.linalg.lstsq(
            build_design_matrix(control_points, predictor), control_points[target]
        )[0]
        for target, predictor in (("lat", "y"), ("lon", "x"))
    }


def calibrated_lines(expected) -> pd.DataFrame:
    lines = expected.sql("well_formed_lines")
    calibrated = lines[["file_name", "line_no", "file_kind", "id"]]
    calibrated = calibrated.assign(
        **calibrate_least_squares(expected.table("control_points"), lines)
    )
    delta_lat = calibrated.lat - 40.418460
    delta_lon = calibrated.lon + 3.706529
    return calibrated.assign(
        dist_eucl=np.hypot(delta_lat, delta_lon), dist_taxi=delta_lat + delta_lon
    )


def all_vertices(parts: list) -> np.ndarray:
    return np.concatenate([path for part in parts for path in part])


def test_calibration_is_idempotent_and_quarantines_invalid_lines(
    spark, inputs, expected, output
):
    loading.calibrate_plot_files(spark, inputs, output.path)
    result = loading.calibrate_plot_files(spark, inputs, output.path)
    assert_frames_equal(
        result, calibrated_lines(expected), ["file_name", "line_no"], 1e-9
    )

    train = output.read_table("calibrated_train")
    test = output.read_table("calibrated_test")
    assert set(PLOT_FILE_FIELDS) <= set(train.columns) == {*test.columns, "clase"}
    invalid_df = (
        expected.sql("delivered_lines")
        .query("status != 'ok'")
        .assign(reason=lambda df: df.status)
    )
    columns = ["file_name", "line_no", "reason", "line_text"]
    assert_frames_equal(
        output.read_table("quarantine").select(columns),
        invalid_df[columns],
        columns[:2],
    )


def test_poi_anchors(spark, inputs, expected):
    anchors = expected.anchors()[["fid", "layer", "etiqueta", "kind", "lon", "lat"]]
    assert_frames_equal(loading.load_poi_layers(spark, inputs), anchors, ["fid"], 1e-9)


def test_layer_report(spark, inputs, expected, output):
    report = []
    for name in MAP_TABLES:
        raw_df, valid_df = expected.table(name), expected.shapes(name, converted=False)
        layers = raw_df.get("layer", raw_df.get("road", pd.Series(name, raw_df.index)))
        for layer, fids in raw_df.fid.groupby(layers):
            shapes = [
                all_vertices(parts) for parts in valid_df[valid_df.fid.isin(fids)].parts
            ]
            points = pd.DataFrame(np.concatenate([np.empty((0, 2)), *shapes]))
            counts = len(fids), len(shapes), len(points)
            report.append(
                (name, layer, *counts, *points.min(), *points.max(), not shapes)
            )
    columns = "source_table layer features usable vertices min_x min_y max_x max_y failed".split()
    report = pd.DataFrame(report, columns=columns)

    assert_frames_equal(
        loading.layer_load_report(spark, inputs, output.path), report, columns[:2]
    )
    invalid_df = output.read_table("unusable_features").where("reason IS NOT NULL")
    assert invalid_df.count() == (report.features - report.usable).sum()


def test_traffic_sensors(spark, inputs, expected):
    sites = expected.sites().assign(
        vertices=lambda df: df.parts.map(all_vertices).map(len)
    )
    sites = sites[["fid", "peak_hour", "peak_volume", "kind", "vertices"]]
    assert_frames_equal(loading.load_traffic_sensors(spark, inputs), sites, ["fid"])


def test_reprojected_vertices(spark, inputs, expected):
    rows = []
    for name in ("zones", "contours"):
        for shape in expected.shapes(name).itertuples():
            paths = enumerate(path for part in shape.parts for path in part)
            vertices = (
                (path_no, *vertex) for path_no, path in paths for vertex in path
            )
            rows += [
                (name, shape.fid, vertex_no, *vertex)
                for vertex_no, vertex in enumerate(vertices)
            ]
    columns = ["source_table", "fid", "vertex_no", "path_no", "lon", "lat"]
    result = loading.reproject_map_layers(spark, inputs)
    assert_frames_equal(result, pd.DataFrame(rows, columns=columns), columns[:3], 1e-9)


def test_postal_code_areas(spark, inputs, expected):
    areas = expected.postal_areas().reset_index()
    assert_frames_equal(
        loading.postal_code_areas(spark, inputs), areas, ["postal_code"]
    )


def test_census_donor_imputation(spark, inputs, expected):
    census = expected.sql("load_census").set_index("codigo_postal")[
        list(CENSUS_VALUE_COLUMNS)
    ]
    imputed = census.assign(donor=np.nan)
    for target, donor, columns in (
        (28907, 28903, CENSUS_VALUE_COLUMNS),
        (28524, 28522, MARITAL_SHARE_COLUMNS),
    ):
        if {target, donor} <= set(census.index) and (
            donor == 28522 or census.loc[target].hasnans
        ):
            imputed.loc[target, [*columns, "donor"]] = [
                *census.loc[donor, list(columns)],
                donor,
            ]
    result = loading.patch_census_from_donors(spark, inputs)
    assert_frames_equal(result, imputed.reset_index(), ["codigo_postal"])


def test_imputation_skips_complete_rows_and_rows_without_donor(spark):
    complete = dict.fromkeys(CENSUS_VALUE_COLUMNS, "1") | dict.fromkeys(
        MARITAL_SHARE_COLUMNS, 1.0
    )
    rows = [
        complete | {"row_no": 1, "codigo_postal": 28907},
        complete | {"row_no": 2, "codigo_postal": 28524},
        {"row_no": 3, "codigo_postal": 28903},
    ]
    census = clean_census(create_small_dataframe(spark, rows, TABLE_SCHEMAS["census"]))
    unimputed = impute_from_donors(census, census).where("donor IS NULL").drop("donor")
    assert sorted(unimputed.collect()) == sorted(census.collect())
