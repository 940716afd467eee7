"""Compare query results with reference implementations in DuckDB SQL."""

import pytest

from landloom.queries import features, geography, loading, reports, streams
from tests.compare import assert_frames_equal

KEYS = {
    loading.parse_plot_files: "file_name line_no",
    loading.upsert_plot_deliveries: "id",
    loading.load_bus_stops: "feed subj pred obj",
    loading.load_census: "codigo_postal",
    features.coordinate_features: "dataset id",
    features.shape_interactions: "id",
    features.band_summaries: "id",
    features.quality_grades: "id",
    features.yuv_colours: "dataset id",
    features.profile_plot_columns: "dataset column_name",
    features.distinct_category_values: "column_name category",
    features.impute_and_clip: "dataset id",
    features.fill_missing_constants: "id",
    features.standard_scale_features: "dataset id",
    features.minmax_scale_features: "dataset id",
    features.class_balance: "clase",
    features.one_hot_categories: "dataset id column_name",
    features.target_encode_training: "id",
    features.target_encode_new_plots: "id",
    geography.nearest_bus_stop: "id",
    geography.bus_stop_counts: "id",
    reports.class_report: "run_name clase",
    reports.class_roc_auc: "run_name clase",
    reports.class_calibration: "run_name clase band_no",
    reports.run_leaderboard: "run_name",
    streams.stream_upsert_plots: "id",
    streams.stream_daily_class_mix: "export_day clase",
}


@pytest.mark.parametrize("query", KEYS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, inputs, expected, query):
    assert_frames_equal(
        query(spark, inputs), expected.sql(query.__name__), KEYS[query].split()
    )
